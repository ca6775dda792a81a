"""The warehouse jobs: silver cleansing, star schema, exploration, analytics, reports, checks and loads."""
