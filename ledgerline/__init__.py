"""ledgerline: a Spark warehouse for retail sales extracts.

Raw CRM and ERP extracts land in a bronze layer, are deduplicated, standardised
and repaired into a silver layer, and are modelled as a gold star schema
(``dim_customers``, ``dim_products``, ``fact_sales``) with customer and product
reports on top. Every transformation is a function from DataFrames to a
DataFrame, so Catalyst plans each job end to end.

Subpackages:

* ``functions`` -- column expressions whose semantics are easy to get wrong
  (integer division, calendar differences, NULL-safe concatenation).
* ``sources`` -- declared schemas, extract readers and the versioned
  full-refresh table store.
* ``operators`` -- reusable cleansing, keying, ranking and checking operators.
* ``plans`` -- the warehouse jobs: silver, star schema, exploration,
  analytics, reports, data-quality checks and the layer loads.
* ``streaming`` -- the incremental variants of the sales jobs.
"""

AS_OF = "2025-01-01"
"""Default reference date for ages, recency and future-date checks."""

LOAD_TIME = "2025-01-01 00:00:00"
"""Default load timestamp stamped on silver rows by the standard jobs."""
