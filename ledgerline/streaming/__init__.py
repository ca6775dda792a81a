"""Incremental variants of the sales jobs on Structured Streaming."""
