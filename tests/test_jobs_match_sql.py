"""Every job equals its reference SQL (DuckDB) as a bag of rows, on clean and on odd extracts."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans.sql import oracle_statements, statement

from helpers import duckdb_rows, same_bag, spark_rows

# Jobs whose reference SQL describes a result the library computes directly.
JOBS = sorted(name for name in oracle_statements() if hasattr(jobs, name))

# Results whose order is part of the job's definition: (job, sort columns).
ORDERED = {
    "product_hierarchy",
    "check_amounts",
    "sales_by_day",
    "sales_by_month",
    "sales_by_year",
    "sales_by_year_month",
    "sales_by_month_of_year",
    "running_sales_monthly",
    "running_sales_yearly",
    "top_products",
    "ranked_customers",
    "bottom_products",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, source)
    cols, expected = duckdb_rows(source, statement(name))
    got = spark_rows(df)
    assert df.columns == cols
    assert same_bag(got, expected), f"{name}: {len(got)} rows vs {len(expected)}"
    if name in ORDERED:
        assert got == expected
