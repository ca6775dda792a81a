"""What readers find in the published gold tables: descriptions, and figures that agree."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import loads
from ledgerline.plans.catalogue import gold_catalogue
from ledgerline.plans.dashboard import gold_dashboard
from ledgerline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("gold")), namespace="t_readers")
    loads.refresh_warehouse(wh, f"{data_dir}/odd", as_of="2025-01-01")
    return wh


def sections(warehouse):
    found = defaultdict(dict)
    for row in gold_dashboard(warehouse.published("gold")).collect():
        assert row.label not in found[row.section]
        found[row.section][row.label] = row.value
    return found


def assert_totals_agree(found):
    totals = found["key_metrics"]
    for section, total in {"revenue_by_category": "Total Sales", "products_by_category": "Total Products", "cost_segments": "Total Products", "customers_by_country": "Total Customers", "customers_by_gender": "Total Customers"}.items():
        assert sum(found[section].values()) == totals[total], section


def test_dashboard_sections_equal_their_jobs(spark, data_dir, warehouse):
    found = sections(warehouse)
    assert_totals_agree(found)
    source = f"{data_dir}/odd"
    for name, label, value in [("key_metrics", 0, 1), ("sales_by_month", 0, 1), ("items_by_country", 0, 1), ("top_products", 0, 1), ("customer_segment_counts", 0, 1)]:
        assert found[name] == {None if r[label] is None else str(r[label]): r[value] for r in getattr(jobs, name)(spark, source).collect()}, name


def test_dashboard_agrees_while_a_refresh_is_running(spark, warehouse):
    before = sections(warehouse)
    # Half of the next refresh: other customers and lines, old products, no new set yet.
    customers, fact = (warehouse.table("gold", n) for n in ("dim_customers", "fact_sales"))
    warehouse.replace_table(customers.where("customer_key % 2 = 0"), "gold", "dim_customers")
    warehouse.replace_table(fact.withColumn("sales_amount", F.col("sales_amount") * 2), "gold", "fact_sales")
    assert sections(warehouse) == before


def test_catalogue_is_complete_and_survives_a_refresh(data_dir, warehouse):
    first = sorted(map(tuple, gold_catalogue(warehouse).collect()))
    assert len(first) == 30 and all(all(str(v).strip() and v is not None for v in row) for row in first)
    assert len({(r[0], r[5]) for r in first}) == len(first)
    for table in ("dim_customers", "dim_products", "fact_sales"):
        assert [(r[2], r[4]) for r in sorted(first, key=lambda r: r[3]) if r[0] == table] == warehouse.table("gold", table).dtypes
    loads.refresh_warehouse(warehouse, f"{data_dir}/odd", as_of="2025-01-01")
    assert sorted(map(tuple, gold_catalogue(warehouse).collect())) == first
