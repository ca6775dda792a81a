"""Physical plans stay JVM-side, prune columns at the scan and cut hot keys before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline import jobs, session
from ledgerline.plans import explore, loads, silver
from ledgerline.sources.warehouse import Warehouse

ANALYTIC_JOBS = [
    "revenue_by_category",
    "report_customers",
    "report_products",
    "product_performance",
    "key_metrics",
    "sales_by_month",
    "customer_segments",
    "silver_quality_report",
    "star_schema_invariants",
    "fact_orphans",
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", ANALYTIC_JOBS)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    st = jobs.star_schema(spark, f"{data_dir}/sf0.001")
    text = plan_text(explore.revenue_by_category(st.fact, st.products))
    sales_scan = [line for line in text.splitlines() if "ReadSchema" in line and "sls_" in line]
    assert sales_scan and all("sls_ord_num" not in line and "sls_due_dt" not in line for line in sales_scan)


def test_latest_customer_row_is_limited_before_the_shuffle(spark, data_dir):
    bronze = jobs.bronze_tables(spark, f"{data_dir}/sf0.001")
    text = plan_text(silver.silver_customers(bronze["crm_cust_info"]))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_order_lines_are_not_sorted_for_their_customer(spark, data_dir):
    text = plan_text(jobs.star_schema(spark, f"{data_dir}/sf0.001").fact)
    assert "ShuffledHashJoin" in text


def test_partitions_follow_the_number_of_order_lines(spark, data_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    lines = jobs.bronze_tables(spark, source)["crm_sales_details"].count()
    monkeypatch.setattr(session, "PARTITION_ROWS", -(-lines // 20))
    try:
        jobs.star_schema(spark, source)
        assert 18 <= int(spark.conf.get(session.INITIAL_PARTITIONS)) <= 20
        assert int(spark.conf.get(session.SCAN_PARTITIONS)) == max(20, spark.sparkContext.defaultParallelism)
        # A smaller table doesn't lower it.
        session.fit_partitions(spark, 1)
        assert int(spark.conf.get(session.INITIAL_PARTITIONS)) >= 18
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)
        spark.conf.unset(session.SCAN_PARTITIONS)


def test_gold_is_published_with_partitions_for_its_order_lines(spark, data_dir, scratch, monkeypatch):
    warehouse = Warehouse(spark, f"{scratch}/wh", namespace="t_partitions")
    audit = loads.LoadAudit(warehouse)
    loads.load_bronze(audit, f"{data_dir}/sf0.001")
    loads.load_silver(audit)
    monkeypatch.setattr(session, "PARTITION_ROWS", -(-warehouse.table("silver", "crm_sales_details").count() // 50))
    try:
        loads.publish_gold(audit)
        assert 45 <= int(spark.conf.get(session.SCAN_PARTITIONS)) <= 50
        assert 45 <= int(spark.conf.get(session.INITIAL_PARTITIONS)) <= 50
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)
        spark.conf.unset(session.SCAN_PARTITIONS)


def test_invariants_join_the_order_lines_once(spark, data_dir):
    text = plan_text(jobs.star_schema_invariants(spark, f"{data_dir}/sf0.001"))
    assert "sls_cust_id" not in text and "sls_sales" not in text
