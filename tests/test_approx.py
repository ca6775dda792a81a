"""Sketched distinct counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import analytics


def within_bounds(df, estimate: str, exact: str) -> tuple[float, int]:
    err = F.abs(F.col(estimate) - F.col(exact))
    row = df.agg(
        F.avg(F.when(err <= F.greatest(F.lit(2), 0.05 * F.col(exact)), 1).otherwise(0)).alias("share"),
        F.sum(F.when(err > F.greatest(F.lit(3), 0.10 * F.col(exact)), 1).otherwise(0)).alias("outliers"),
    ).first()
    return row.share, row.outliers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_reach_estimates(spark, data_dir, folder):
    st = jobs.star_schema(spark, f"{data_dir}/{folder}")
    exact = st.fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("exact_sales"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
    )
    approx = analytics.approx_product_reach(st.fact)
    joined = approx.join(exact, approx["product_key"].eqNullSafe(exact["product_key"]), "full")
    assert joined.count() == exact.count() == approx.count()
    assert joined.where(~F.col("total_sales").eqNullSafe(F.col("exact_sales"))).count() == 0
    for estimate, truth in (("approx_customers", "customers"), ("approx_orders", "orders")):
        share, outliers = within_bounds(joined, estimate, truth)
        assert share >= 0.95 and outliers == 0


def test_customers_by_month_estimates(spark, data_dir):
    st = jobs.star_schema(spark, f"{data_dir}/sf0.01")
    exact = analytics.sales_by_month(st.fact).select("order_date", F.col("total_sales").alias("exact"), "total_customers")
    joined = analytics.approx_customers_by_month(st.fact).join(exact, "order_date", "full")
    assert joined.where(F.col("approx_customers").isNull() | F.col("total_customers").isNull()).count() == 0
    assert joined.where(~F.col("total_sales").eqNullSafe(F.col("exact"))).count() == 0
    share, outliers = within_bounds(joined, "approx_customers", "total_customers")
    assert share >= 0.95 and outliers == 0


def test_sketches_of_many_small_products_are_exact(spark):
    lines = spark.range(200 * 300).selectExpr("id % 200 product_key", "id customer_key", "concat('SO', id) order_number", "1 sales_amount")
    lines = lines.unionByName(spark.sql("SELECT 200L product_key, CAST(NULL AS BIGINT) customer_key, 'SO1' order_number, 1 sales_amount"))
    found = {r.product_key: (r.approx_customers, r.approx_orders) for r in analytics.approx_product_reach(lines).collect()}
    assert found == {key: (300, 300) for key in range(200)} | {200: (0, 1)}
