"""One feed for a sales dashboard, read from the published gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans import analytics, explore


def gold_dashboard(gold: dict[str, DataFrame]) -> DataFrame:
    """section, label and value: headline measures, monthly sales and the main breakdowns.

    ``gold`` are tables of one published set
    (:meth:`~ledgerline.sources.warehouse.Warehouse.published`), so the sections'
    totals agree also while the warehouse is being refreshed.
    """
    fact, products, customers = gold["fact_sales"], gold["dim_products"], gold["dim_customers"]
    sections = {
        "key_metrics": (explore.key_metrics(fact, products, customers), "measure_name", "measure_value"),
        "sales_by_month": (analytics.sales_by_month(fact), "order_date", "total_sales"),
        "revenue_by_category": (explore.revenue_by_category(fact, products), "category", "total_revenue"),
        "items_by_country": (explore.items_by_country(fact, customers), "country", "total_sold_items"),
        "top_products": (explore.top_products(fact, products), "product_name", "total_revenue"),
        "customers_by_country": (explore.customers_by_country(customers), "country", "total_customers"),
        "customers_by_gender": (explore.customers_by_gender(customers), "gender", "total_customers"),
        "products_by_category": (explore.products_by_category(products), "category", "total_products"),
        "cost_segments": (analytics.cost_segments(products), "cost_range", "total_products"),
        "customer_segment_counts": (analytics.customer_segment_counts(fact), "customer_segment", "total_customers"),
    }
    return reduce(
        DataFrame.union,
        [df.select(F.lit(section).alias("section"), F.col(label).cast("string").alias("label"), F.col(value).cast("bigint").alias("value")) for section, (df, label, value) in sections.items()],
    )
