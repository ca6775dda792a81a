"""Customer and product reports: one row per customer, or per product (and sale price).

Both reports aggregate fact lines per surrogate key before touching the
dimension, so the dimension join sees one row per key rather than every
line. Distinct counts are computed by Spark's two-phase distinct
aggregation, which first shuffles on (group, value) pairs; a customer or
product holding a large share of the lines is therefore spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import AS_OF
from ledgerline.functions.exprs import band, calendar_months, calendar_years, concat_text, idiv
from ledgerline.plans.analytics import dated, segment

AGE_GROUPS = ("UNDER 20", "20 - 29", "30 - 39", "40 - 49", "50 and above")
PERFORMANCE_THRESHOLDS = (500000, 200000)
PERFORMANCE_LABELS = ("High-performer", "Mid-Range", "low-performer")


def age_group(age: Column) -> Column:
    """Age band; an unknown age falls into the last band."""
    return band(
        [
            (age < 20, AGE_GROUPS[0]),
            (age.between(20, 29), AGE_GROUPS[1]),
            (age.between(30, 39), AGE_GROUPS[2]),
            (age.between(40, 49), AGE_GROUPS[3]),
        ],
        AGE_GROUPS[4],
    )


def report_customers(fact: DataFrame, customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer with dated orders: orders, sales, quantity, products, recency, lifespan,
    age group, segment and average values. Orphan lines form the NULL-key row."""
    today = F.lit(as_of).cast("date")
    lines = dated(fact)
    per_key = lines.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    dim = customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = per_key.join(dim, "customer_key", "left")
    age = calendar_years("birthdate", today)
    lifespan = calendar_months("first_order_date", "last_order_date")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return joined.select(
        "customer_key",
        "customer_number",
        concat_text("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        segment(lifespan, sales).alias("customer_segment"),
        "last_order_date",
        calendar_months("last_order_date", today).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        F.when(sales == 0, F.lit(0).cast("bigint")).otherwise(idiv(sales, orders)).alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(idiv(sales, lifespan)).alias("avg_monthly_spend"),
    )


PRODUCT_GROUP = ("product_id", "product_name", "cost", "product_line", "subcategory", "start_date", "maintenance")


def performance_band(total_sales: Column, thresholds: tuple[int, int] = PERFORMANCE_THRESHOLDS) -> Column:
    high, mid = thresholds
    return band(
        [(total_sales >= high, PERFORMANCE_LABELS[0]), (total_sales >= mid, PERFORMANCE_LABELS[1])],
        PERFORMANCE_LABELS[2],
    )


def report_products(
    fact: DataFrame,
    products: DataFrame,
    as_of: str = AS_OF,
    thresholds: tuple[int, int] = PERFORMANCE_THRESHOLDS,
    by_price: bool = True,
) -> DataFrame:
    """Per product and sale price (or per product with ``by_price=False``): customers,
    orders, quantity, sales, performance band, lifespan, recency and average revenues.

    All lines count, undated ones included; orphan lines form groups with
    NULL product columns.
    """
    today = F.lit(as_of).cast("date")
    # Product rows that agree in all columns of the report form one group, named by its smallest key.
    alike = Window.partitionBy(*PRODUCT_GROUP)
    dim = products.select("product_key", *PRODUCT_GROUP).withColumn("product_group", F.min("product_key").over(alike))
    lines = fact.select("product_key", "price", "customer_key", "order_number", "quantity", "sales_amount", "order_date")
    joined = lines.join(dim.select("product_key", "product_group"), "product_key", "left")
    per = joined.groupBy("product_group", *(["price"] if by_price else [])).agg(
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("sales_amount").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    per = per.join(dim.where("product_key = product_group").drop("product_key"), "product_group", "left")
    lifespan = calendar_months("first_order_date", "last_order_date")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    head = list(PRODUCT_GROUP[:3]) + (["price"] if by_price else []) + ["product_line", "subcategory", "start_date"]
    return per.select(
        *head,
        calendar_months("start_date", today).alias("product_age"),
        "maintenance",
        "total_customers",
        "total_orders",
        "total_quantity_sold",
        "total_sales",
        performance_band(sales, thresholds).alias("product_performance"),
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(idiv(sales, orders)).alias("avg_order_revenue"),
        "first_order_date",
        "last_order_date",
        lifespan.alias("lifespan"),
        F.when(lifespan == 0, sales).otherwise(idiv(sales, lifespan)).alias("average_monthly_revenue"),
        calendar_months("last_order_date", today).alias("recency"),
    )
