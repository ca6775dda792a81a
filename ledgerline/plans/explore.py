"""Exploration of the gold star schema: domains, ranges, totals, magnitudes, rankings.

Queries that group fact lines by a dimension attribute first aggregate the
fact by its surrogate key, then join that (at most one row per dimension
row) to the dimension and aggregate again. The join therefore never sees the
fact's full row count, and hot keys are collapsed map-side by the partial
aggregation before any shuffle. This is exact because the surrogate key is
unique in its dimension and the measures are sums, minima, maxima or counts
of distinct values within a single key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import AS_OF
from ledgerline.functions.exprs import calendar_months, calendar_years, imean
from ledgerline.operators.ranking import magnitude, top_n


def by_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    by: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Sum fact measures per ``key``, attach the dimension's ``by`` columns (orphans get NULL).

    ``measures`` maps an output name to a per-key aggregate whose results
    can be summed again (sums and distinct counts within a key).
    """
    per_key = fact.groupBy(key).agg(*[m.alias(n) for n, m in measures.items()])
    return per_key.join(dim.select(key, *by), key, "left")


def regroup(per_key: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Second-level aggregation of :func:`by_dimension` rows by the dimension columns."""
    return per_key.groupBy(*by).agg(*[F.sum(n).alias(n) for n in names])


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries (NULL for customers without a location row)."""
    return customers.select("country").distinct()


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct product categories (NULL for products whose category id is unknown)."""
    return products.select("category").distinct()


def distinct_subcategories(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory) pairs."""
    return products.select("category", "subcategory").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name), sorted ascending with NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the calendar years and months between them."""
    bounds = fact.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return bounds.select(
        "first_order_date",
        "last_order_date",
        calendar_years("first_order_date", "last_order_date").alias("order_range_in_years"),
        calendar_months("first_order_date", "last_order_date").alias("order_range_in_months"),
    )


def customer_age_range(customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Oldest and youngest birth dates with the calendar-year age of each on ``as_of``."""
    today = F.lit(as_of).cast("date")
    bounds = customers.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    return bounds.select(
        "oldest_birthdate",
        calendar_years("oldest_birthdate", today).alias("oldest_age"),
        "youngest_birthdate",
        calendar_years("youngest_birthdate", today).alias("youngest_age"),
    )


def sales_totals(fact: DataFrame) -> DataFrame:
    """Total sales, total quantity and the truncated mean line amount."""
    return fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        imean("sales_amount").alias("average_selling_price"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    """Fact rows with an order number, and distinct order numbers."""
    return fact.agg(
        F.count("order_number").alias("total_orders"), F.count_distinct("order_number").alias("distinct_orders")
    )


def product_counts(products: DataFrame) -> DataFrame:
    """Products in the dimension, and distinct product names."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"), F.count_distinct("product_name").alias("distinct_products")
    )


def customer_counts(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers in the dimension, and distinct customers with at least one fact line."""
    total = customers.agg(F.count("customer_key").alias("total_customers"), F.lit(None).cast("bigint").alias("ordering_customers"))
    ordering = fact.agg(F.lit(None).cast("bigint").alias("total_customers"), F.count_distinct("customer_key").alias("ordering_customers"))
    both = total.unionByName(ordering)
    return both.agg(F.max("total_customers").alias("total_customers"), F.max("ordering_customers").alias("ordering_customers"))


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Seven headline measures as (measure_name, measure_value) rows.

    The fact is scanned once for its five measures and each dimension once
    for its count; the one-row results are unpivoted and stacked.
    """
    names = {
        "Total Sales": F.sum("sales_amount"),
        "Total Quantity": F.sum("quantity"),
        "Average Sales": imean("sales_amount"),
        "Total Orders": F.count_distinct("order_number"),
        "Total customers who ordered": F.count_distinct("customer_key"),
    }
    parts = [
        _as_rows(fact, names),
        _as_rows(products, {"Total Products": F.count("product_key")}),
        _as_rows(customers, {"Total Customers": F.count("customer_key")}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _as_rows(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    wide = df.agg(*[m.cast("bigint").alias(f"m{i}") for i, m in enumerate(measures.values())])
    pairs = [F.struct(F.lit(n).alias("measure_name"), F.col(f"m{i}").alias("measure_value")) for i, n in enumerate(measures)]
    return wide.select(F.inline(F.array(*pairs)))


def customers_by_country(customers: DataFrame) -> DataFrame:
    return magnitude(customers, ["country"], F.count(F.lit(1)), "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return magnitude(customers, ["gender"], F.count(F.lit(1)), "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    return magnitude(products, ["category"], F.count(F.lit(1)), "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Truncated mean cost per category, highest first."""
    return magnitude(products, ["category"], imean("cost"), "average_cost")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per product category, highest first; orphan lines form the NULL category."""
    per_key = by_dimension(fact, products, "product_key", ["category"], {"total_revenue": F.sum("sales_amount")})
    return magnitude(per_key, ["category"], F.sum("total_revenue"), "total_revenue")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales per customer with first and last name, highest first."""
    by = ["customer_key", "first_name", "last_name"]
    per_key = by_dimension(fact, customers, "customer_key", by[1:], {"total_revenue": F.sum("sales_amount")})
    return magnitude(per_key, by, F.sum("total_revenue"), "total_revenue")


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country, highest first."""
    per_key = by_dimension(fact, customers, "customer_key", ["country"], {"total_sold_items": F.sum("quantity")})
    return magnitude(per_key, ["country"], F.sum("total_sold_items"), "total_sold_items")


def _revenue_by(fact: DataFrame, dim: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    per_key = by_dimension(fact, dim, key, [c for c in by if c != key], {"total_revenue": F.sum("sales_amount")})
    return regroup(per_key, by, ["total_revenue"])


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue."""
    return top_n(_revenue_by(fact, products, "product_key", ["product_name"]), "total_revenue", ["product_name"], n)


def top_subcategories(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` subcategories with the highest revenue."""
    return top_n(_revenue_by(fact, products, "product_key", ["subcategory"]), "total_revenue", ["subcategory"], n)


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top product names by revenue, numbered 1..n."""
    grouped = _revenue_by(fact, products, "product_key", ["product_name"])
    return top_n(grouped, "total_revenue", ["product_name"], n, rank_name="rank_products")


def ranked_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Top customers (key and first name) by revenue, numbered 1..n."""
    by = ["customer_key", "first_name"]
    grouped = _revenue_by(fact, customers, "customer_key", by)
    return top_n(grouped, "total_revenue", by, n, rank_name="rank_customers")


def fewest_orders(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders; customers without orders never appear."""
    by = ["customer_key", "first_name", "last_name"]
    per_key = by_dimension(fact, customers, "customer_key", by[1:], {"total_orders": F.count_distinct("order_number")})
    return top_n(per_key.select(*by, "total_orders"), "total_orders", by, n, highest=False)


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue."""
    grouped = _revenue_by(fact, products, "product_key", ["product_name"])
    return top_n(grouped, "total_revenue", ["product_name"], n, highest=False)

