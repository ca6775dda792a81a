"""Sales analytics over the star schema: trends, running totals, performance, segments.

Period queries aggregate the fact first; windows then run over the
aggregated rows (one per period, product-year or category), which stay small
whatever the fact's size. Empty periods never get a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.exprs import band, calendar_months, idiv, imean, percent_text, text_key
from ledgerline.plans.explore import by_dimension, regroup

def dated(fact: DataFrame) -> DataFrame:
    """Fact lines that have an order date."""
    return fact.where(F.col("order_date").isNotNull())


def _three(fact: DataFrame, periods: list[Column]) -> DataFrame:
    out = dated(fact).groupBy(*periods).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    )
    return out.orderBy(*[p for p in out.columns[: len(periods)]])


def month_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def year_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "year")


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Total sales per order date, in date order."""
    return dated(fact).groupBy("order_date").agg(F.sum("sales_amount").alias("total_sales")).orderBy("order_date")


def sales_by_month_of_year(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per month number, all years pooled."""
    return _three(fact, [F.month("order_date").alias("order_month")])


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per year and month number."""
    return _three(fact, [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")])


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per month, keyed by the month's first day."""
    return _three(fact, [month_start().alias("order_date")])


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year."""
    return _three(fact, [F.year("order_date").alias("order_year")])


def _monthly_sales(fact: DataFrame) -> DataFrame:
    return dated(fact).groupBy(month_start().alias("order_date")).agg(F.sum("sales_amount").alias("total_sales"))


def running_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales with the running total since the first month."""
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _monthly_sales(fact)
        .withColumn("running_total_sales", F.sum("total_sales").over(upto))
        .orderBy("order_date")
    )


def running_sales_partitioned(fact: DataFrame, reset: str = "month") -> DataFrame:
    """Monthly sales with a running total that restarts every ``reset`` period.

    ``reset="month"`` restarts every month, so the running total equals the
    month's total; ``reset="year"`` gives a year-to-date total.
    """
    upto = (
        Window.partitionBy(F.trunc(F.col("order_date"), reset))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _monthly_sales(fact)
        .withColumn("running_total_sales", F.sum("total_sales").over(upto))
        .orderBy("order_date")
    )


def sales_year_to_date(fact: DataFrame) -> DataFrame:
    """Monthly sales with a year-to-date total restarting each January."""
    return running_sales_partitioned(fact, reset="year")


def running_sales_yearly(fact: DataFrame) -> DataFrame:
    """Yearly sales, their running total, and the cumulative mean of yearly mean prices.

    Both means truncate to integers: the year's mean price, then the mean of
    those over this and all earlier years.
    """
    yearly = dated(fact).groupBy(year_start().alias("order_date")).agg(
        F.sum("sales_amount").alias("total_sales"), imean("price").alias("avg_price")
    )
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(upto).alias("running_total_sales"),
        idiv(F.sum("avg_price").over(upto), F.count("avg_price").over(upto)).alias("moving_average"),
    ).orderBy("order_date")


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's yearly mean and its previous sales year."""
    lines = dated(fact).select(F.year("order_date").alias("order_year"), "product_key", "sales_amount")
    per_key = lines.groupBy("order_year", "product_key").agg(F.sum("sales_amount").alias("current_sales"))
    named = per_key.join(products.select("product_key", "product_name"), "product_key", "left")
    yearly = regroup(named, ["order_year", "product_name"], ["current_sales"])
    whole = Window.partitionBy("product_name")
    prior = Window.partitionBy("product_name").orderBy("order_year")
    avg_sales = idiv(F.sum("current_sales").over(whole), F.count("current_sales").over(whole))
    py_sales = F.lag("current_sales").over(prior)
    out = yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        avg_sales.alias("avg_sales"),
        py_sales.alias("py_sales"),
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        band([(diff_avg > 0, "Above Avg"), (diff_avg < 0, "Below Avg")], "Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        band([(diff_py > 0, "Increase"), (diff_py < 0, "Decrease")], "No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales, overall sales and its share as percentage text; smallest first."""
    per_key = by_dimension(fact, products, "product_key", ["category"], {"total_sales": F.sum("sales_amount")})
    cats = regroup(per_key, ["category"], ["total_sales"])
    overall = F.sum("total_sales").over(Window.partitionBy())
    return (
        cats.withColumn("overall_sales", overall)
        .withColumn("percentage_of_total", percent_text("total_sales", "overall_sales"))
        .orderBy(F.col("total_sales").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


COST_BANDS = ("BELOW 100", "100 - 500", "500 - 1000", "Above 1000")


def cost_band(cost: Column) -> Column:
    """First matching band: below 100; 100-500; 500-1000 (bounds inclusive); else (NULL too) above 1000."""
    return band(
        [(cost < 100, COST_BANDS[0]), (cost.between(100, 500), COST_BANDS[1]), (cost.between(500, 1000), COST_BANDS[2])],
        COST_BANDS[3],
    )


def cost_segments(products: DataFrame) -> DataFrame:
    """Products per cost band, largest band first."""
    counted = products.groupBy(cost_band(F.col("cost")).alias("cost_range")).agg(
        F.count(F.lit(1)).alias("total_products")
    )
    return counted.orderBy(F.desc("total_products"), "cost_range")


def segment(lifespan: Column, spending: Column, rule: str = "coded", months: int = 12, threshold: int = 5000) -> Column:
    """Customer segment from history length (months) and total spending.

    ``rule="coded"``: VIP if at least ``months`` months and more than
    ``threshold``; Regular if at most ``months`` months and at most
    ``threshold``; otherwise NEW. ``rule="documented"``: VIP and Regular both
    need at least ``months`` months, split by spending; shorter histories are
    NEW. Unknown history or spending is NEW.
    """
    vip = (lifespan >= months) & (spending > threshold)
    if rule == "coded":
        regular = (lifespan <= months) & (spending <= threshold)
    elif rule == "documented":
        regular = (lifespan >= months) & (spending <= threshold)
    else:
        raise ValueError(f"unknown segment rule {rule!r}")
    return band([(vip, "VIP"), (regular, "Regular")], "NEW")


def customer_segments(fact: DataFrame, rule: str = "coded") -> DataFrame:
    """Per customer key: total spending, months from first to last order, and segment.

    Orphan lines form the NULL-key row. The customer dimension adds no column
    here and its key is unique, so the fact is grouped directly.
    """
    per = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_spending"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    lifespan = calendar_months("_first", "_last")
    return per.select(
        "customer_key",
        "total_spending",
        lifespan.alias("lifespan"),
        segment(lifespan, F.col("total_spending"), rule).alias("customer_segment"),
    )


def customer_segment_counts(fact: DataFrame) -> DataFrame:
    """Customers per coded segment, largest first (the orphan row adds nothing)."""
    counted = customer_segments(fact).groupBy("customer_segment").agg(F.count("customer_key").alias("total_customers"))
    return counted.orderBy(F.desc("total_customers"), "customer_segment")


APPROX_RSD = 0.01
"""Relative standard deviation of the distinct-count sketches (HyperLogLog++)."""


def approx_product_reach(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per product key: exact sales, and sketched distinct customers and orders.

    The sketches merge map-side, so a best-selling product costs no more
    than any other. They begin small and grow with the distinct values they
    see, so memory doesn't fill up when there are very many products.
    """
    bits = math.ceil(2 * math.log2(1.04 / rsd))
    return fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", bits)).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_number", bits)).alias("approx_orders"),
    )


def approx_customers_by_month(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per month (first day): exact sales and a sketched count of distinct buying customers."""
    return (
        dated(fact)
        .groupBy(month_start().alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        )
        .orderBy("order_date")
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order: customers active and sales in each later month with orders.

    Lines are summed up per customer and month first, so the window over a
    customer sees one row per month, however much the customer buys.
    """
    months = dated(fact).where("customer_key IS NOT NULL").groupBy("customer_key", month_start().alias("month")).agg(F.sum("sales_amount").alias("sales"))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month",
        since.cast("int").alias("months_since_first"),
        size.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / size).alias("active_share"),
        "total_sales",
    )


def bought_together(lines: DataFrame, companions: int = 5) -> DataFrame:
    """The products most often in the same order as each product, from raw order lines.

    Product numbers are compared in upper case without trailing spaces. Each
    pair of an order is counted once, then read from both sides.
    """
    product = F.upper(F.rtrim(F.col("sls_prd_key")))
    items = lines.select(F.col("sls_ord_num").alias("order"), product.alias("product")).where("product IS NOT NULL").distinct()
    other = items.select("order", F.col("product").alias("companion"))
    pairs = items.join(other, "order").where("product < companion").groupBy("product", "companion").agg(F.count(F.lit(1)).alias("shared_orders"))
    both = pairs.select(F.inline(F.array(F.struct("product", "companion", "shared_orders"), F.struct(F.col("companion").alias("product"), F.col("product").alias("companion"), "shared_orders"))))
    best = Window.partitionBy("product").orderBy(F.desc("shared_orders"), "companion")
    ranked = both.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions)
    orders = items.groupBy("product").agg(F.count(F.lit(1)).alias("product_orders"))
    return ranked.join(orders, "product").select(F.col("product").alias("product_number"), "companion_rank", F.col("companion").alias("companion_number"), "shared_orders", "product_orders")


def margin_by_product_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Gross margin per product version, each silver sales line costed at the version valid on its order date.

    A version is valid from its start to its end date, both included. A product
    number filed under two categories can have two valid versions; the line
    counts for both. Lines without a version (unknown product, no date, sold
    before the first version) form one row with NULL in the version's columns.

    Lines are summed up per product and day before they meet the versions, so
    a best seller brings no more rows than there are days. A version that a
    copy of itself replaces at once ends before it starts and drops out.
    """
    daily = sales.groupBy(text_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")).agg(F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales"))
    valid = versions.where("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt").select(text_key("prd_key").alias("number"), "prd_id", "prd_key", "prd_cost", "prd_start_dt", "prd_end_dt")
    on_sale = (F.col("day") >= F.col("prd_start_dt")) & (F.col("prd_end_dt").isNull() | (F.col("day") <= F.col("prd_end_dt")))
    costed = daily.join(valid, (F.col("product") == F.col("number")) & on_sale, "left")
    per_version = costed.groupBy("prd_id", F.col("prd_key").alias("product_number"), F.col("prd_cost").alias("cost")).agg(F.sum("quantity").alias("total_quantity"), F.sum("sales").alias("total_sales"))
    total_cost = F.col("cost") * F.col("total_quantity")
    # Without a version there is no cost, so these are NULL there.
    return per_version.withColumn("total_cost", total_cost).withColumn("gross_margin", F.col("total_sales") - F.col("total_cost"))
