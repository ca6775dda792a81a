"""Silver to gold: the customer and product dimensions and the sales fact.

Text ids from different systems match ignoring letter case and trailing
spaces (leading spaces count), the way the source systems compared them.
Joins are left joins, so nothing is lost: a sale without a matching product
or customer keeps a NULL key, and a sale matching two dimension rows appears
once per match. Catalyst broadcasts sides whose size estimate is under the
broadcast threshold (the category lookup), and AQE re-plans the rest at run
time from measured sizes and splits skewed partitions such as a trade-counter
customer's lines. Only the fact's customer join is hinted: it hashes the
customers instead of sorting all lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.exprs import text_key
from ledgerline.operators.keys import dense_key, prefer_source

DIM_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
DIM_PRODUCT_COLUMNS = (
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)
def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions still valid: those without an end date."""
    return df.where(F.col(end).isNull())


def collapse_copies(df: DataFrame, count_name: str) -> DataFrame:
    """One row per distinct row of ``df`` with the number of its copies as ``count_name``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def repeat_rows(df: DataFrame, times: Column, block: int = 4096) -> DataFrame:
    """Each row ``times`` times, made from arrays of at most ``block`` numbers or blocks."""
    blocks = df.withColumn("_times", times).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / block).cast("int"))))
    inner = F.least(F.lit(block), F.col("_times") - F.col("_block") * block).cast("int")
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), inner))).drop("_times", "_block", "_copy")


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    missing_gender: str = "na",
    keyed: bool = True,
) -> DataFrame:
    """Customer dimension over silver customers, demographics and locations.

    Gender is the CRM value unless it equals ``missing_gender``, then the ERP
    value, then ``n/a``. The default marker ``na`` never occurs in silver
    data, so by default the CRM value always wins; ``missing_gender="n/a"``
    lets the ERP gender fill in unknown CRM genders. ``customer_key`` numbers
    the rows 1..N by customer id (remaining columns break ties); without
    ``keyed`` the column is left out, and with it the work of numbering.
    """
    c = customers.withColumn("_k", text_key("cst_key"))
    # Exact copies in the ERP tables are collapsed map-side before the join,
    # so a customer number repeated many times is not shuffled row by row;
    # the copies come back after the join. What remains of a customer number
    # are its distinct birth dates, genders and countries, which are few.
    d = collapse_copies(demographics.select(text_key("cid").alias("_k"), "bdate", "gen"), "_dn")
    loc = collapse_copies(locations.select(text_key("cid").alias("_k"), "cntry"), "_ln")
    joined = c.join(d, "_k", "left").join(loc, "_k", "left")
    copies = F.coalesce(F.col("_dn"), F.lit(1)) * F.coalesce(F.col("_ln"), F.lit(1))
    joined = repeat_rows(joined, copies)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen"), missing_gender).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("_crm_gender"),
    )
    if not keyed:
        return rows.drop("_crm_gender")
    # Keys do not depend on the gender rule: ties are broken on the CRM gender.
    tie_break = ["_crm_gender" if c == "gender" else c for c in DIM_CUSTOMER_COLUMNS[1:]]
    order = [F.col(c).asc_nulls_first() for c in tie_break]
    return dense_key(rows, order, "customer_key").drop("_crm_gender")


def dim_products(products: DataFrame, categories: DataFrame, keyed: bool = True) -> DataFrame:
    """Product dimension: current versions with their category attributes.

    ``product_key`` numbers the rows 1..N by start date, product number and
    product id (remaining columns break ties). A product number filed under
    two category ids keeps both rows. Without ``keyed`` the rows have no number.
    """
    current = current_versions(products, "prd_end_dt").withColumn("_k", text_key("cat_id"))
    lookup = categories.select(text_key("id").alias("_k"), "cat", "subcat", "maintenance")
    joined = current.join(lookup, "_k", "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    if not keyed:
        return rows
    leading = ["start_date", "product_number", "product_id"]
    rest = [c for c in DIM_PRODUCT_COLUMNS[1:] if c not in leading]
    order = [F.col(c).asc_nulls_first() for c in leading + rest]
    return dense_key(rows, order, "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: silver order lines with product and customer surrogate keys.

    Every line maps to the current version of its product, whatever its date.
    """
    pk = products.select(text_key("product_number").alias("_pk"), "product_key")
    # Only the customers of a partition are held in memory; the lines, many times more, pass by unsorted.
    ck = customers.select(F.col("customer_id").alias("_ck"), "customer_key").hint("shuffle_hash")
    joined = (
        sales.withColumn("_pk", text_key("sls_prd_key"))
        .join(pk, "_pk", "left")
        .join(ck, F.col("sls_cust_id") == F.col("_ck"), "left")
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def fact_multiplicity(products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many fact rows one order line becomes: dimension rows per product number and per customer id.

    A line matching k product rows and m customer rows appears k * m times in
    the fact (a missing match counts as one), so it adds k * m times its
    amount to its day.
    """
    per_product = products.groupBy(text_key("product_number").alias("_pk")).agg(F.count(F.lit(1)).alias("_pm"))
    per_customer = customers.groupBy(F.col("customer_id").alias("_ck")).agg(F.count(F.lit(1)).alias("_cm"))
    return per_product, per_customer


def unkeyed_sales(silver: dict[str, DataFrame]) -> DataFrame:
    """The rows of :func:`fact_sales` without their keys, for figures that need none.

    Neither dimension is numbered or written; a line only has to appear as often
    as in the fact.
    """
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], keyed=False)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], keyed=False)
    # Lines without several matches, nearly all, aren't repeated.
    per_product, per_customer = fact_multiplicity(products, customers)
    matched = (
        silver["crm_sales_details"].withColumn("_pk", text_key("sls_prd_key"))
        .join(per_product.where("_pm > 1"), "_pk", "left")
        .join(per_customer.where("_cm > 1"), F.col("sls_cust_id") == F.col("_ck"), "left")
    )
    lines = repeat_rows(matched, F.coalesce("_pm", F.lit(1)) * F.coalesce("_cm", F.lit(1)))
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def fact_orphans(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver order lines whose product number or customer id finds no dimension row.

    Matching is as in :func:`fact_sales`, but against the distinct dimension
    keys, so each line appears at most once (repeated lines stay repeated).
    """
    known_p = products.select(text_key("product_number").alias("_pk")).distinct().withColumn("_hp", F.lit(True))
    known_c = customers.select(F.col("customer_id").alias("_ck")).distinct().withColumn("_hc", F.lit(True))
    flagged = (
        sales.withColumn("_pk", text_key("sls_prd_key"))
        .join(known_p, "_pk", "left")
        .join(known_c, F.col("sls_cust_id") == F.col("_ck"), "left")
        .select(
            F.col("sls_ord_num").alias("order_number"),
            F.col("sls_prd_key").alias("product_number"),
            F.col("sls_cust_id").alias("customer_id"),
            F.col("_hp").isNull().alias("missing_product"),
            F.col("_hc").isNull().alias("missing_customer"),
        )
    )
    return flagged.where(F.col("missing_product") | F.col("missing_customer"))


@dataclass(frozen=True)
class Star:
    """The three gold tables, built so the fact's keys agree with the dimensions'."""

    customers: DataFrame
    products: DataFrame
    fact: DataFrame


def build_star(silver: dict[str, DataFrame], missing_gender: str = "na") -> Star:
    """Dimensions first (their keys are materialised once), then the fact over them."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], missing_gender)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Star(customers, products, fact)
