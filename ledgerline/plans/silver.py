"""Bronze to silver: one cleansing job per extract.

Each job is a single projection over its bronze table, except customers
(one row kept per id) and products (each version's end date comes from the
next version). Every silver row carries ``dwh_create_date``, the load time.
``keep`` names further bronze columns to pass on unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import AS_OF, LOAD_TIME
from ledgerline.functions.exprs import map_codes
from ledgerline.operators.cleanse import (
    GENDER_CODES,
    GENDER_TEXT,
    MARITAL_STATUS,
    PRODUCT_LINES,
    category_id,
    close_validity,
    decode,
    fill_missing,
    keep_latest,
    normalise_country,
    null_after,
    parse_int_date,
    product_number,
    remove_chars,
    repaired_amount,
    repaired_price,
    stamp_load_time,
    strip_prefix,
    trim_columns,
)
from ledgerline.sources.schemas import SILVER_SCHEMAS


def load_stamp(load_time: str) -> F.Column:
    return F.lit(load_time).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(bronze: DataFrame, load_time: str = LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """One current row per customer id, names trimmed, codes decoded.

    Rows without an id are dropped. Per id the row with the latest create
    date wins (a missing date loses); ties go to the smallest
    (key, first name, last name, marital code, gender code). The key itself
    is kept as sent.
    """
    latest = keep_latest(
        bronze,
        ["cst_id"],
        "cst_create_date",
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    cleaned = trim_columns(latest, ["cst_firstname", "cst_lastname"])
    cleaned = decode(decode(cleaned, "cst_marital_status", MARITAL_STATUS), "cst_gndr", GENDER_CODES)
    columns = SILVER_SCHEMAS["crm_cust_info"].names
    return stamp_load_time(cleaned, load_time).select(*columns, *keep)


def silver_products(bronze: DataFrame, load_time: str = LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Every product version, with category id and product number split out of the key.

    Missing costs become 0; line codes are decoded. A version's end date is
    the next version's start (same raw key, by start then id) minus one day,
    and NULL for the current version; the end date sent by the source is
    ignored.
    """
    versions = close_validity(fill_missing(bronze, {"prd_cost": 0}), "prd_key", "prd_start_dt", "prd_id", "_end")
    return versions.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        "prd_cost",
        map_codes("prd_line", PRODUCT_LINES, default="na").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        load_stamp(load_time),
        *keep,
    )


def silver_sales(bronze: DataFrame, load_time: str = LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Every order line with parsed dates and repaired amount and price.

    Map-only: each line is cleansed on its own, so this also runs unchanged
    on a stream. Both repairs read the raw line.
    """
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(load_time),
        *keep,
    )


def silver_demographics(bronze: DataFrame, as_of: str = AS_OF, load_time: str = LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Demographic rows with the ``NAS`` prefix stripped, future birth dates nulled and gender mapped."""
    return bronze.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        map_codes("gen", GENDER_TEXT).alias("gen"),
        load_stamp(load_time),
        *keep,
    )


def silver_locations(bronze: DataFrame, load_time: str = LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Location rows with dashes removed from customer numbers and countries named."""
    return bronze.select(
        remove_chars("cid", "-").alias("cid"),
        normalise_country("cntry").alias("cntry"),
        load_stamp(load_time),
        *keep,
    )


def silver_categories(bronze: DataFrame, load_time: str = LOAD_TIME) -> DataFrame:
    """The category lookup copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(load_time))


def silver_tables(
    bronze: dict[str, DataFrame], as_of: str = AS_OF, load_time: str = LOAD_TIME
) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by table name."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], load_time),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], load_time),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], load_time),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, load_time),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], load_time),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], load_time),
    }
