"""Declared schemas of the six raw extracts and of the silver tables.

Extracts are always bound to these schemas by column position; nothing is
inferred from the data. Every column is nullable because the source systems
enforce nothing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT, INT, STRING, DATE = LongType(), IntegerType(), StringType(), DateType()
DOUBLE, BOOLEAN, TIMESTAMP, TIMESTAMP_NTZ = DoubleType(), BooleanType(), TimestampType(), TimestampNTZType()


def schema(*columns: tuple) -> StructType:
    """A schema of nullable columns from ``(name, type)`` pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


# Bronze: the extracts exactly as received, in file column order.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": schema(("cst_id", BIGINT), ("cst_key", STRING), ("cst_firstname", STRING), ("cst_lastname", STRING), ("cst_marital_status", STRING), ("cst_gndr", STRING), ("cst_create_date", DATE)),
    "crm_prd_info": schema(("prd_id", BIGINT), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT), ("prd_line", STRING), ("prd_start_dt", TIMESTAMP_NTZ), ("prd_end_dt", TIMESTAMP_NTZ)),
    "crm_sales_details": schema(("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT), ("sls_order_dt", INT), ("sls_ship_dt", INT), ("sls_due_dt", INT), ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT)),
    "erp_cust_az12": schema(("cid", STRING), ("bdate", DATE), ("gen", STRING)),
    "erp_loc_a101": schema(("cid", STRING), ("cntry", STRING)),
    "erp_px_cat_g1v2": schema(("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING)),
}

EXTRACTS: tuple[str, ...] = tuple(BRONZE_SCHEMAS)
"""Table names, in load order: CRM customers, products, sales; ERP demographics, locations, categories."""

# Where each extract sits in a source-system drop of comma-separated files.
CSV_LAYOUT: dict[str, str] = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": schema(("cst_id", BIGINT), ("cst_key", STRING), ("cst_firstname", STRING), ("cst_lastname", STRING), ("cst_marital_status", STRING), ("cst_gndr", STRING), ("cst_create_date", DATE), ("dwh_create_date", TIMESTAMP_NTZ)),
    "crm_prd_info": schema(("prd_id", BIGINT), ("cat_id", STRING), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT), ("prd_line", STRING), ("prd_start_dt", DATE), ("prd_end_dt", DATE), ("dwh_create_date", TIMESTAMP_NTZ)),
    "crm_sales_details": schema(("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT), ("sls_order_dt", DATE), ("sls_ship_dt", DATE), ("sls_due_dt", DATE), ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT), ("dwh_create_date", TIMESTAMP_NTZ)),
    "erp_cust_az12": schema(("cid", STRING), ("bdate", DATE), ("gen", STRING), ("dwh_create_date", TIMESTAMP_NTZ)),
    "erp_loc_a101": schema(("cid", STRING), ("cntry", STRING), ("dwh_create_date", TIMESTAMP_NTZ)),
    "erp_px_cat_g1v2": schema(("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING), ("dwh_create_date", TIMESTAMP_NTZ)),
}

GOLD_TABLES: tuple[str, ...] = ("dim_customers", "dim_products", "fact_sales")
REPORTS: tuple[str, ...] = ("report_customers", "report_products")
