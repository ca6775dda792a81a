"""The cleansing report on extracts with one fault each, and the adding-up of customer rows."""

from __future__ import annotations

from datetime import date as D
from datetime import datetime as T

import pytest

from ledgerline.plans import loads
from ledgerline.sources.schemas import BRONZE_SCHEMAS
from ledgerline.sources.warehouse import Warehouse

EXTRACTS = {
    "crm_cust_info": [
        (1, "C1", "Ann", "Lee", "M", "F", D(2020, 1, 1)),
        (1, "C1", "Ann", "Old", "M", "F", D(2019, 1, 1)),
        (1, "C1", "Ann", "Lee", "M", "F", D(2020, 1, 1)),
        (2, "C2", " Bo", "Kay ", "?", None, None),
        (3, "C3", None, "Fox", "S", "M", None),
        (None, "C4", " Cy ", "Z", "?", "?", None),
        (None, "C5", "Di", "Y", "M", "M", None),
    ],
    "crm_prd_info": [
        (1, "AA-BB-1", "p", None, "M ", T(2020, 1, 1), T(2020, 1, 31)),  # as derived
        (2, "AA-BB-1", "p", 5, None, T(2020, 2, 1), None),  # current, and sent as such
        (3, "AA-BB-2", "q", 5, "x", T(2020, 2, 1), T(2019, 1, 1)),
    ],
    "crm_sales_details": [
        ("S1", "1", 1, 20200101, 20200102, 20200103, 10, 2, 5),
        ("S2", "1", 1, 0, 20200102, None, 10, 2, 5),
        ("S3", "1", 1, 20200101, 20200102, 20200103, None, 2, 5),
        ("S4", "1", 1, 20200101, 20200102, 20200103, 10, 2, None),
        ("S5", "1", 1, 20200101, 20200102, 20200103, None, 2, None),  # beyond repair, so unchanged
    ],
    "erp_cust_az12": [("C1", D(2030, 1, 1), "F"), ("C2", D(2025, 1, 1), ""), ("C2", None, None)],
    "erp_loc_a101": [("C-1", " "), ("C-2", "DE")],
    "erp_px_cat_g1v2": [("AA_BB", "A", "B", "Yes")],
}

EXPECTED = {
    ("crm_cust_info", "no_customer_id", 2, 7),
    ("crm_cust_info", "superseded", 2, 7),
    ("crm_cust_info", "trimmed_name", 1, 7),
    ("crm_cust_info", "unknown_marital_status", 1, 7),
    ("crm_cust_info", "unknown_gender", 1, 7),
    ("crm_prd_info", "missing_cost", 1, 3),
    ("crm_prd_info", "unknown_line", 2, 3),
    ("crm_prd_info", "end_date_replaced", 1, 3),
    ("crm_sales_details", "unusable_date", 1, 5),
    ("crm_sales_details", "amount_repaired", 1, 5),
    ("crm_sales_details", "price_repaired", 1, 5),
    ("erp_cust_az12", "future_birth_date", 1, 3),
    ("erp_cust_az12", "unknown_gender", 2, 3),
    ("erp_loc_a101", "unknown_country", 1, 2),
}


@pytest.mark.parametrize("empty", [False, True])
def test_report_counts_each_repair(spark, scratch, empty):
    wh = Warehouse(spark, scratch, namespace=f"t_repairs_{empty}".lower())
    for name, rows in EXTRACTS.items():
        wh.replace_table(spark.createDataFrame([] if empty else rows, BRONZE_SCHEMAS[name]), "bronze", name)
    report = {tuple(r) for r in loads.load_silver_reporting(loads.LoadAudit(wh), "2025-01-01").collect()}
    assert report == ({(table, repair, 0, 0) for table, repair, *_ in EXPECTED} if empty else EXPECTED)
    dropped = sum(n for table, repair, n, _ in report if repair in ("no_customer_id", "superseded"))
    assert dropped + wh.table("silver", "crm_cust_info").count() == len([] if empty else EXTRACTS["crm_cust_info"])
