"""Sales costed at the product version that was valid on the order date."""

from __future__ import annotations

from datetime import date as D

from ledgerline.plans.analytics import margin_by_product_version

VERSIONS = "prd_id LONG, prd_key STRING, prd_cost INT, prd_start_dt DATE, prd_end_dt DATE"
SALES = "sls_prd_key STRING, sls_order_dt DATE, sls_quantity INT, sls_sales INT"


def test_gaps_overlaps_and_two_categories(spark):
    versions = [
        (1, "AB-1", 10, D(2020, 1, 1), D(2020, 6, 30)),
        (2, "AB-1", 12, D(2020, 8, 1), None),  # July is a gap
        (3, "ab-1 ", 50, D(2020, 12, 1), None),  # the same number under another category
        (4, "CD-2", 7, D(2020, 1, 1), D(2019, 12, 31)),  # replaced at once by its copy
        (4, "CD-2", 7, D(2020, 1, 1), D(2020, 3, 31)),
        (5, "CD-2", 9, D(2020, 3, 1), None),  # overlaps with the one before
        (6, "EF-3", 1, D(2020, 1, 1), None),
    ]
    sales = [
        ("AB-1", D(2020, 1, 1), 1, 15), ("ab-1", D(2020, 6, 30), 2, 30), ("AB-1", D(2020, 6, 30), 2, 30),
        ("AB-1", D(2020, 7, 1), 1, 16), ("AB-1", D(2019, 12, 31), 1, 17), ("AB-1", None, 1, 18), (None, D(2020, 1, 1), 1, 19), ("ZZ-9", D(2020, 1, 1), None, 20),
        ("AB-1", D(2020, 8, 1), 3, 30), ("AB-1 ", D(2021, 1, 1), 1, 40),
        ("CD-2", D(2020, 2, 1), 1, None), ("CD-2", D(2020, 3, 15), 2, 20),
    ]
    got = margin_by_product_version(spark.createDataFrame(sales, SALES), spark.createDataFrame(versions, VERSIONS))
    assert got.columns == ["prd_id", "product_number", "cost", "total_quantity", "total_sales", "total_cost", "gross_margin"]
    assert {tuple(r) for r in got.collect()} == {
        (None, None, None, 4, 90, None, None),
        (1, "AB-1", 10, 5, 75, 50, 25),
        (2, "AB-1", 12, 4, 70, 48, 22),
        (3, "ab-1 ", 50, 1, 40, 50, -10),
        (4, "CD-2", 7, 3, 20, 21, -1),
        (5, "CD-2", 9, 2, 20, 18, 2),
    }
