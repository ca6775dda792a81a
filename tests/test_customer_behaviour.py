"""Retention and companion products on small made-up sales with known answers."""

from __future__ import annotations

from datetime import date

from ledgerline.plans import analytics


def test_customers_stay_in_the_cohort_of_their_first_month(spark):
    lines = [
        (1, date(2024, 1, 31), 10),
        (1, date(2024, 1, 2), 5),
        (1, date(2025, 2, 1), None),
        (2, date(2024, 1, 9), 20),
        (3, date(2024, 2, 9), 7),
        (None, date(2023, 1, 1), 99),
        (3, None, 99),
    ]
    fact = spark.createDataFrame(lines, "customer_key LONG, order_date DATE, sales_amount INT")
    rows = sorted(tuple(r) for r in analytics.customer_retention(fact).collect())
    assert rows == [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 35),
        (date(2024, 1, 1), 13, 2, 1, 0.5, None),
        (date(2024, 2, 1), 0, 1, 1, 1.0, 7),
    ]


def test_companions_share_orders_and_ties_go_by_number(spark):
    orders = {"1": ["a", "B ", "c", "A"], "2": ["A", "b"], "3": ["A"], "4": ["D", None], "5": ["B", "C"], "6": ["C", "A"]}
    lines = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "sls_ord_num STRING, sls_prd_key STRING")
    rows = sorted(tuple(r) for r in analytics.bought_together(lines, 1).collect())
    assert rows == [("A", 1, "B", 2, 4), ("B", 1, "A", 2, 3), ("C", 1, "A", 2, 3)]
