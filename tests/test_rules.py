"""Cleansing, modelling and analytic rules on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.exprs import calendar_months, calendar_years, concat_text, idiv, percent_text, text_key
from ledgerline.operators.keys import prefer_source
from ledgerline.plans import analytics, explore, reports, silver, star
from ledgerline.sources.schemas import BRONZE_SCHEMAS

D = dt.date


def bronze(spark, name, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMAS[name])


def test_amount_and_price_repair(spark):
    # (raw sales, qty, raw price) -> (sales, price); both repairs read the raw row.
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, -10), (20, 10)),
        ((30, 2, -10), (20, 15)),
        ((20, 2, 0), (0, 10)),
        ((None, 2, None), (None, None)),
        ((20, 0, None), (20, None)),
        ((20, None, 10), (20, 10)),
        ((20, -2, 10), (20, 10)),
    ]
    rows = [(f"SO{i}", "P", 1, 20200101, 20200102, 20200103, s, q, p) for i, ((s, q, p), _) in enumerate(cases)]
    out = silver.silver_sales(bronze(spark, "crm_sales_details", rows)).orderBy("sls_ord_num").collect()
    got = {r.sls_ord_num: (r.sls_sales, r.sls_price) for r in out}
    assert got == {f"SO{i}": want for i, (_, want) in enumerate(cases)}


def test_integer_dates(spark):
    rows = [(f"SO{i}", "P", 1, d, d, d, 1, 1, 1) for i, d in enumerate([20000229, 0, 2000011, 20001301, None, 20230229])]
    out = silver.silver_sales(bronze(spark, "crm_sales_details", rows)).orderBy("sls_ord_num").collect()
    assert [r.sls_order_dt for r in out] == [D(2000, 2, 29), None, None, None, None, None]


def test_integer_dates_agree_with_text_parsing(spark):
    from ledgerline.operators.cleanse import parse_int_date

    days = spark.range(1890, 2060).select((F.col("id") * 10000).alias("y"))
    months = spark.range(0, 14).select((F.col("id") * 100).alias("m"))
    dom = spark.range(0, 33).select(F.col("id").alias("d"))
    grid = days.crossJoin(months).crossJoin(dom).select((F.col("y") + F.col("m") + F.col("d")).cast("int").alias("v"))
    odd = spark.createDataFrame([(0,), (None,), (-1234567,), (2023011,), (123456789,), (99991231,), (10000101,)], "v INT")
    values = grid.unionByName(odd)
    text = F.col("v").cast("string")
    by_text = F.when((F.col("v") != 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    assert values.where(~F.equal_null(parse_int_date("v"), by_text)).count() == 0


def test_latest_customer_row_wins(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee", "m", " f ", D(2001, 1, 1)),
        (1, "CU1", "Ann", "Newer", " S ", "Female", D(2001, 2, 1)),
        (1, "CU1", "Ann", "Undated", "M", "M", None),
        (None, "CU9", "No", "Id", "M", "M", D(2005, 1, 1)),
        (2, "CU2", "Bo", None, "x", None, None),
        (2, "CU2", "Bo", None, "x", None, None),
        (3, "CU3b", "Cy", "Z", "S", "M", D(2002, 1, 1)),
        (3, "CU3a", "Cy", "Z", "S", "M", D(2002, 1, 1)),
    ]
    out = {r.cst_id: r for r in silver.silver_customers(bronze(spark, "crm_cust_info", rows)).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].cst_lastname == "Newer" and out[1].cst_marital_status == "Single" and out[1].cst_gndr == "n/a"
    assert out[2].cst_marital_status == "n/a" and out[2].cst_gndr == "n/a"
    assert out[3].cst_key == "CU3a"


def test_gender_codes_and_text(spark):
    cust = silver.silver_customers(
        bronze(spark, "crm_cust_info", [(i, f"K{i}", "a", "b", "M", g, None) for i, g in enumerate([" f ", "Female", None])])
    )
    assert [r.cst_gndr for r in cust.orderBy("cst_id").collect()] == ["Female", "n/a", "n/a"]
    demo = silver.silver_demographics(bronze(spark, "erp_cust_az12", [(f"K{i}", None, g) for i, g in enumerate([" f ", "Female", None, "x", "MALE "])]))
    assert [r.gen for r in demo.orderBy("cid").collect()] == ["Female", "Female", "n/a", "n/a", "Male"]


def test_product_key_split_line_and_validity(spark):
    ts = dt.datetime
    rows = [
        (1, "XX-YY-AB-12", "n", None, "S ", ts(1999, 3, 1), ts(1990, 1, 1)),
        (2, "XX-YY-AB-12", "n", 5, None, ts(2000, 3, 1), None),
        (3, "XX-YY", "m", -4, "t", ts(2001, 1, 1), None),
        (4, "XX-YY-A", "a", 1, "M", ts(2001, 1, 1), None),
        (5, "XX-ZZ-A", "a", 1, "R", ts(2001, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.silver_products(bronze(spark, "crm_prd_info", rows)).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("XX_YY", "AB-12", 0, "Other sales")
    assert out[1].prd_end_dt == D(2000, 2, 29) and out[2].prd_end_dt is None
    assert (out[3].prd_key, out[3].prd_cost, out[3].prd_line) == ("", -4, "Touring")
    assert out[4].prd_end_dt is None and out[5].prd_end_dt is None and out[4].prd_key == out[5].prd_key == "A"


def test_repeated_product_rows_end_before_start(spark):
    ts = dt.datetime
    row = (7, "AA-BB-C", "c", 1, "M", ts(2010, 5, 1), None)
    out = silver.silver_products(bronze(spark, "crm_prd_info", [row, row])).collect()
    assert sorted((r.prd_end_dt is None) for r in out) == [False, True]
    assert [r.prd_end_dt for r in out if r.prd_end_dt] == [D(2010, 4, 30)]


def test_erp_normalisation(spark):
    demo = silver.silver_demographics(
        bronze(spark, "erp_cust_az12", [("NASK01", D(2002, 1, 1), "M"), ("nasK02", D(2025, 1, 2), "F"), ("K03", D(1910, 5, 5), "F")]),
        as_of="2025-01-01",
    )
    got = {r.cid: r.bdate for r in demo.collect()}
    assert got == {"K01": D(2002, 1, 1), "K02": None, "K03": D(1910, 5, 5)}
    loc = silver.silver_locations(
        bronze(spark, "erp_loc_a101", [("K-0-1", " de"), ("K2", "USA"), ("K3", " "), ("K4", None), ("K5", " peru "), ("K6 ", "us")])
    )
    assert {r.cid: r.cntry for r in loc.collect()} == {
        "K01": "Germany",
        "K2": "United States",
        "K3": "n/a",
        "K4": "n/a",
        "K5": "peru",
        "K6 ": "United States",
    }


def test_expressions(spark):
    df = spark.createDataFrame(
        [(-7, 2, D(2000, 12, 31), D(2001, 1, 1), None, "Al", " ab ")],
        "a INT, b INT, d1 DATE, d2 DATE, n STRING, s STRING, k STRING",
    )
    r = df.select(
        idiv("a", "b").alias("q"),
        idiv("a", F.lit(0)).alias("z"),
        calendar_years("d1", "d2").alias("y"),
        calendar_months("d1", "d2").alias("m"),
        concat_text("s", F.lit(" "), "n").alias("name"),
        text_key("k").alias("key"),
    ).first()
    assert (r.q, r.z, r.y, r.m, r.name, r.key) == (-3, None, 1, 1, "Al ", " AB")


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 2), (1, 8), (7, 10000), (1, 3), (2, 3), (None, 5), (5, 5), (1, 0)], "p BIGINT, w BIGINT")
    got = [r.t for r in df.select(percent_text("p", "w").alias("t")).collect()]
    assert got == ["50%", "12.5%", "0.07%", "33.33%", "66.67%", "%", "100%", "%"]


def test_gender_preference(spark):
    df = spark.createDataFrame([("n/a", "Male"), ("Female", "Male"), ("n/a", None)], "c STRING, e STRING")
    coded = [r.g for r in df.select(prefer_source(F.col("c"), F.col("e"), "na").alias("g")).collect()]
    fallback = [r.g for r in df.select(prefer_source(F.col("c"), F.col("e"), "n/a").alias("g")).collect()]
    assert coded == ["n/a", "Female", "n/a"]
    assert fallback == ["Male", "Female", "n/a"]


def test_cost_bands_and_segments(spark):
    products = spark.createDataFrame([(i, c) for i, c in enumerate([99, 100, 500, 501, 1000, 1001, None])], "product_key INT, cost INT")
    banded = [r.b for r in products.select(analytics.cost_band(F.col("cost")).alias("b")).orderBy("product_key").collect()]
    assert banded == ["BELOW 100", "100 - 500", "100 - 500", "500 - 1000", "500 - 1000", "Above 1000", "Above 1000"]
    spans = spark.createDataFrame([(12, 5001), (12, 5000), (13, 5000), (11, 5001), (11, 10), (None, 10)], "l INT, s BIGINT")
    coded = [r.x for r in spans.select(analytics.segment(F.col("l"), F.col("s")).alias("x")).collect()]
    documented = [r.x for r in spans.select(analytics.segment(F.col("l"), F.col("s"), "documented").alias("x")).collect()]
    assert coded == ["VIP", "Regular", "NEW", "NEW", "Regular", "NEW"]
    assert documented == ["VIP", "Regular", "Regular", "NEW", "NEW", "NEW"]


def _star_inputs(spark):
    ts = dt.datetime
    cust = bronze(spark, "crm_cust_info", [(1, "CU1", "Al", None, "M", "M", D(2000, 1, 1)), (2, "CU2", "Bea", "Cole", "S", "F", D(2000, 1, 1))])
    demo = bronze(spark, "erp_cust_az12", [("NASCU1", None, "Male"), ("cu2 ", D(1990, 6, 1), "Female")])
    loc = bronze(spark, "erp_loc_a101", [("CU-2", "DE")])
    prd = bronze(
        spark,
        "crm_prd_info",
        [(10, "AA-BB-P1", "Bolt", 1, "M", ts(1998, 1, 1), None), (11, "AA-BB-P2", "Nut", 2, "R", ts(1998, 1, 1), None)],
    )
    cat = bronze(spark, "erp_px_cat_g1v2", [("AA_BB", "Parts", "Small", "No")])
    sales = bronze(
        spark,
        "crm_sales_details",
        [
            ("SO1", "P1", 1, 19981231, 19990105, 19990110, 10, 1, 10),
            ("SO2", "p1 ", 1, 20000101, 20000105, 20000110, 15, 1, 15),
            ("SO3", "ZZ-9", 2, 20000301, 20000305, 20000310, 5, 1, 5),
            ("SO4", "P2", -1, 0, 20000305, 20000310, 7, 1, 7),
        ],
    )
    return silver.silver_tables(
        {"crm_cust_info": cust, "erp_cust_az12": demo, "erp_loc_a101": loc, "crm_prd_info": prd, "erp_px_cat_g1v2": cat, "crm_sales_details": sales},
        as_of="2002-01-01",
    )


def test_star_schema_small(spark):
    s = _star_inputs(spark)
    st = star.build_star(s)
    customers = {r.customer_id: r for r in st.customers.collect()}
    assert [customers[i].customer_key for i in (1, 2)] == [1, 2]
    assert customers[2].country == "Germany" and customers[1].country is None and customers[1].birthdate is None
    fact = {r.order_number: r for r in st.fact.collect()}
    assert fact["SO2"].product_key == fact["SO1"].product_key is not None
    assert fact["SO3"].product_key is None and fact["SO4"].customer_key is None
    orphans = {r.order_number: (r.missing_product, r.missing_customer) for r in star.fact_orphans(s["crm_sales_details"], st.products, st.customers).collect()}
    assert orphans == {"SO3": (True, False), "SO4": (False, True)}


def test_reports_and_performance_small(spark):
    st = star.build_star(_star_inputs(spark))
    rc = {r.customer_key: r for r in reports.report_customers(st.fact, st.customers, as_of="2002-01-01").collect()}
    al = rc[1]
    assert al.customer_name == "Al " and al.age_group == "50 and above" and al.age is None
    assert (al.total_orders, al.total_sales, al.lifespan, al.avg_monthly_spend, al.recency) == (2, 25, 13, 1, 24)
    perf = analytics.product_performance(st.fact, st.products).where(F.col("product_name") == "Bolt").collect()
    assert [(r.order_year, r.current_sales, r.avg_sales, r.avg_change, r.py_change) for r in perf] == [
        (1998, 10, 12, "Below Avg", "No Change"),
        (2000, 15, 12, "Above Avg", "Increase"),
    ]
    by_product = reports.report_products(st.fact, st.products, as_of="2002-01-01", thresholds=(20, 15), by_price=False)
    got = {r.product_name: (r.total_sales, r.product_performance) for r in by_product.collect()}
    assert got == {"Bolt": (25, "High-performer"), "Nut": (7, "low-performer"), None: (5, "low-performer")}
    by_price = reports.report_products(st.fact, st.products, as_of="2002-01-01", thresholds=(20, 15)).collect()
    bolt = sorted((r.price, r.total_sales, r.product_performance) for r in by_price if r.product_name == "Bolt")
    assert bolt == [(10, 10, "low-performer"), (15, 15, "Mid-Range")]


def test_performance_bands(spark):
    df = spark.createDataFrame([(199999,), (200000,), (500000,), (None,)], "s BIGINT")
    got = [r.b for r in df.select(reports.performance_band(F.col("s")).alias("b")).collect()]
    assert got == ["low-performer", "Mid-Range", "High-performer", "low-performer"]


def test_order_range_and_mean_cost(spark):
    fact = spark.createDataFrame([(D(2000, 12, 31),), (D(2001, 1, 1),), (None,)], "order_date DATE")
    r = explore.order_date_range(fact).first()
    assert (r.order_range_in_years, r.order_range_in_months) == (1, 1)
    prods = spark.createDataFrame([(1, "A", 1), (2, "A", 2), (3, None, None)], "product_key INT, category STRING, cost INT")
    got = {r.category: r.average_cost for r in explore.avg_cost_by_category(prods).collect()}
    assert got == {"A": 1, None: None}


def test_silver_outputs_have_declared_schemas(spark, data_dir):
    from ledgerline.sources.extracts import read_sources
    from ledgerline.sources.schemas import SILVER_SCHEMAS

    tables = silver.silver_tables(read_sources(spark, f"{data_dir}/sf0.001"))
    for name, df in tables.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SILVER_SCHEMAS[name]], name


def test_star_invariants_hold(spark, data_dir):
    from ledgerline import jobs

    got = {r.invariant: (r.holds, r.detail) for r in jobs.star_schema_invariants(spark, f"{data_dir}/sf0.001").collect()}
    for name in ("customer_keys_dense", "product_keys_dense", "fact_customer_keys_known", "fact_product_keys_known", "category_totals_add_up"):
        assert got[name] == (True, 0), name
    assert got["fact_covers_silver"][0]


def test_percent_text_rounds_once(spark):
    df = spark.createDataFrame([(1234499999, 10**10), (1234500000, 10**10), (1234500001, 10**10), (-1234500000, 10**10), (None, 5), (5, 0)], "p BIGINT, w BIGINT")
    got = [r.t for r in df.select(percent_text("p", "w").alias("t")).collect()]
    assert got == ["12.34%", "12.35%", "12.35%", "-12.35%", "%", "%"]


def test_cost_segments_count_products_by_band(spark):
    from ledgerline.plans.analytics import cost_segments

    costs = [0, 99, 100, 500, 501, 1000, 1001, 5000, 7000, None]
    got = cost_segments(spark.createDataFrame([(c,) for c in costs], "cost INT")).collect()
    assert {tuple(r) for r in got} == {("BELOW 100", 2), ("100 - 500", 2), ("500 - 1000", 2), ("Above 1000", 4)}
