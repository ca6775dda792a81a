"""Runnable jobs: one function per warehouse job, each taking ``(spark, source_dir)``.

``source_dir`` holds the six extracts as typed Parquet files named after
their tables (``crm_cust_info.parquet`` ...). Each job reads what it needs
from there, so its work grows with the extracts. Jobs whose purpose is to
write (the layer loads, the silver tables, the published gold tables) write
to the session's warehouse under ``spark.checkpoint.dir`` and return what
they wrote; the analytical jobs build the star schema in the same plan and
return their result without writing.

Results are reproducible: the as-of date is :data:`ledgerline.AS_OF` and
the silver load time :data:`ledgerline.LOAD_TIME`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import AS_OF, LOAD_TIME
from ledgerline.plans import analytics, catalogue, checks, dashboard, explore, loads, reports, silver, star
from ledgerline.session import fit_partitions
from ledgerline.sources.extracts import read_sources
from ledgerline.sources.warehouse import Warehouse


def bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, "parquet")


def silver_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver.silver_tables(bronze_tables(spark, source_dir), AS_OF, LOAD_TIME)


def star_schema(spark: SparkSession, source_dir: str, missing_gender: str = "na") -> star.Star:
    # Parquet files hold their row counts, so the lines aren't read for this.
    fit_partitions(spark, bronze_tables(spark, source_dir)["crm_sales_details"].count())
    return star.build_star(silver_tables(spark, source_dir), missing_gender)


def customer_dimension(spark: SparkSession, source_dir: str, keyed: bool = False) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], keyed=keyed)


def product_dimension(spark: SparkSession, source_dir: str, keyed: bool = False) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return star.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], keyed=keyed)


def _publish(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse.for_session(spark)
    wh.replace_table(df, layer, name)
    return wh.table(layer, name)


# Silver tables: each job cleanses one extract and replaces its silver table.


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_customers(bronze_tables(spark, source_dir)["crm_cust_info"], LOAD_TIME)
    return _publish(spark, "silver", "crm_cust_info", df)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_products(bronze_tables(spark, source_dir)["crm_prd_info"], LOAD_TIME)
    return _publish(spark, "silver", "crm_prd_info", df)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_sales(bronze_tables(spark, source_dir)["crm_sales_details"], LOAD_TIME)
    return _publish(spark, "silver", "crm_sales_details", df)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_demographics(bronze_tables(spark, source_dir)["erp_cust_az12"], AS_OF, LOAD_TIME)
    return _publish(spark, "silver", "erp_cust_az12", df)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_locations(bronze_tables(spark, source_dir)["erp_loc_a101"], LOAD_TIME)
    return _publish(spark, "silver", "erp_loc_a101", df)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_categories(bronze_tables(spark, source_dir)["erp_px_cat_g1v2"], LOAD_TIME)
    return _publish(spark, "silver", "erp_px_cat_g1v2", df)


# Gold star schema and reports.


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    df = star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return _publish(spark, "gold", "dim_customers", df)


def dim_customers_gender_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], missing_gender="n/a")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return _publish(spark, "gold", "dim_products", star.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, "gold", "fact_sales", star_schema(spark, source_dir).fact)


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    products, customers = product_dimension(spark, source_dir), customer_dimension(spark, source_dir)
    return star.fact_orphans(silver_tables(spark, source_dir)["crm_sales_details"], products, customers)


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return _publish(spark, "gold", "report_customers", reports.report_customers(st.fact, st.customers, AS_OF))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return _publish(spark, "gold", "report_products", reports.report_products(st.fact, st.products, AS_OF))


def report_products_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return reports.report_products(st.fact, st.products, AS_OF, by_price=False)


# Layer loads.


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.LoadAudit(Warehouse.for_session(spark))
    counts = loads.load_bronze(audit, source_dir)
    audit.persist()
    return loads.counts_frame(spark, counts)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.LoadAudit(Warehouse.for_session(spark))
    loads.load_bronze(audit, source_dir)
    counts = loads.load_silver(audit, AS_OF, LOAD_TIME)
    audit.persist()
    return loads.counts_frame(spark, counts)


def cleansing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.LoadAudit(Warehouse.for_session(spark))
    loads.load_bronze(audit, source_dir)
    report = loads.load_silver_reporting(audit, AS_OF, LOAD_TIME)
    audit.persist()
    return report


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.LoadAudit(Warehouse.for_session(spark))
    loads.load_bronze(audit, source_dir)
    loads.load_silver(audit, AS_OF, LOAD_TIME)
    counts = loads.publish_gold(audit, AS_OF)
    audit.persist()
    return loads.counts_frame(spark, counts)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.LoadAudit(Warehouse.for_session(spark))
    loads.load_bronze(audit, source_dir)
    loads.load_silver(audit, AS_OF, LOAD_TIME)
    audit.persist()
    return audit.frame()


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = loads.refresh_warehouse(Warehouse.for_session(spark), source_dir, as_of=AS_OF, load_time=LOAD_TIME)
    rows = [(e[1], e[2], e[3]) for e in audit.entries]
    return spark.createDataFrame(rows, loads.LAYER_COUNT_SCHEMA)


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_session(spark)
    loads.refresh_warehouse(wh, source_dir, as_of=AS_OF, load_time=LOAD_TIME)
    return loads.table_inventory(wh)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return loads.column_profile({"dim_customers": st.customers, "dim_products": st.products, "fact_sales": st.fact})


def gold_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    publish_gold(spark, source_dir)
    return catalogue.gold_catalogue(Warehouse.for_session(spark))


def gold_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    publish_gold(spark, source_dir)
    return dashboard.gold_dashboard(Warehouse.for_session(spark).published("gold"))


# Exploration.


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_countries(customer_dimension(spark, source_dir))


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_categories(product_dimension(spark, source_dir))


def distinct_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_subcategories(product_dimension(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(product_dimension(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_range(star.unkeyed_sales(silver_tables(spark, source_dir)))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_age_range(customer_dimension(spark, source_dir), AS_OF)


def sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.sales_totals(star.unkeyed_sales(silver_tables(spark, source_dir)))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_counts(star.unkeyed_sales(silver_tables(spark, source_dir)))


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_counts(product_dimension(spark, source_dir))


def customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.customer_counts(st.customers, st.fact)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.key_metrics(st.fact, st.products, st.customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(customer_dimension(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(customer_dimension(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(product_dimension(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(product_dimension(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.revenue_by_category(st.fact, st.products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.revenue_by_customer(st.fact, st.customers)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.items_by_country(st.fact, st.customers)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.top_products(st.fact, st.products)


def top_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.top_subcategories(st.fact, st.products)


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.ranked_products(st.fact, st.products)


def ranked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.ranked_customers(st.fact, st.customers)


def fewest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.fewest_orders(st.fact, st.customers)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return explore.bottom_products(st.fact, st.products)


# Analytics.


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_day(star.unkeyed_sales(silver_tables(spark, source_dir)))


def sales_by_month_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_month_of_year(star_schema(spark, source_dir).fact)


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_year_month(star_schema(spark, source_dir).fact)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_month(star_schema(spark, source_dir).fact)


def margin_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return analytics.margin_by_product_version(s["crm_sales_details"], s["crm_prd_info"])


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_retention(star_schema(spark, source_dir).fact)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bought_together(bronze_tables(spark, source_dir)["crm_sales_details"])


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_year(star_schema(spark, source_dir).fact)


def running_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_monthly(star.unkeyed_sales(silver_tables(spark, source_dir)))


def running_sales_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_yearly(star.unkeyed_sales(silver_tables(spark, source_dir)))


def running_sales_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_partitioned(star.unkeyed_sales(silver_tables(spark, source_dir)))


def sales_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_year_to_date(star.unkeyed_sales(silver_tables(spark, source_dir)))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return analytics.product_performance(st.fact, st.products)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    st = star_schema(spark, source_dir)
    return analytics.category_share(st.fact, st.products)


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cost_segments(product_dimension(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_segments(star_schema(spark, source_dir).fact)


def customer_segments_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_segments(star_schema(spark, source_dir).fact, rule="documented")


def customer_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_segment_counts(star_schema(spark, source_dir).fact)


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_product_reach(star_schema(spark, source_dir).fact)


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_customers_by_month(star_schema(spark, source_dir).fact)


# Data-quality checks.


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_primary_key(silver_tables(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_whitespace(silver_tables(spark, source_dir))


def check_whitespace_both_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_whitespace(silver_tables(spark, source_dir), trailing=True)


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_non_negative(silver_tables(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_date_order(silver_tables(spark, source_dir))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_int_dates(bronze_tables(spark, source_dir))


def check_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_amounts(silver_tables(spark, source_dir))


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_date_range(silver_tables(spark, source_dir), AS_OF)


def value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.value_domain(silver_tables(spark, source_dir))


def check_erp_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_erp_duplicates(silver_tables(spark, source_dir))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = bronze_tables(spark, source_dir)
    return checks.silver_quality_report(silver.silver_tables(bronze, AS_OF, LOAD_TIME), bronze, AS_OF)


def star_schema_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    st = star_schema(spark, source_dir)
    return checks.star_schema_invariants(st.customers, st.products, st.fact, s["crm_sales_details"])
