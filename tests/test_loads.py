"""Layer loads: CSV extracts to bronze, silver and gold; reruns, failures and the audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.sources.extracts import read_extract, read_sources
from ledgerline.sources.schemas import BRONZE_SCHEMAS, CSV_LAYOUT, EXTRACTS
from ledgerline.sources.warehouse import Warehouse

from helpers import same_bag, spark_rows


def write_csv_drop(spark, source_dir: str, target: str) -> None:
    """Write the six extracts as header-plus-rows CSV files with CRLF line ends and no quoting."""
    for name in EXTRACTS:
        rows = spark_rows(spark.read.parquet(f"{source_dir}/{name}.parquet"))
        path = os.path.join(target, CSV_LAYOUT[name])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write(",".join(BRONZE_SCHEMAS[name].names).upper() + "\r\n")
            for row in rows:
                out.write(",".join("" if v is None else str(v) for v in row) + "\r\n")


def test_csv_extract_reads_by_position_and_keeps_spaces(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", newline="") as out:
        out.write("A,B,C,D,E,F,G,H,I\r\n")
        out.write("SO1,P-1 ,7,20200101,,20200110,10,1,10\r\n")
        out.write('SO2, "q",,0,1,2,-3,,5\r\n')
    rows = read_extract(spark, path, BRONZE_SCHEMAS["crm_sales_details"], "csv").orderBy("sls_ord_num").collect()
    assert rows[0].sls_prd_key == "P-1 " and rows[0].sls_ship_dt is None and rows[0].sls_price == 10
    assert rows[1].sls_prd_key == ' "q"' and rows[1].sls_cust_id is None and rows[1].sls_sales == -3


def test_csv_extract_fails_on_a_bad_row(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", newline="") as out:
        out.write("h1,h2,h3\r\nK1,1990-01-01,M\r\nK2,not a date,F\r\n")
    with pytest.raises(Exception):
        read_extract(spark, path, BRONZE_SCHEMAS["erp_cust_az12"], "csv").collect()


def test_refresh_from_csv_is_idempotent(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    drop = os.path.join(scratch, "drop")
    write_csv_drop(spark, source, drop)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_refresh")
    first = loads.refresh_warehouse(wh, drop, fmt="csv")
    snapshot = {n: spark_rows(wh.table("gold", n)) for n in ("dim_customers", "dim_products", "fact_sales")}
    second = loads.refresh_warehouse(wh, drop, fmt="csv")
    assert sorted(e[1:4] for e in first.entries) == sorted(e[1:4] for e in second.entries)
    for name, rows in snapshot.items():
        assert same_bag(spark_rows(wh.table("gold", name)), rows)
    bronze = read_sources(spark, source)
    for name in EXTRACTS:
        # An empty text field is how the CSV format writes NULL, so empty strings read back as NULL.
        expected = [tuple(None if v == "" else v for v in row) for row in spark_rows(bronze[name])]
        assert same_bag(spark_rows(wh.table("bronze", name)), expected), name
    inventory = {(r.layer, r.table_name): r.row_count for r in loads.table_inventory(wh).collect()}
    assert inventory[("bronze", "crm_sales_details")] == bronze["crm_sales_details"].count()
    audit = wh.table("audit", "load_audit")
    assert audit.where(F.col("status") == "ok").count() == 2 * 17


def test_failed_load_keeps_previous_version_and_is_audited(spark, data_dir, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_fail")
    audit = loads.LoadAudit(wh)
    loads.load_bronze(audit, f"{data_dir}/sf0.001")
    before = wh.table("bronze", "erp_loc_a101").count()
    broken = spark.read.parquet(f"{data_dir}/sf0.001/erp_loc_a101.parquet").select(
        "cid", F.assert_true(F.col("cid").isNull()).cast("string").alias("cntry")
    )
    with pytest.raises(loads.LoadFailed):
        audit.load("bronze", "erp_loc_a101", lambda: broken)
    assert wh.table("bronze", "erp_loc_a101").count() == before
    failed = wh.table("audit", "load_audit").where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0].table_name == "erp_loc_a101" and failed[0].error


def test_parquet_extract_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "locations")
    # Column names differ from the declared ones; only their order counts.
    spark.createDataFrame([("CU-1", " de"), ("CU-2", None)], "CUSTOMER STRING, COUNTRY STRING").write.parquet(path)
    df = read_extract(spark, path, BRONZE_SCHEMAS["erp_loc_a101"], "parquet")
    assert df.columns == ["cid", "cntry"]
    assert sorted(tuple(r) for r in df.collect() if r.cntry) == [("CU-1", " de")]
    wrong = os.path.join(scratch, "wrong")
    spark.createDataFrame([("a",)], "only STRING").write.parquet(wrong)
    with pytest.raises(ValueError):
        read_extract(spark, wrong, BRONZE_SCHEMAS["erp_loc_a101"], "parquet")


def test_refresh_restarted_after_a_stop_equals_a_clean_run(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    clean = Warehouse(spark, os.path.join(scratch, "clean"), namespace="t_clean")
    loads.refresh_warehouse(clean, source)
    restarted = Warehouse(spark, os.path.join(scratch, "restarted"), namespace="t_restart")
    stopped = loads.LoadAudit(restarted)
    loads.load_bronze(stopped, source)
    loads.load_silver(stopped)
    loads.refresh_warehouse(restarted, source)
    for layer, names in (("bronze", EXTRACTS), ("silver", EXTRACTS), ("gold", ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"))):
        for name in names:
            assert same_bag(spark_rows(restarted.table(layer, name)), spark_rows(clean.table(layer, name))), (layer, name)


def test_resumed_refresh_keeps_what_the_stopped_run_loaded(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, os.path.join(scratch, "resumed"), namespace="t_resumed")
    stopped = loads.LoadAudit(wh)
    loads.load_bronze(stopped, source)
    stopped.persist()
    before = wh.table("bronze", "crm_cust_info").inputFiles()
    resumed = loads.refresh_warehouse(wh, source, resume=True)
    assert resumed.run_id == stopped.run_id
    assert wh.table("bronze", "crm_cust_info").inputFiles() == before
    audit = wh.table("audit", "load_audit")
    assert audit.count() == audit.select("layer", "table_name").distinct().count() == 17
    # Nothing is left to resume, so the next refresh is a run of its own.
    assert loads.LoadAudit.resume(wh).run_id != stopped.run_id


@pytest.mark.parametrize("change", ["another folder", "a file written again"])
def test_a_refresh_of_changed_extracts_is_not_resumed(spark, data_dir, scratch, change):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace=f"t_changed_{len(change)}")
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second") if change == "another folder" else os.path.join(scratch, "first")
    drop = lambda source, target, names: [spark.read.parquet(f"{data_dir}/{source}/{n}.parquet").write.mode("overwrite").parquet(f"{target}/{n}.parquet") for n in names]
    drop("sf0.001", first, EXTRACTS)
    stopped = loads.LoadAudit(wh)
    loads.load_bronze(stopped, first)
    loads.load_silver(stopped)
    stopped.persist()
    drop("odd", second, EXTRACTS if second != first else ["crm_cust_info"])
    loads.refresh_warehouse(wh, second, resume=True)
    now = read_sources(spark, second)["crm_cust_info"]
    assert same_bag(spark_rows(wh.table("bronze", "crm_cust_info")), spark_rows(now))
    assert wh.table("silver", "crm_cust_info").count() == now.where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    assert wh.table("gold", "dim_customers").select("customer_id").distinct().count() == wh.table("silver", "crm_cust_info").count()
