"""Streaming jobs: lines arriving in waves, a restart from the checkpoint, same result as batch."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.plans import analytics, silver, star
from ledgerline.sources.extracts import read_sources
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import sales

from helpers import same_bag, spark_rows


def land_in_waves(spark, source_dir, landing, run):
    """Append the sales extract to ``landing`` in two waves, running the stream after each."""
    raw = spark.read.parquet(f"{source_dir}/crm_sales_details.parquet")
    wave = (F.abs(F.hash("sls_ord_num", "sls_prd_key", "sls_due_dt")) % 2).alias("_wave")
    tagged = raw.select("*", wave)
    for w in (0, 1):
        tagged.where(F.col("_wave") == w).drop("_wave").repartition(3).write.mode("append").parquet(landing)
        run().awaitTermination()


def test_stream_silver_sales_resumes_without_loss_or_duplicates(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "silver", "ckpt"))
    land_in_waves(spark, source, landing, lambda: sales.stream_silver_sales(spark, landing, target, ckpt, files_per_batch=2))
    expected = silver.silver_sales(read_sources(spark, source)["crm_sales_details"])
    assert same_bag(spark_rows(spark.read.parquet(target)), spark_rows(expected))


def test_stream_sales_by_day_equals_batch(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    s = silver.silver_tables(read_sources(spark, source))
    st = star.build_star(s)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_stream")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    land_in_waves(
        spark,
        source,
        landing,
        lambda: sales.stream_sales_by_day(spark, landing, st.products, st.customers, wh, ckpt, files_per_batch=2),
    )
    got = spark_rows(wh.table("gold", "sales_by_day"))
    assert same_bag(got, spark_rows(analytics.sales_by_day(st.fact)))


def test_stream_silver_sales_from_csv_files(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "silver", "ckpt"))
    os.makedirs(landing)
    rows = spark_rows(spark.read.parquet(f"{source}/crm_sales_details.parquet"))
    half = len(rows) // 2
    for wave, part in enumerate((rows[:half], rows[half:])):
        with open(os.path.join(landing, f"sales_{wave}.csv"), "w", newline="") as out:
            out.write("SLS_ORD_NUM,SLS_PRD_KEY,SLS_CUST_ID,SLS_ORDER_DT,SLS_SHIP_DT,SLS_DUE_DT,SLS_SALES,SLS_QUANTITY,SLS_PRICE\r\n")
            for row in part:
                out.write(",".join("" if v is None else str(v) for v in row) + "\r\n")
        sales.stream_silver_sales(spark, landing, target, ckpt, fmt="csv").awaitTermination()
    raw = read_sources(spark, source)["crm_sales_details"]
    # Empty text fields read back as NULL in the CSV format.
    nulled = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    expected = silver.silver_sales(nulled)
    assert same_bag(spark_rows(spark.read.parquet(target)), spark_rows(expected))


@pytest.mark.parametrize("committed", [False, True])
def test_lines_appended_by_name_once_after_a_stop_between_batches(spark, data_dir, scratch, monkeypatch, committed):
    source = f"{data_dir}/odd"
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace=f"t_append_{committed}".lower())
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    spark.read.parquet(f"{source}/crm_sales_details.parquet").repartition(6).write.parquet(landing)
    append, commit = Warehouse.append_batch, Warehouse._commit

    def lost_after_commit(self, df, layer, name, writer, batch):
        append(self, df, layer, name, writer, batch)
        if committed and batch == 1:
            raise RuntimeError("lost")

    def lost_before_commit(self, df, root, writer, batch):
        if not committed and batch == 1:
            df.write.parquet(f"{root}/rows/_folder=bunfinished")
            raise RuntimeError("lost")
        commit(self, df, root, writer, batch)

    monkeypatch.setattr(Warehouse, "append_batch", lost_after_commit)
    monkeypatch.setattr(Warehouse, "_commit", lost_before_commit)
    run = lambda: sales.append_silver_sales(wh, landing, ckpt, files_per_batch=2).awaitTermination()
    with pytest.raises(StreamingQueryException):
        run()
    expected = spark_rows(silver.silver_sales(read_sources(spark, source)["crm_sales_details"]))
    assert 0 < wh.table("silver", "crm_sales_details").count() < len(expected)
    monkeypatch.undo()
    run()
    assert same_bag(spark_rows(spark.table(f"{wh.database('silver')}.crm_sales_details")), expected)
