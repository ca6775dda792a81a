"""Incremental sales jobs on Structured Streaming.

Order lines arrive as files in a landing folder (any number of lines per
file, in any batching). Progress lives in a checkpoint folder, so a stopped
job restarts where it left off: no line is lost and none is counted twice.

* :func:`append_silver_sales` cleanses each line exactly as the batch silver
  job does and appends it to a table of the silver layer, readable by name.
  Each micro-batch is committed with its number, so one that is sent again
  after a stop isn't added twice.
* :func:`stream_silver_sales` does the same into a folder without a name
  (Parquet file sink, exactly-once through its commit log).
* :func:`stream_sales_by_day` keeps per-day sales totals current. The
  running totals live in the streaming state store (one entry per order
  date, so state is bounded by the calendar), and every micro-batch
  publishes all daily totals as a new version of a full-refresh table. No watermark
  is set: a line arriving months late still updates its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import LOAD_TIME
from ledgerline.functions.exprs import text_key
from ledgerline.plans.silver import silver_sales
from ledgerline.plans.star import fact_multiplicity
from ledgerline.sources.extracts import CSV_OPTIONS
from ledgerline.sources.schemas import BRONZE_SCHEMAS
from ledgerline.sources.warehouse import Warehouse


def read_sales_stream(
    spark: SparkSession, landing_dir: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw order lines from the files arriving in ``landing_dir``, under the declared schema."""
    reader = spark.readStream.schema(BRONZE_SCHEMAS["crm_sales_details"]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def stream_silver_sales(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    load_time: str = LOAD_TIME,
    available_now: bool = True,
) -> StreamingQuery:
    """Cleanse arriving order lines and append them to the silver sales table at ``target_dir``.

    With ``available_now`` the query processes everything that has arrived
    and stops (schedule it as a batch job); otherwise it keeps running.
    Read the result with ``spark.read.parquet(target_dir)``, which sees only
    committed micro-batches.
    """
    lines = silver_sales(read_sales_stream(spark, landing_dir, fmt, files_per_batch), load_time)
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target_dir)


def append_silver_sales(
    warehouse: Warehouse,
    landing_dir: str,
    checkpoint_dir: str,
    table: str = "crm_sales_details",
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    load_time: str = LOAD_TIME,
    available_now: bool = True,
) -> StreamingQuery:
    """Cleanse arriving order lines and append them to ``silver.<table>``, each exactly once."""
    lines = silver_sales(read_sales_stream(warehouse.spark, landing_dir, fmt, files_per_batch), load_time)

    def append(batch: DataFrame, number: int) -> None:
        warehouse.append_batch(batch, "silver", table, checkpoint_dir, number)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_amounts(
    lines: DataFrame, per_product: DataFrame, per_customer: DataFrame
) -> DataFrame:
    """Cleansed, dated lines weighted by their fact multiplicity, as (order_date, amount)."""
    weighted = (
        lines.where(F.col("sls_order_dt").isNotNull())
        .withColumn("_pk", text_key("sls_prd_key"))
        .join(per_product, "_pk", "left")
        .join(per_customer, F.col("sls_cust_id") == F.col("_ck"), "left")
    )
    weight = F.coalesce(F.col("_pm"), F.lit(1)) * F.coalesce(F.col("_cm"), F.lit(1))
    return weighted.select(F.col("sls_order_dt").alias("order_date"), (F.col("sls_sales") * weight).alias("amount"))


def stream_sales_by_day(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    table: str = "sales_by_day",
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    load_time: str = LOAD_TIME,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``gold.<table>`` (order_date, total_sales) current as order lines arrive.

    ``products`` and ``customers`` are the published product and customer
    dimensions; they decide how often each line counts, as in the fact.
    """
    lines = silver_sales(read_sales_stream(spark, landing_dir, fmt, files_per_batch), load_time)
    # The multiplicities come from the static dimensions; they are computed
    # once and checkpointed instead of being recomputed in every micro-batch.
    per_product, per_customer = (t.checkpoint(eager=True) for t in fact_multiplicity(products, customers))
    totals = (
        daily_amounts(lines, per_product, per_customer)
        .groupBy("order_date")
        .agg(F.sum("amount").cast("bigint").alias("total_sales"))
    )

    def publish(current: DataFrame, batch_id: int) -> None:
        # Complete mode: every micro-batch carries the totals of all days, so
        # publishing replaces the table whole and a replayed batch rewrites
        # the same rows.
        warehouse.replace_table(current, "gold", table)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
