"""Surrogate keys and source preference for the star schema.

A gap-free key ``1..N`` in a global order is usually written as
``row_number() OVER (ORDER BY ...)``, which Spark runs in a single partition.
:func:`dense_key` gives the same numbers with the work spread out:
range-partition on the order, number rows inside each slice, and add the
row count of all earlier slices. Only one row per slice travels to the driver
side of the join (a broadcast bounded by the number of slices).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_key(df: DataFrame, order: Sequence[Column], name: str, slices: int | None = None) -> DataFrame:
    """Prepend ``name``: the row's position 1..N in ``order``.

    ``order`` must be a total order for the numbering to be reproducible;
    rows that tie on every sort column (exact copies, when ``order`` covers
    all columns) take their keys in an arbitrary order. The ranged, numbered rows are checkpointed to the
    session's checkpoint folder, so the slice sizes and the numbers are
    computed from the same materialised data, also if an executor is lost.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal on every sort column are told apart by a number, so a mass of
    # identical rows is spread over several slices instead of one. It is
    # written first: a task that runs again must find the same numbers.
    spread = [*order, F.col("_tie")]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .repartitionByRange(n, *spread)
        .sortWithinPartitions(*spread)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = ranged.join(F.broadcast(offsets), "_slice")
    key = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])


def prefer_source(primary: Column, fallback: Column, missing: str, default: str = "n/a") -> Column:
    """``primary`` unless it equals the ``missing`` marker (or is NULL); then ``fallback``, then ``default``."""
    return F.when(primary != F.lit(missing), primary).otherwise(F.coalesce(fallback, F.lit(default)))
