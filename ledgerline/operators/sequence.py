"""Next row within a key's ordered sequence, without sending a whole key to one task.

``lead(...) OVER (PARTITION BY key ORDER BY ...)`` hash-partitions on the key,
so one key holding a large share of all rows is sorted by a single task.
:func:`next_in_sequence` range-partitions on (key, order) instead: a hot key's
rows are spread over several slices. Within a slice a window finds each
row's successor; the last row of a key in a slice takes the first row of the
same key in the next slice that holds it. Only one row per (slice, key)
crosses slices, and a key has at most as many of those as there are slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_in_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add column ``name``: ``value`` of the next row with the same ``key`` by ``order``.

    Rows are ordered ascending with NULL first; the last row of each key gets
    NULL. Rows equal on ``key`` and ``order`` are consecutive in an arbitrary
    order, exactly as with a window.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    # Both uses below must see the same slices, so they are materialised once.
    ranged = df.repartitionByRange(n, *sort).withColumn("_slice", F.spark_partition_id()).checkpoint()

    in_slice = Window.partitionBy("_slice", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_next", F.lead(value).over(in_slice)).withColumn(
        "_last", F.lead(F.lit(True)).over(in_slice).isNull()
    )

    head = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_value"))
    heads = ranged.groupBy("_slice", key).agg(F.min(head).alias("_head"))
    later = Window.partitionBy(key).orderBy("_slice")
    carried = heads.select(
        F.col("_slice").alias("_c_slice"),
        F.col(key).alias("_c_key"),
        F.lead(F.col("_head._value")).over(later).alias("_carry"),
    )
    on = (F.col("_slice") == F.col("_c_slice")) & F.col(key).eqNullSafe(F.col("_c_key"))
    joined = local.join(carried, on, "left")
    successor = F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_next"))
    return joined.select(*[F.col(c) for c in df.columns], successor.alias(name))
