"""The distributed gap-free key equals a global row number, also with a hot value and ties."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import dense_key


def test_dense_key_matches_global_row_number(spark):
    # A third of the rows share one value, some rows tie completely, some sort keys are NULL.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("a"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("id") % 13).alias("b"),
        (F.col("id") % 5).alias("c"),
    )
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    keyed = dense_key(df, order, "k", slices=7)
    rows = keyed.collect()
    assert sorted(r.k for r in rows) == list(range(1, 3001))
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    got = {(r.k, r.a, r.b, r.c) for r in rows}
    assert got == {(r.k, r.a, r.b, r.c) for r in expected.collect()}


def test_dense_key_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("a"))
    assert dense_key(df, [F.col("a")], "k").count() == 0


def test_next_in_sequence_matches_lead_with_a_hot_key(spark):
    from ledgerline.operators.sequence import next_in_sequence

    # Key 0 holds half of all rows; some keys are NULL; some rows tie on the order columns.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 37).alias("k"),
        (F.col("id") % 97).alias("t"),
        (F.col("id") % 7).alias("u"),
        F.col("id").alias("v"),
    )
    got = next_in_sequence(df, "k", ["t", "u"], "t", "nt", slices=9)
    expected = df.withColumn("nt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "u")))
    cols = ["k", "t", "u", "nt"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in expected.select(*cols).collect())


def test_successors_are_right_when_slices_are_sampled(spark, scratch):
    """Many rows in several files, one hot key and two starts on one day; every column is written."""
    from ledgerline.operators.sequence import next_in_sequence

    source, out = f"{scratch}/versions", f"{scratch}/out"
    spark.range(0, 400_000, 1, 4).select(
        F.col("id").alias("v"),
        F.when(F.col("id") % 5 == 0, F.lit(0)).otherwise(F.pmod(F.hash("id"), F.lit(50_000))).alias("k"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(10**7)) * 43_200).alias("t"),
        F.lit("text that makes rows wide").alias("name"),
    ).write.parquet(source)
    df = spark.read.parquet(source)
    next_in_sequence(df, "k", ["t", "v"], "t", "nt", slices=64).write.parquet(out)
    expected = df.withColumn("nt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "v")))
    got = spark.read.parquet(out)
    assert got.count() == 400_000 and got.exceptAll(expected.select(*got.columns)).count() == 0
