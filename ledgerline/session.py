"""Spark session settings the warehouse jobs are designed for.

The jobs rely on adaptive query execution: it turns joins with a small
measured side into broadcasts, merges small shuffle partitions and splits
skewed ones (a trade-counter customer can hold a large share of all order
lines). Time zone is UTC so dates never shift, and ANSI mode stays on so an
overflow fails a load instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Layer loads submit one job per table from parallel threads; fair
    # scheduling lets small tables finish while a large one is still running.
    "spark.scheduler.mode": "FAIR",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
PARTITION_ROWS = 1_000_000


def build_session(
    app_name: str = "ledgerline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`DEFAULTS` plus ``conf``.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to
    the largest shuffle (adaptive execution coalesces it down for small
    stages). ``spark.checkpoint.dir`` must name a folder every executor can
    reach; the surrogate-key step checkpoints there and the jobs' default
    warehouse lives under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def fit_partitions(spark: SparkSession, rows: int) -> None:
    """Let scans and shuffles of a table with so many rows have enough partitions for tasks of bounded size.

    With a fixed number of partitions each task's joins and aggregations need
    memory in proportion to the table. Scans are cut by bytes, but order lines
    take so few of them that one split can hold more than ten million, and
    distinct counts keep all of a split's values in memory or spill them. The
    numbers only rise, for the whole session; adaptive execution merges what
    small shuffles don't need, and small files aren't cut.
    """
    needed = -(-rows // PARTITION_ROWS)
    shuffles = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    scans = spark.conf.get(SCAN_PARTITIONS, None) or spark.sparkContext.defaultParallelism
    for setting, present in ((INITIAL_PARTITIONS, shuffles), (SCAN_PARTITIONS, scans)):
        if needed > int(present):
            spark.conf.set(setting, str(needed))
