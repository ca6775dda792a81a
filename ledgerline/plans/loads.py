"""Full-refresh loads of the bronze, silver and gold layers, with a load audit.

Each table load is one distributed write of a complete new table version
(:class:`~ledgerline.sources.warehouse.Warehouse`), so a rerun, or a restart
after a stop at any point, ends with the same tables as one clean run. Every
table load is recorded in the audit (rows written, seconds, status, error);
the first failing table is recorded, the audit is persisted and the run
stops with the error.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import AS_OF, LOAD_TIME
from ledgerline.plans.catalogue import DESCRIPTIONS
from ledgerline.plans.repairs import RepairCounts
from ledgerline.plans.reports import report_customers, report_products
from ledgerline.plans.silver import silver_tables
from ledgerline.plans.star import dim_customers, dim_products, fact_sales
from ledgerline.session import fit_partitions
from ledgerline.sources.extracts import read_sources, source_fingerprint
from ledgerline.sources.schemas import BIGINT, DOUBLE, EXTRACTS, GOLD_TABLES, REPORTS, STRING, TIMESTAMP, schema
from ledgerline.sources.warehouse import Warehouse

AUDIT_SCHEMA = schema(("run_id", STRING), ("layer", STRING), ("table_name", STRING), ("rows_written", BIGINT), ("status", STRING), ("seconds", DOUBLE), ("error", STRING), ("recorded_at", TIMESTAMP))
COUNT_SCHEMA = schema(("table_name", STRING), ("row_count", BIGINT))
LAYER_COUNT_SCHEMA = schema(("layer", STRING), ("table_name", STRING), ("row_count", BIGINT))

PUBLISHED = GOLD_TABLES + REPORTS


class LoadFailed(RuntimeError):
    """A table load failed; the audit holds the details."""


@dataclass
class LoadAudit:
    """Audit entries of one refresh run, persisted to ``audit.load_audit``.

    The id of a run that loads extracts begins with the fingerprint of their files.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    entries: list[tuple] = field(default_factory=list)
    persisted: int = 0
    done: dict[tuple[str, str], int] = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def resume(cls, warehouse: Warehouse, source: str = "") -> LoadAudit:
        """The last stored run, with the tables it has loaded; a new run if it finished or there is none.

        A run that didn't load the files with the fingerprint ``source`` isn't resumed.
        """
        name = f"{warehouse.database('audit')}.load_audit"
        if not warehouse.spark.catalog.tableExists(name):
            return cls(warehouse)
        stored = warehouse.table("audit", "load_audit")
        last = stored.orderBy(F.desc("recorded_at")).select("run_id").limit(1)
        # One row per table of the warehouse, and per failure.
        entries = [tuple(r) for r in stored.join(F.broadcast(last), "run_id").select(*AUDIT_SCHEMA.names).collect()]
        done = {(e[1], e[2]): e[3] for e in entries if e[4] == "ok"}
        if not entries or not entries[0][0].startswith(source) or all(("gold", name) in done for name in PUBLISHED):
            return cls(warehouse)
        return cls(warehouse, entries[0][0], entries, len(entries), done)

    def record(self, layer: str, name: str, rows: int | None, status: str, seconds: float, error: str | None) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        with self.lock:
            self.entries.append((self.run_id, layer, name, rows, status, float(seconds), error, now))

    def load(self, layer: str, name: str, make: Callable[[], DataFrame]) -> int:
        """Replace ``layer.name`` with ``make()``; record the outcome; raise on failure.

        A table that a resumed run has loaded before its stop is left as it is.
        """
        if (layer, name) in self.done:
            return self.done[layer, name]
        started = time.monotonic()
        try:
            written = self.warehouse.replace_table(make(), layer, name, DESCRIPTIONS.get(name) if layer == "gold" else None)
        except Exception as exc:
            self.record(layer, name, None, "failed", time.monotonic() - started, f"{type(exc).__name__}: {exc}")
            self.persist()
            raise LoadFailed(f"loading {layer}.{name} failed") from exc
        self.record(layer, name, written.rows, "ok", time.monotonic() - started, None)
        return written.rows

    def load_all(self, layer: str, makers: dict[str, Callable[[], DataFrame]]) -> dict[str, int]:
        """Load independent tables of one layer side by side; stop with the first failure.

        Each table is its own Spark job, submitted from its own thread, so
        small tables do not wait behind a large one. Tables that finish are
        recorded even when another one fails.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(makers)), thread_name_prefix=f"load-{layer}") as pool:
            futures = {name: pool.submit(self.load, layer, name, make) for name, make in makers.items()}
        counts, failures = {}, []
        for name, future in futures.items():
            try:
                counts[name] = future.result()
            except LoadFailed as exc:
                failures.append(exc)
        if failures:
            self.persist()
            raise failures[0]
        return counts

    def persist(self) -> None:
        """Append the entries not yet saved to the audit table."""
        with self.lock:
            pending = self.entries[self.persisted :]
            if not pending:
                return
            spark = self.warehouse.spark
            self.warehouse.append_table(spark.createDataFrame(pending, AUDIT_SCHEMA), "audit", "load_audit")
            self.persisted = len(self.entries)

    def frame(self) -> DataFrame:
        """This run's entries with the audit's public columns."""
        spark = self.warehouse.spark
        rows = spark.createDataFrame(self.entries, AUDIT_SCHEMA)
        return rows.select("layer", "table_name", "rows_written", "status", "seconds", "error")


def load_bronze(
    audit: LoadAudit, source_dir: str, fmt: str = "parquet", layout: dict[str, str] | None = None
) -> dict[str, int]:
    """Read the six extracts under their declared schemas and replace the bronze tables."""
    if not audit.entries:
        audit.run_id = f"{source_fingerprint(audit.warehouse.spark, source_dir, fmt, layout)}-{audit.run_id}"
    extracts = read_sources(audit.warehouse.spark, source_dir, fmt, layout)
    return audit.load_all("bronze", {name: (lambda n=name: extracts[n]) for name in EXTRACTS})


def load_silver(audit: LoadAudit, as_of: str = AS_OF, load_time: str = LOAD_TIME) -> dict[str, int]:
    """Cleanse the current bronze tables into the six silver tables."""
    wh = audit.warehouse
    bronze = {name: wh.table("bronze", name) for name in EXTRACTS}
    silver = silver_tables(bronze, as_of, load_time)
    return audit.load_all("silver", {name: (lambda n=name: silver[n]) for name in EXTRACTS})


def load_silver_reporting(audit: LoadAudit, as_of: str = AS_OF, load_time: str = LOAD_TIME) -> DataFrame:
    """Load silver like :func:`load_silver` and publish ``audit.cleansing_report``, the rows dropped or repaired."""
    wh = audit.warehouse
    counted = RepairCounts({name: wh.table("bronze", name) for name in EXTRACTS}, as_of, load_time)
    audit.load_all("silver", {name: (lambda n=name: counted.tables[n]) for name in EXTRACTS})
    wh.replace_table(counted.report(), "audit", "cleansing_report")
    return wh.table("audit", "cleansing_report")


def publish_gold(audit: LoadAudit, as_of: str = AS_OF) -> dict[str, int]:
    """Build and publish the star schema and both reports from the current silver tables.

    The dimensions are written first and the fact is built from the
    written dimensions, so its keys agree with them by construction. At the end
    the five versions are listed as a set, for readers that combine them.
    """
    wh = audit.warehouse
    silver = {name: wh.table("silver", name) for name in EXTRACTS}
    # Parquet files hold their row counts, so the lines aren't read for this.
    fit_partitions(wh.spark, silver["crm_sales_details"].count())
    counts = audit.load_all(
        "gold",
        {
            "dim_customers": lambda: dim_customers(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
            ),
            "dim_products": lambda: dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        },
    )
    customers, products = wh.table("gold", "dim_customers"), wh.table("gold", "dim_products")
    counts["fact_sales"] = audit.load(
        "gold", "fact_sales", lambda: fact_sales(silver["crm_sales_details"], products, customers)
    )
    fact = wh.table("gold", "fact_sales")
    counts.update(
        audit.load_all(
            "gold",
            {
                "report_customers": lambda: report_customers(fact, customers, as_of),
                "report_products": lambda: report_products(fact, products, as_of),
            },
        )
    )
    wh.publish("gold", PUBLISHED)
    return counts


def refresh_warehouse(
    warehouse: Warehouse,
    source_dir: str,
    fmt: str = "parquet",
    layout: dict[str, str] | None = None,
    as_of: str | None = None,
    load_time: str = LOAD_TIME,
    resume: bool = False,
) -> LoadAudit:
    """Extracts to bronze, silver and gold, in that order, with the audit persisted after each.

    ``as_of``, the date that ages and future dates are judged by, defaults to today.
    ``resume`` completes the last run if it stopped and the extracts are still
    the same files: tables in its stored audit are kept, the others are loaded
    and recorded under the same run. Otherwise everything is loaded.
    """
    as_of = as_of or date.today().isoformat()
    audit = LoadAudit.resume(warehouse, source_fingerprint(warehouse.spark, source_dir, fmt, layout)) if resume else LoadAudit(warehouse)
    load_bronze(audit, source_dir, fmt, layout)
    audit.persist()
    load_silver(audit, as_of, load_time)
    audit.persist()
    publish_gold(audit, as_of)
    audit.persist()
    return audit


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(table_name, row_count) rows for a load's per-table counts."""
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


def table_inventory(warehouse: Warehouse, gold: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """Every bronze and silver table and the given gold tables, with their row counts.

    All counts come from one Spark job over the current table versions.
    """
    tables = [("bronze", n) for n in EXTRACTS] + [("silver", n) for n in EXTRACTS] + [("gold", n) for n in gold]
    parts = [
        warehouse.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def null_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count and null_fields (the NULL values over all columns and rows) of each table."""
    parts = []
    for name, df in tables.items():
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_fields")).select(F.lit(name).alias("table_name"), "row_count", "null_fields"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, type name and number of NULLs.

    Each table is scanned once; its NULL counts are unpivoted to rows.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal_position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(counts.select(F.lit(table_name).alias("table_name"), F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)

