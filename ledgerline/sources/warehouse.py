"""Versioned tables for the bronze, silver, gold and audit layers.

Every table name is a view over a folder of Parquet files. A load writes a
fresh version folder and then replaces the view, in one statement: a write that
fails or is interrupted leaves the previous version readable, also if the new
one has other columns, and a rerun or a restart simply writes another complete
version. Superseded version folders are kept; their retention belongs to the
storage's lifecycle policy.

A table can also grow batch by batch (:meth:`Warehouse.append_batch`). Each
batch is a folder of its own, and readers see those that a commit names.

Versions of several tables that belong together are listed by
:meth:`Warehouse.publish`, so that a reader never mixes two refreshes.

Each layer is a catalog database (``bronze``, ``silver``, ``gold``, ``audit``,
optionally prefixed by a namespace), so published tables are queryable by
name from SQL as well as through :meth:`Warehouse.table`.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold", "audit")
PUBLISHED = "published_tables"
PATH, APPENDED = "ledgerline.path", "ledgerline.appended"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch or default storage use this folder, never a
    machine-local temporary one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def default_root(spark: SparkSession) -> str:
    """Default warehouse location: a folder under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/ledgerline-warehouse"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(value: str) -> str:
    return "`" + value.replace("`", "``") + "`"


@dataclass(frozen=True)
class Description:
    """What a table is for, and what each of its columns holds."""

    table: str
    columns: dict[str, str]


@dataclass(frozen=True)
class TableWrite:
    """Outcome of one table replacement."""

    layer: str
    name: str
    rows: int
    path: str
    seconds: float


class Warehouse:
    """Layered table store rooted at ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._catalog_lock = threading.Lock()

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str = "") -> Warehouse:
        """A warehouse in the session's shared checkpoint folder."""
        return cls(spark, default_root(spark), namespace)

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.namespace}_{layer}" if self.namespace else layer

    def identifier(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _ensure_database(self, layer: str) -> None:
        location = _text(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION {location}")

    def replace_table(self, df: DataFrame, layer: str, name: str, description: Description | None = None) -> TableWrite:
        """Write ``df`` as the new version of ``layer.name`` and switch readers to it.

        Returns the number of rows written, counted while writing. Without a
        ``description`` the table keeps the one it has.
        """
        started = time.monotonic()
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/{name}/{version}"
        counter = Observation(f"rows_{layer}_{name}_{version}".replace("-", "_"))
        # Each refresh writes all tables anew, and order lines take a quarter less space than with Spark's default codec.
        df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
        rows = int(counter.get["rows"])
        self._show(layer, name, df.columns, f"parquet.{_name(path)}", {PATH: path}, description)
        return TableWrite(layer, name, rows, path, time.monotonic() - started)

    def _show(self, layer: str, name: str, columns: list[str], source: str, properties: dict[str, str], description: Description | None = None) -> None:
        """Let ``layer.name`` show ``columns`` of ``source`` from now on."""
        with self._catalog_lock:
            self._ensure_database(layer)
            full_name, ident = f"{self.database(layer)}.{name}", self.identifier(layer, name)
            if self.spark.catalog.tableExists(full_name):
                present = self.spark.catalog.getTable(full_name)
                if description is None:
                    comments = {c.name: c.description for c in self.spark.catalog.listColumns(full_name) if c.description}
                    description = Description(present.description or "", comments)
                if present.tableType != "VIEW":  # from before names were views; its files stay
                    self.spark.sql(f"DROP TABLE {ident}")
            description = description or Description("", {})
            shown = ", ".join(f"{_name(c)} COMMENT {_text(description.columns.get(c, ''))}" for c in columns)
            kept = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items())
            picked = ", ".join(map(_name, columns))
            self.spark.sql(f"CREATE OR REPLACE VIEW {ident} ({shown}) COMMENT {_text(description.table)} TBLPROPERTIES ({kept}) AS SELECT {picked} FROM {source}")

    def _property(self, layer: str, name: str, key: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(layer, name)}").where(F.col("key") == key).collect()
        return found[0].value if found else None

    def publish(self, layer: str, names: Iterable[str]) -> None:
        """List the present versions of these tables as a set that belongs together."""
        versions = [(name, self._property(layer, name, PATH)) for name in names]
        self.replace_table(self.spark.createDataFrame(versions, "table_name STRING, path STRING"), layer, PUBLISHED)

    def published(self, layer: str) -> dict[str, DataFrame]:
        """The tables of the last published set by name, also while a refresh is replacing them."""
        return {r.table_name: self.spark.read.parquet(r.path) for r in self.table(layer, PUBLISHED).collect()}

    def append_batch(self, df: DataFrame, layer: str, name: str, writer: str, batch: int) -> None:
        """Add ``df`` to ``layer.name``, once for each writer and batch number.

        A batch is visible from its commit on, a row with its number and folder.
        If a writer stops in between, it sends the batch again; what it had
        written stays unseen. A table that a full load has made keeps its rows.
        """
        root = self._property(layer, name, APPENDED)
        if root is None:
            root = f"{self.root}/{layer}/{name}/appended-{uuid.uuid4().hex}"
            exists = self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")
            self._commit(self.table(layer, name) if exists else df.limit(0), root, "", -1)
            rows, commits = _name(f"{root}/rows"), _name(f"{root}/commits")
            self._show(layer, name, df.columns, f"parquet.{rows} WHERE _folder IN (SELECT folder FROM parquet.{commits})", {APPENDED: root})
        done = self.spark.read.parquet(f"{root}/commits").where((F.col("writer") == writer) & (F.col("batch") == batch))
        if done.isEmpty():
            self._commit(df, root, writer, batch)

    def _commit(self, df: DataFrame, root: str, writer: str, batch: int) -> None:
        folder = f"b{uuid.uuid4().hex}"
        df.write.parquet(f"{root}/rows/_folder={folder}")
        commit = self.spark.createDataFrame([(writer, batch, folder)], "writer STRING, batch LONG, folder STRING")
        commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")

    def append_table(self, df: DataFrame, layer: str, name: str) -> None:
        """Append ``df`` to the log table ``layer.name`` (used for the load audit)."""
        path = f"{self.root}/{layer}/{name}"
        df.write.mode("append").parquet(path)
        self._ensure_database(layer)
        full_name = f"{self.database(layer)}.{name}"
        if not self.spark.catalog.tableExists(full_name):
            self.spark.catalog.createTable(full_name, path=path, source="parquet", schema=df.schema)
        else:
            self.spark.sql(f"REFRESH TABLE {self.identifier(layer, name)}")

    def table(self, layer: str, name: str) -> DataFrame:
        """The current version of ``layer.name``."""
        return self.spark.table(f"{self.database(layer)}.{name}")
