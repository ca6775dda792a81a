"""Readers for the raw source extracts.

Extracts arrive either as comma-separated text files with a header line (the
source systems' export format) or as typed Parquet files. Either way they are
read under the declared schema from :mod:`ledgerline.sources.schemas`;
nothing is inferred and nothing is cleaned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.schemas import BRONZE_SCHEMAS, CSV_LAYOUT, EXTRACTS

CSV_OPTIONS = {
    # The header names the columns but is never trusted: fields bind by position.
    "header": "true",
    "enforceSchema": "true",
    # The exports never quote, so a quote character is ordinary text.
    "quote": "",
    # Empty fields are NULL; spaces inside fields are data and are kept.
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The first line that does not fit the schema stops the load.
    "mode": "FAILFAST",
}


def read_extract(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read one extract at ``path`` into ``schema``.

    ``fmt="csv"`` reads header-plus-rows text files (LF or CRLF line ends),
    binding fields by position and failing on the first malformed row.
    ``fmt="parquet"`` reads typed files and binds their columns by position to
    the declared names and types; a file with another number of columns is
    rejected.
    """
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        if len(raw.columns) != len(schema.fields):
            raise ValueError(f"{path}: {len(raw.columns)} columns, the declared schema has {len(schema.fields)}")
        return raw.select(
            *[F.col(f"`{name}`").cast(field.dataType).alias(field.name) for name, field in zip(raw.columns, schema.fields)]
        )
    raise ValueError(f"unsupported extract format: {fmt!r}")


def extract_path(source_dir: str, name: str, fmt: str, layout: dict[str, str] | None = None) -> str:
    """Location of extract ``name`` under ``source_dir`` for the given format."""
    if layout and name in layout:
        return os.path.join(source_dir, layout[name])
    if fmt == "csv":
        return os.path.join(source_dir, CSV_LAYOUT[name])
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_sources(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    layout: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """All six extracts under ``source_dir`` as bronze-typed DataFrames, keyed by table name."""
    return {
        name: read_extract(spark, extract_path(source_dir, name, fmt, layout), BRONZE_SCHEMAS[name], fmt)
        for name in EXTRACTS
    }


def source_fingerprint(spark: SparkSession, source_dir: str, fmt: str = "parquet", layout: dict[str, str] | None = None) -> str:
    """A text that changes when any file of the six extracts is added, removed or written again."""
    paths = [extract_path(source_dir, name, fmt, layout) for name in EXTRACTS]
    # Only the files' names, sizes and times are read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}-{(found[1] or 0) % 2**64:016x}"
