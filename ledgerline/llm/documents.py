"""The two columns every operator reads, under names of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of each document; other columns, whatever their names, stay behind."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))


def fields(df: DataFrame, *columns: str, **added: DataType) -> StructType:
    """A schema of some of the frame's columns and of added ones."""
    kept = [StructField(c, df.schema[c].dataType) for c in columns]
    return StructType(kept + [StructField(name, kind) for name, kind in added.items()])
