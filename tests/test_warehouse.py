"""The versioned table store: switching versions, schema changes, the audit log."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from ledgerline.sources.warehouse import Description, Warehouse


def test_replace_switches_versions_and_keeps_old_ones(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_store")
    first = wh.replace_table(spark.createDataFrame([(1, "a")], "id INT, v STRING"), "silver", "t")
    second = wh.replace_table(spark.createDataFrame([(2, "b"), (3, "c")], "id INT, v STRING"), "silver", "t")
    assert (first.rows, second.rows) == (1, 2) and first.path != second.path
    assert sorted(r.id for r in wh.table("silver", "t").collect()) == [2, 3]
    assert [r.id for r in spark.read.parquet(first.path).collect()] == [1]
    assert sorted(r.id for r in spark.sql(f"SELECT id FROM {wh.identifier('silver', 't')}").collect()) == [2, 3]


def test_table_files_are_compressed_well(spark, scratch):
    written = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_codec").replace_table(spark.range(9), "silver", "t")
    files = glob.glob(f"{written.path.removeprefix('file:')}/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_a_stop_at_the_switch_keeps_the_old_version(spark, scratch, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_stop")
    # A literal column can't be NULL, which the catalog doesn't keep.
    rows = lambda n: spark.range(n).selectExpr("id", "'x' AS code")
    wh.replace_table(rows(1), "gold", "t")
    run = spark.sql

    def stop(statement, *args, **kwargs):
        if not statement.startswith("CREATE DATABASE"):
            raise RuntimeError("stopped")
        return run(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stop)
    with pytest.raises(RuntimeError):
        wh.replace_table(rows(2), "gold", "t")
    monkeypatch.undo()
    assert wh.table("gold", "t").count() == 1


def test_replace_with_a_new_schema(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_schema")
    wh.replace_table(spark.createDataFrame([(1,)], "id INT"), "gold", "t")
    wh.replace_table(spark.createDataFrame([(1, "x")], "id BIGINT, extra STRING"), "gold", "t")
    table = wh.table("gold", "t")
    assert table.columns == ["id", "extra"] and [tuple(r) for r in table.collect()] == [(1, "x")]


def test_empty_table_keeps_its_schema(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_empty")
    written = wh.replace_table(spark.createDataFrame([], "id INT, v STRING"), "bronze", "t")
    assert written.rows == 0
    assert wh.table("bronze", "t").columns == ["id", "v"] and wh.table("bronze", "t").count() == 0


def test_audit_log_appends(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_log")
    wh.append_table(spark.createDataFrame([("r1",)], "run STRING"), "audit", "log")
    wh.append_table(spark.createDataFrame([("r2",)], "run STRING"), "audit", "log")
    assert sorted(r.run for r in wh.table("audit", "log").collect()) == ["r1", "r2"]


def test_a_stop_while_columns_change_keeps_the_old_version(spark, scratch, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_columns")
    wh.replace_table(spark.range(1), "gold", "t")
    run = spark.sql

    def stop(statement, *args, **kwargs):
        if "VIEW" in statement:
            raise RuntimeError("stopped")
        return run(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stop)
    with pytest.raises(RuntimeError):
        wh.replace_table(spark.createDataFrame([("a", 1)], "name STRING, n INT"), "gold", "t")
    monkeypatch.undo()
    assert wh.table("gold", "t").columns == ["id"] and wh.table("gold", "t").count() == 1


def test_descriptions_stay_when_a_table_is_replaced(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_described")
    wh.replace_table(spark.range(1), "gold", "t", Description("It's a table", {"id": "the row's \\ number"}))
    wh.replace_table(spark.range(2).selectExpr("id", "'x' AS more"), "gold", "t")
    assert spark.catalog.getTable(f"{wh.database('gold')}.t").description == "It's a table"
    columns = {c.name: c.description for c in spark.catalog.listColumns(f"{wh.database('gold')}.t")}
    assert columns == {"id": "the row's \\ number", "more": ""}


def test_a_published_set_stays_together_while_its_tables_are_replaced(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_set")
    for rows in (1, 2):
        wh.replace_table(spark.range(rows), "gold", "a")
        wh.replace_table(spark.range(rows), "gold", "b")
        if rows == 1:
            wh.publish("gold", ["a", "b"])
    wh.replace_table(spark.range(3), "gold", "a")
    assert {name: df.count() for name, df in wh.published("gold").items()} == {"a": 1, "b": 1}
    wh.publish("gold", ["a", "b"])
    assert {name: df.count() for name, df in wh.published("gold").items()} == {"a": 3, "b": 2}


def test_batches_are_added_once_to_what_a_table_has(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), namespace="t_batches")
    wh.replace_table(spark.range(2), "silver", "t")
    for writer, batch in (("one", 0), ("one", 0), ("one", 1), ("two", 0)):
        wh.append_batch(spark.range(10, 11), "silver", "t", writer, batch)
    assert sorted(r.id for r in wh.table("silver", "t").collect()) == [0, 1, 10, 10, 10]
