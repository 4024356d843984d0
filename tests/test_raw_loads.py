"""Stored SQL and code build real targets from raw tables, and stops lose nothing."""

import datetime as dt
import logging
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from loadgate.sources.tables import CatalogStore, ControlStore
from loadgate.sources.versions import PARTS, VersionedTable


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _store(spark, tables_dir, scratch, config):
    store = ControlStore(spark, scratch)
    store.create()
    for table in ("target_dependencies", "source_status"):
        store.replace(spark.read.parquet(f"{tables_dir}/{table}.parquet"), table)
    store.replace(config, "target_config")
    return store


def _sql_targets(spark, scratch, statements):
    """A store whose targets are all ready and run these statements."""
    store = ControlStore(spark, scratch)
    store.create()
    deps = [(n, '["raw.a"]') for n in statements]
    store.append(spark.createDataFrame(deps, "target_name string, source_tables string"), "target_dependencies")
    store.append(spark.createDataFrame([("raw.a", "Completed")], "table_name string, load_status string"), "source_status")
    config = [(n, "Notebook" if callable(s) else "SQL", n if callable(s) else s) for n, s in statements.items()]
    store.append(spark.createDataFrame(config, "target_name string, logic_type string, logic string"), "target_config")
    return store, {n: s for n, s in statements.items() if callable(s)}


def test_an_append_stopped_while_it_commits_shows_no_row(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.append(spark.range(5))
    table.append(spark.range(2))
    assert table.read().count() == 7
    newest = max(n for n in os.listdir(f"{scratch}/t") if n.startswith("appended"))
    os.rename(f"{scratch}/t/{newest}/_SUCCESS", f"{scratch}/t/{newest}/_STOPPED")
    assert table.read().count() == 5


def test_small_appends_are_merged(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    for i in range(PARTS + 3):
        table.append(spark.range(i, i + 1).coalesce(1))
    assert _rows(table.read()) == [(i,) for i in sorted(range(PARTS + 3), key=lambda i: repr((i,)))]
    assert len(table._parts(table.versions()[-1])) < 5


def test_catalog_replacement_stopped_at_any_moment(spark, scratch, monkeypatch):
    store = CatalogStore(spark, "replaced_by_pointer", f"{scratch}/db")
    store.create(reset=True)
    rows = lambda *names: spark.createDataFrame([(n, "Completed") for n in names], "table_name string, load_status string")
    store.append(rows("a", "b"), "target_status")
    with pytest.raises(Exception, match="on purpose"):
        store.replace(rows("c").withColumn("load_status", F.raise_error(F.lit("on purpose"))), "target_status")
    assert store.read("target_status").count() == 2
    begun = store.read("target_status")
    store.replace(begun.where("table_name = 'a'"), "target_status")
    assert [r.table_name for r in store.read("target_status").collect()] == ["a"]
    assert begun.count() == 2
    store.append(rows("d"), "target_status")
    store.create()
    assert store.read("target_status").count() == 2
    store.create(reset=True)
    assert store.read("target_status").count() == 0
