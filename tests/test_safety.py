"""Stopped writes, exiting transforms and parallel builds lose nothing."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from loadgate.functions.columns import parse_source_list
from loadgate.sources.tables import CatalogStore
from loadgate.sources.versions import VersionedTable


def _failing(df):
    return df.withColumn(df.columns[0], F.raise_error(F.lit("stopped on purpose")).cast(df.dtypes[0][1]))


def test_failed_replacement_keeps_the_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    for n in (3, 4, 5):
        table.replace(spark.range(n))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(_failing(spark.range(9)))
    assert table.read().count() == 5
    table.replace(table.read().where("id > 0"))
    table.append(spark.range(2))
    assert table.read().count() == 6 and len(table.versions()) <= 2


def _store_with_targets(spark, store, names):
    store.create()
    deps = [(n, '["raw.a"]') for n in names]
    store.append(spark.createDataFrame(deps, "target_name string, source_tables string"), "target_dependencies")
    store.append(spark.createDataFrame([("raw.a", "Completed")], "table_name string, load_status string"), "source_status")
    config = [(n, "Notebook", n) for n in names]
    store.append(spark.createDataFrame(config, "target_name string, logic_type string, logic string"), "target_config")


def test_parallel_catalog_builds_keep_their_own_rows(spark, scratch):
    store = CatalogStore(spark, "parallel_builds", f"{scratch}/db")
    store.create(reset=True)
    names = ["a.b", "a_b", "A_b", *(f"t{i}" for i in range(13))]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda item: store.build_target(item[1], spark.range(item[0] + 1)), enumerate(names)))
    assert [store.read_target(n).count() for n in names] == list(range(1, 17))
    spark.sql("DROP DATABASE parallel_builds CASCADE")


def test_source_lists_by_hand(spark):
    # Deliberately malformed lists among good ones.
    texts = {
        '["a"]\n': ["a"], ' [ "a" ,\t\'b\' , null ] ': ["a", "b", None], "[]": [], '["a\\"]", "b"]': ['a"]', "b"],
        '["a"],["b"]': None, '["a"] x]': None, "[1,2]": None, '[["a"]]': None, '["a",]': None, "a,b": None, '["a"': None, "": None,
    }
    long = "[" + ",".join(f'"s{i}"' for i in range(20_000)) + "]"
    rows = spark.createDataFrame([(t,) for t in [*texts, long]], "t string").select("t", parse_source_list("t").alias("p"))
    got = {r.t: r.p for r in rows.collect()}
    assert len(got.pop(long)) == 20_000 and got == texts
