"""Writers and the gated load run on a small control store."""

import datetime as dt
import threading

import pytest
from loadgate.sources.tables import GuardError


def test_catalog_store_refuses_null_keys(spark, scratch):
    from loadgate.sources.tables import CatalogStore

    store = CatalogStore(spark, "loadgate_guard_db", location=scratch)
    store.create(reset=True)
    good = spark.createDataFrame([("s1", "Completed")], "table_name string, load_status string")
    store.append(good, "target_status")
    bad = spark.createDataFrame([("s2", "Failed"), (None, "Failed")], "table_name string, load_status string")
    with pytest.raises(GuardError):
        store.append(bad, "target_status")
    with pytest.raises(GuardError):
        store.replace(bad, "target_status")
    assert [r["table_name"] for r in store.read("target_status").collect()] == ["s1"]
