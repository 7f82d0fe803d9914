"""Pipeline operations: promotion with resume, audits and their merge, publishing over JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from wattbook import run
from wattbook.sources.tables import load_tables
from wattbook.sources.zones import TableStore

AT = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, f"{data_root}/odd")


def test_newest_version_is_the_last_one_committed(spark, scratch):
    store = TableStore(spark, scratch)
    for run_id in ("r9", "r10"):
        store.write("numbers", spark.range(int(run_id[1:])), run_id)
    assert store.committed_versions("numbers") == ["r9", "r10"]
    assert store.read("numbers").count() == 10
