"""Dated histories of deliveries, and loads that set malformed rows aside."""

from __future__ import annotations

import datetime as dt

import pytest

from wattbook.operators.history import DeliveryHistory
from wattbook.sources.zones import TableStore

DAYS = [dt.date(2024, 3, d) for d in range(1, 6)]


def versions(history):
    return sorted((tuple(r) for r in history.versions().collect()), key=str)


def test_history_follows_every_change(spark, scratch):
    history = DeliveryHistory(TableStore(spark, scratch), "plans")
    ddl = "id bigint, status string"
    deliveries = [[(1, "a"), (2, None), (2, None), (3, "x")], [(1, "b"), (2, None)], [(1, "a"), (2, None), (3, "x")], [(1, "a"), (2, "")]]
    for day, rows in zip(DAYS, deliveries):
        history.merge(spark.createDataFrame(rows, ddl), day)
    d = DAYS
    want = sorted([(1, "a", d[0], d[1]), (1, "b", d[1], d[2]), (1, "a", d[2], None), (2, None, d[0], d[3]), (2, "", d[3], None),
                   (3, "x", d[0], d[1]), (3, "x", d[2], d[3])], key=str)
    assert versions(history) == want
    history.merge(spark.createDataFrame([(9, "another")], ddl), d[3])  # the same delivery again
    assert versions(history) == want
    with pytest.raises(ValueError):
        history.merge(spark.createDataFrame([], ddl), dt.date(2024, 2, 1))
    history.merge(spark.createDataFrame([], ddl), d[4])
    assert all(r[3] for r in versions(history))


def test_a_stopped_merge_is_not_seen_and_can_be_repeated(spark, scratch):
    store = TableStore(spark, scratch)
    history = DeliveryHistory(store, "plans")
    first, second = spark.createDataFrame([(1, "a")], "id bigint, status string"), spark.createDataFrame([(1, "b")], "id bigint, status string")
    history.merge(first, DAYS[0])
    history.merge(second, DAYS[1])
    want = versions(history)
    # What a merge leaves that stopped before its job was committed: files without the mark.
    path = store._Path(store.version_path("plans", DAYS[1].isoformat()) + "/_SUCCESS")
    store._fs.delete(path, False)
    assert versions(history) == [(1, "a", DAYS[0], None)]
    history.merge(second, DAYS[1])
    assert versions(history) == want
