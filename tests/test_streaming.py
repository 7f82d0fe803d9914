"""Streaming and incremental staging: late and repeated readings across batches, and restarts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from wattbook.operators import meters
from wattbook.operators.merge import StagedReadings
from wattbook.plans import readings
from wattbook.sources.tables import Tables
from wattbook.streaming import readings as streams
from tests.helpers import rows_of
from tests.oracle import same_rows


def readings_rows(spark, rows):
    return rows_of(spark, "meter_readings", [dict(cdscode=c, streetaddress=a, intervalreading_starttime=t,
                                                  intervalreadingenergydelivered=e) for c, a, t, e in rows])


# Made-up readings in three deliveries: repeats within and across batches, a restated
# interval, an unreadable time, and readings older than ones already delivered.
BATCHES = [
    [("0101", "A", "07/01/2015 00:00", 1), ("0101", "A", "07/01/2015 00:15", 2), ("0101", "A", "07/01/2015 00:15", 2)],
    [("0101", "A", "07/01/2015 00:15", 2), ("0101", "A", "08/01/2016 10:00", 300), (None, "B", "", None)],
    [("0101", "A", "06/30/2015 23:45", 4), ("0101", "A", "07/01/2015 00:15", 3), ("0101", "A", "08/01/2016 10:15", 5)],
]


def test_merges_are_idempotent_and_equal_batch_staging(spark, scratch):
    table = StagedReadings(spark, scratch)
    frames = [readings_rows(spark, b) for b in BATCHES]
    for i, f in enumerate(frames):
        table.merge(f, i)
    table.merge(frames[1], 1)
    table.merge(frames[2], 7)
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = readings.monthly_site_usage(Tables(spark, "/none", {"meter_readings": union}))
    got = readings.monthly_site_usage(Tables(spark, "/none", {"staged_readings": table.staged(),
                                                              "meter_readings": union}))
    assert same_rows(got.collect(), expected.collect())[0]
    assert table.staged().count() == 7


def test_usage_stream_with_late_data_and_restart(spark, scratch):
    landing = f"{scratch}/landing"
    for b in BATCHES[:2]:
        readings_rows(spark, b).coalesce(1).write.mode("append").parquet(landing)
    args = (f"{scratch}/staged", f"{scratch}/daily", f"{scratch}/cp", "day")
    streams.usage_stream(streams.reading_stream(spark, landing, 1), *args).awaitTermination()
    readings_rows(spark, BATCHES[2]).coalesce(1).write.mode("append").parquet(landing)
    streams.usage_stream(streams.reading_stream(spark, landing, 1), *args).awaitTermination()
    got = streams.read_result(spark, f"{scratch}/daily",
                              "cdscode string, streetaddress string, day date, energy decimal(28,3), readings bigint")
    union = readings_rows(spark, [r for b in BATCHES for r in b])
    expected = readings.daily_site_usage(Tables(spark, "/none", {"meter_readings": union}))
    ok, why = same_rows(got.collect(), expected.collect())
    assert ok, why


def test_alert_stream_updates_a_single_alert(spark, scratch):
    landing = f"{scratch}/landing"
    for b in BATCHES:
        readings_rows(spark, b).coalesce(1).write.mode("append").parquet(landing)
    streams.high_usage_stream(streams.reading_stream(spark, landing, 1), f"{scratch}/staged", f"{scratch}/alerts",
                              f"{scratch}/cp").awaitTermination()
    got = streams.read_result(spark, f"{scratch}/alerts",
                              "cdscode bigint, streetaddress string, hour_start timestamp_ntz, kwh decimal(28,3)")
    assert [(r.cdscode, r.kwh) for r in got.collect()] == [(101, Decimal("305.000"))]


def test_late_readings_are_reported(spark, scratch):
    landing = f"{scratch}/landing"
    for b in BATCHES:
        readings_rows(spark, b).coalesce(1).write.mode("append").parquet(landing)
    streams.late_reading_stream(streams.reading_stream(spark, landing, 1), f"{scratch}/staged", f"{scratch}/report",
                                f"{scratch}/cp").awaitTermination()
    report = {r.cdscode: r.late_readings for r in streams.late_reading_report(spark, f"{scratch}/report").collect()}
    # Batch 3 brings two readings from 2015 after a 2016 reading was seen.
    assert report == {"0101": 2}
    # A second stream numbers its batches from 0 again and leaves the late readings of the first alone.
    streams.late_reading_stream(streams.reading_stream(spark, landing, 1), f"{scratch}/staged", f"{scratch}/report",
                                f"{scratch}/second").awaitTermination()
    both = streams.late_reading_report(spark, f"{scratch}/report").first()
    assert (both.late_readings, both.batches) == (4, 2)


def test_sources_number_their_deliveries_independently(spark, scratch):
    table = StagedReadings(spark, scratch)
    table.merge(readings_rows(spark, BATCHES[0]), 0, "first")
    table.merge(readings_rows(spark, BATCHES[2]), 0, "second")
    assert table.staged().count() == 5


def test_an_alert_that_falls_below_the_threshold_disappears(spark, scratch):
    # Made up: 251 kWh in one hour, then a late correction of -5 kWh.
    for late in ([("0101", "A", "08/01/2016 10:00", 251)], [("0101", "A", "08/01/2016 10:15", -5)]):
        readings_rows(spark, late).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streams.high_usage_stream(streams.reading_stream(spark, f"{scratch}/landing", 1), f"{scratch}/staged",
                                  f"{scratch}/alerts", f"{scratch}/cp").awaitTermination()
    ddl = "cdscode bigint, streetaddress string, hour_start timestamp_ntz, kwh decimal(28,3)"
    assert streams.read_result(spark, f"{scratch}/alerts", ddl).count() == 0


def test_merging_shuffles_every_reading_once(spark, scratch):
    table, sent = StagedReadings(spark, scratch), []
    write = type(spark.range(0)).write
    table.merge(readings_rows(spark, BATCHES[0]), 0)

    def noted(df):
        sent.append(df._jdf.queryExecution().executedPlan().toString())
        return write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(noted))
        table.merge(readings_rows(spark, BATCHES[1]), 1)
    assert [plan.count("Exchange ") for plan in sent] == [1]


def test_a_large_month_is_merged_by_as_many_tasks_as_it_needs(spark, scratch, monkeypatch):
    monkeypatch.setattr(meters, "READINGS_PER_TASK", 10)
    # Made up: 200 readings of one month and one without a time.
    sent = readings_rows(spark, [("0101", "A", "07/01/2015 00:00", i) for i in range(200)] + [("0101", "A", "", 1)])
    table = StagedReadings(spark, scratch)
    table.merge(sent, 0)
    assert len(table.rows().where("starttimemonthly IS NOT NULL").inputFiles()) > 10
    table.merge(sent, 1)
    assert sorted(table.rows().select(*sent.columns).collect(), key=str) == sorted(sent.collect(), key=str)


def test_tasks_that_compare_readings_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(meters, "READINGS_PER_TASK", 10)
    sent = readings_rows(spark, [("0101", "A", "07/01/2015 00:00", i) for i in range(500)] * 2)
    found = meters.distinct_readings(sent)
    assert found.rdd.getNumPartitions() == 100
    assert found.count() == 500
