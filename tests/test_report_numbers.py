"""Numbers of meter reports that are out of range or need rounding."""

from __future__ import annotations

from decimal import Decimal

from wattbook.functions.columns import epoch_to_text
from wattbook.plans import reports
from wattbook.schemas import INPUT_DDL


def test_epochs_outside_the_calendar_are_null(spark):
    # Made up: seconds, microseconds, the first second after year 9999, and text.
    df = spark.createDataFrame([("1420070400",), ("1420070400000000",), ("253402300800",), ("x",)], "t string")
    assert [r[0] for r in df.select(epoch_to_text("t")).collect()] == ["2015-01-01 00:00:00", None, None, None]


def test_energy_is_rounded_once(spark):
    def report(*values):
        readings = [("1420070400", v) for v in values]
        return spark.createDataFrame([("f", None, None, ("1", None, None), [(readings,)])], INPUT_DDL["meter_reports"])

    raw = reports.report_readings_as_raw(report("0.0004999999", "0.0005"))
    assert sorted(r.intervalreadingenergydelivered for r in raw.collect()) == [Decimal("0.000"), Decimal("0.001")]
    total = reports.meter_report_daily_totals({"meter_reports": report("0.0004", "0.0004")}).first()
    assert total.energy == Decimal("0.001")
