"""Nested utility reports: flattening to readings, daily totals, and staging with tabular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import epoch_day, epoch_seconds, epoch_to_reading_text, epoch_to_text
from wattbook.operators.meters import READING_COLUMNS, stage_readings

REPORT_COLUMNS = [
    "lea_customer_cdscode", "lea_streetaddress", "lea_city", "lea_zipplus4", "lea_customername",
    "schoolsite_cdscode", "schoolsite_zipplus4", "schoolsite_streetaddress",
]


def _blank_to_null(c):
    return F.when(c != "", c)


def explode_readings(reports: DataFrame) -> DataFrame:
    """One row per reading within a day within a report, carrying the report's agency and site.

    Reports or days without readings give no row. The two generators run inside each task, so
    a large report is streamed rather than collected.
    """
    parents = reports.select(
        "lea_customer_cdscode",
        *[F.col(f"lea_data.{c}").alias(c) for c in REPORT_COLUMNS[1:5]],
        *[F.col(f"schoolsitedata.{c}").alias(c) for c in REPORT_COLUMNS[5:]],
        F.explode("intervalblockday").alias("day"),
    )
    rows = parents.select(*REPORT_COLUMNS, F.explode("day.intervalreadings").alias("r"))
    return rows.select(
        *REPORT_COLUMNS,
        F.col("r.intervalreading_energyusage").alias("intervalreading_energyusage"),
        F.col("r.intervalreading_starttime").alias("start_epoch"),
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Readings of nested reports with a readable UTC start time (``yyyy-MM-dd HH:mm:ss``)."""
    rows = explode_readings(reports)
    return rows.select(*REPORT_COLUMNS, "intervalreading_energyusage",
                       epoch_to_text("start_epoch").alias("intervalreading_starttime"))


def blank_leaves_to_null(reports: DataFrame) -> DataFrame:
    """Nested reports with every empty text leaf turned into NULL, as the XML reader gives them."""
    def reading(r):
        return F.struct(_blank_to_null(r["intervalreading_starttime"]).alias("intervalreading_starttime"),
                        _blank_to_null(r["intervalreading_energyusage"]).alias("intervalreading_energyusage"))

    return reports.select(
        _blank_to_null(F.col("lea_customer_cdscode")).alias("lea_customer_cdscode"),
        F.struct(*[_blank_to_null(F.col(f"lea_data.{c}")).alias(c) for c in REPORT_COLUMNS[1:5]]).alias("lea_data"),
        F.struct(*[_blank_to_null(F.col(f"schoolsitedata.{c}")).alias(c) for c in REPORT_COLUMNS[5:]])
        .alias("schoolsitedata"),
        F.transform("intervalblockday",
                    lambda d: F.struct(F.transform(d["intervalreadings"], reading).alias("intervalreadings")))
        .alias("intervalblockday"),
    )


def flatten_meter_reports(reports: DataFrame) -> DataFrame:
    """The flattened readings of reports read from XML (see :func:`wattbook.sources.xml.read_meter_xml`)."""
    return flatten_reports(reports)


def meter_report_daily_totals(tables) -> DataFrame:
    """Readings and energy per school site code (as stored) and UTC day, straight from the nested reports."""
    rows = explode_readings(tables["meter_reports"]).where(epoch_seconds("start_epoch").isNotNull())
    energy = F.trim(F.col("intervalreading_energyusage")).try_cast("decimal(28,10)")
    return rows.groupBy("schoolsite_cdscode", epoch_day("start_epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(energy).cast("decimal(38,3)").alias("energy"))


def report_readings_as_raw(reports: DataFrame) -> DataFrame:
    """Flattened report readings in the tabular reading shape (site code, address, time text, kWh)."""
    rows = explode_readings(reports)
    energy = F.trim(F.col("intervalreading_energyusage")).try_cast("decimal(18,3)")
    return rows.select(
        _blank_to_null(F.col("schoolsite_cdscode")).alias("cdscode"),
        _blank_to_null(F.col("schoolsite_streetaddress")).alias("streetaddress"),
        epoch_to_reading_text("start_epoch").alias("intervalreading_starttime"),
        energy.alias("intervalreadingenergydelivered"),
    )


def xml_readings_to_stage(tables) -> DataFrame:
    """Report readings stacked under the tabular readings and staged together."""
    combined = tables["meter_readings"].select(*READING_COLUMNS).unionByName(
        report_readings_as_raw(tables["meter_reports"]))
    return stage_readings(combined)


_FLAT_SQL = """
SELECT nullif(lea_customer_cdscode, '') AS lea_customer_cdscode,
  nullif(lea_data.lea_streetaddress, '') AS lea_streetaddress, nullif(lea_data.lea_city, '') AS lea_city,
  nullif(lea_data.lea_zipplus4, '') AS lea_zipplus4, nullif(lea_data.lea_customername, '') AS lea_customername,
  nullif(schoolsitedata.schoolsite_cdscode, '') AS schoolsite_cdscode,
  nullif(schoolsitedata.schoolsite_zipplus4, '') AS schoolsite_zipplus4,
  nullif(schoolsitedata.schoolsite_streetaddress, '') AS schoolsite_streetaddress,
  nullif(r.intervalreading_energyusage, '') AS intervalreading_energyusage,
  nullif(r.intervalreading_starttime, '') AS start_epoch
FROM (SELECT *, unnest(d.intervalreadings) AS r FROM
      (SELECT *, unnest(intervalblockday) AS d FROM meter_reports))
"""

FLATTEN_METER_REPORTS_SQL = f"""
SELECT lea_customer_cdscode, lea_streetaddress, lea_city, lea_zipplus4, lea_customername, schoolsite_cdscode,
  schoolsite_zipplus4, schoolsite_streetaddress, intervalreading_energyusage,
  strftime(to_timestamp(TRY_CAST(trim(start_epoch) AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
    AS intervalreading_starttime
FROM ({_FLAT_SQL})
"""

METER_REPORT_DAILY_TOTALS_SQL = """
SELECT schoolsitedata.schoolsite_cdscode AS schoolsite_cdscode,
  CAST(to_timestamp(TRY_CAST(trim(r.intervalreading_starttime) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS readings, CAST(sum(TRY_CAST(trim(r.intervalreading_energyusage) AS DECIMAL(38, 3))) AS DECIMAL(38, 3)) AS energy
FROM (SELECT *, unnest(d.intervalreadings) AS r FROM (SELECT *, unnest(intervalblockday) AS d FROM meter_reports))
WHERE TRY_CAST(trim(r.intervalreading_starttime) AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

XML_READINGS_TO_STAGE_SQL = f"""
WITH x AS (
  SELECT schoolsite_cdscode AS cdscode, schoolsite_streetaddress AS streetaddress,
    strftime(to_timestamp(TRY_CAST(trim(start_epoch) AS BIGINT)) AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M')
      AS intervalreading_starttime,
    TRY_CAST(trim(intervalreading_energyusage) AS DECIMAL(18, 3)) AS intervalreadingenergydelivered
  FROM ({_FLAT_SQL})),
u AS (SELECT DISTINCT * FROM (
  SELECT cdscode, streetaddress, intervalreading_starttime, intervalreadingenergydelivered FROM meter_readings
  UNION ALL SELECT * FROM x)),
d AS (SELECT *, CASE WHEN regexp_full_match(substr(intervalreading_starttime, 7, 4) || '-' || substr(intervalreading_starttime, 1, 2)
                        || '-' || substr(intervalreading_starttime, 4, 2), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN TRY_CAST(substr(intervalreading_starttime, 7, 4) || '-' || substr(intervalreading_starttime, 1, 2)
                        || '-' || substr(intervalreading_starttime, 4, 2) AS DATE) END AS day FROM u)
SELECT cdscode, streetaddress, day AS starttimedaily, CAST(date_trunc('month', day) AS DATE) AS starttimemonthly,
       intervalreadingenergydelivered
FROM d
"""
