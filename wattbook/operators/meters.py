"""Meter-reading steps: de-duplication, staging and per-site energy buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import numeric_code, reading_day, reading_month

READING_COLUMNS = ["cdscode", "streetaddress", "intervalreading_starttime", "intervalreadingenergydelivered"]
STAGED_COLUMNS = ["cdscode", "streetaddress", "starttimedaily", "starttimemonthly", "intervalreadingenergydelivered"]

#: Readings that one task compares; it keeps the distinct ones in memory.
READINGS_PER_TASK = 500_000


def task_count(readings: int) -> int:
    """Tasks among which so many readings are dealt before they are compared."""
    return max(1, -(-readings // READINGS_PER_TASK))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Raw readings with exact repeats (all four columns, NULLs equal) counted once.

    The shuffle hashes all four columns, so a site holding a large share of the rows is
    still spread over every partition. Rows are shuffled first and compared afterwards: few are
    repeats, so comparing them before as well would only keep a whole input split in memory.
    The readings are counted first, since the number of tasks must grow with them.
    """
    rows = readings.select(*READING_COLUMNS)
    tasks = max(task_count(readings.count()), readings.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *READING_COLUMNS).distinct()


def with_calendar(readings: DataFrame) -> DataFrame:
    """Adds ``starttimedaily`` and ``starttimemonthly`` from the reading time text."""
    t = F.col("intervalreading_starttime")
    return readings.withColumn("starttimedaily", reading_day(t)).withColumn("starttimemonthly", reading_month(t))


def stage_readings(readings: DataFrame) -> DataFrame:
    """De-duplicate raw readings, then cut each time to its day and month."""
    return with_calendar(distinct_readings(readings)).select(*STAGED_COLUMNS)


def daily_code_energy(staged: DataFrame) -> DataFrame:
    """Energy per numeric site code and day over all meters of the site.

    Map-side partial aggregation shrinks the readings to at most one row per site and day
    before the shuffle, so the hot site costs no more than any other.
    """
    return (
        staged.where(F.col("starttimedaily").isNotNull())
        .select(numeric_code("cdscode").alias("code"), F.col("starttimedaily").alias("day"),
                F.col("intervalreadingenergydelivered").alias("energy"))
        .where(F.col("code").isNotNull())
        .groupBy("code", "day")
        .agg(F.sum("energy").alias("energy"))
    )


def usage_by_meter(staged: DataFrame, bucket: str, name: str) -> DataFrame:
    """Energy and staged-row count per (cdscode, streetaddress, bucket) exactly as staged."""
    return (
        staged.groupBy("cdscode", "streetaddress", F.col(bucket).alias(name))
        .agg(
            F.sum("intervalreadingenergydelivered").cast("decimal(28,3)").alias("energy"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
