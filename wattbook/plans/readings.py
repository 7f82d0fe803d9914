"""Meter-reading reports: usage buckets, data quality, coverage, gaps, peaks, profiles,
percentiles, approximate summaries and audit samples.

Readings dominate the data volume and one site can hold a large share of them, so every job
here either aggregates with map-side partial aggregation before its shuffle, or shuffles on
keys that include the interval (never on the site code alone) before per-group work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions import (
    hour_start,
    interval_key,
    interval_start,
    numeric_code,
    reading_day,
    reading_hour,
)
from wattbook.operators.meters import READING_COLUMNS, distinct_readings, usage_by_meter, with_calendar
from wattbook.plans.energy import READING_DAY_SQL, STAGED_SQL, staged_readings

HIGH_USAGE_KWH = 250
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42

_T = "intervalreading_starttime"
_E = "intervalreadingenergydelivered"


def _staged_with_time(tables) -> DataFrame:
    """Staged readings that still carry their full time text (one row per distinct raw row)."""
    return with_calendar(distinct_readings(tables["meter_readings"]))


def monthly_site_usage(tables) -> DataFrame:
    """Metered electricity and staged-row count per site code, meter address and month."""
    return usage_by_meter(staged_readings(tables), "starttimemonthly", "month")


def daily_site_usage(tables) -> DataFrame:
    """Metered electricity and staged-row count per site code, meter address and day."""
    return usage_by_meter(staged_readings(tables), "starttimedaily", "day")


def _interval_groups(readings: DataFrame) -> DataFrame:
    """Per (cdscode, streetaddress, time text): raw rows, distinct rows and distinct energies.

    Exact repeats are first counted with map-side partial aggregation, so even one row repeated
    a vast number of times collapses before the shuffle; the per-interval step then aggregates
    the distinct rows.
    """
    exact = readings.select(*READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return exact.groupBy("cdscode", "streetaddress", _T).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(_E).alias("n_values"),
        F.min(_E).alias("min_energy"),
        F.max(_E).alias("max_energy"),
        F.sum(F.when(F.col(_E).isNull(), F.col("n"))).alias("null_energy"),
        F.sum(F.when(F.col(_E) < 0, F.col("n"))).alias("negative_energy"),
    )


def conflicting_readings(tables) -> DataFrame:
    """Intervals reported with two or more distinct non-NULL energy values."""
    g = _interval_groups(tables["meter_readings"])
    return g.where(F.col("n_values") >= 2).select(
        "cdscode", "streetaddress", _T, "n_values", "min_energy", "max_energy")


def reading_quality_report(tables) -> DataFrame:
    """Per stored site code: rows, exact repeats, conflicting intervals, unreadable times and
    NULL or negative energy values."""
    g = _interval_groups(tables["meter_readings"]).withColumn(
        "bad", F.when(reading_day(_T).isNull(), F.col("rows")).otherwise(F.lit(0)))
    out = g.groupBy("cdscode").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.count(F.when(F.col("n_values") >= 2, 1)).alias("conflicting_intervals"),
        F.sum("bad").alias("bad_times"),
        F.coalesce(F.sum("null_energy"), F.lit(0)).alias("null_energy"),
        F.coalesce(F.sum("negative_energy"), F.lit(0)).alias("negative_energy"),
    )
    return out.select("cdscode", *[F.col(c).cast("bigint") for c in [
        "rows", "exact_repeats", "conflicting_intervals", "bad_times", "null_energy", "negative_energy"]])


def _meter_starts(tables) -> DataFrame:
    """Distinct (meter, interval start, day) triples of readings with a valid start."""
    r = tables["meter_readings"].select(
        "cdscode", "streetaddress", interval_start(_T).alias("start"), reading_day(_T).alias("day"))
    return r.where(F.col("start").isNotNull())


def meter_coverage_by_fiscal_year(tables) -> DataFrame:
    """Distinct intervals and days with readings per meter and July-to-June fiscal year.

    Repeated starts are dropped before the first shuffle and spread by start, so a site with many
    readings is not held by one task.
    """
    starts = _meter_starts(tables).distinct()
    per_day = starts.groupBy("cdscode", "streetaddress", "day").agg(F.count(F.lit(1)).alias("intervals"))
    fy = (F.year("day") - F.when(F.month("day") < 7, 1).otherwise(0)).cast("int")
    return per_day.groupBy("cdscode", "streetaddress", fy.alias("fiscal_year")).agg(
        F.sum("intervals").cast("bigint").alias("intervals"), F.count(F.lit(1)).alias("days"))


def reading_gaps(tables) -> DataFrame:
    """Gaps of more than 24 hours between consecutive interval starts of each meter.

    A gap that long always crosses a day boundary, so starts are first reduced to the first
    and last start per (meter, day) with partial aggregation; the ordered scan then runs over
    at most one row per meter and day, bounded by the calendar span rather than by volume.
    """
    days = _meter_starts(tables).groupBy("cdscode", "streetaddress", "day").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    w = Window.partitionBy("cdscode", "streetaddress").orderBy("day")
    linked = days.select(
        "cdscode", "streetaddress", F.lag("last").over(w).alias("gap_start"), F.col("first").alias("gap_end"))
    seconds = (F.datediff(F.to_date("gap_end"), F.to_date("gap_start")).cast("bigint") * 86400
               + (F.hour("gap_end") - F.hour("gap_start")) * 3600
               + (F.minute("gap_end") - F.minute("gap_start")) * 60
               + (F.second("gap_end") - F.second("gap_start")))
    out = linked.where(F.col("gap_start").isNotNull()).withColumn("gap_hours", seconds / 3600.0)
    return out.where(F.col("gap_hours") > 24).select("cdscode", "streetaddress", "gap_start", "gap_end", "gap_hours")


def _site_readings(tables) -> DataFrame:
    """Staged readings (with time text) of sites whose code reads as a whole number."""
    s = _staged_with_time(tables).withColumn("code", numeric_code("cdscode"))
    return s.where(F.col("code").isNotNull())


def peak_interval_by_site_month(tables) -> DataFrame:
    """Largest interval reading per site and month and the earliest start at which it occurred.

    A single aggregation: the maximum of (energy, negated start key, start) picks the
    largest value and, among equal values, the earliest readable start.
    """
    s = _site_readings(tables).where(F.col("starttimemonthly").isNotNull() & F.col(_E).isNotNull())
    peak = F.max(F.struct(F.col(_E).alias("e"), (-interval_key(_T)).alias("k"), interval_start(_T).alias("s")))
    out = s.groupBy(F.col("code").alias("cdscode"), F.col("starttimemonthly").alias("month")).agg(peak.alias("p"))
    return out.select("cdscode", "month", F.col("p.e").alias("peak_energy"), F.col("p.s").alias("peak_start"))


def hourly_load_profile(tables) -> DataFrame:
    """Mean hourly electricity per site, weekday or weekend, and hour of day.

    An hour's total is the sum of its non-NULL energy values over all meters of the site (NULL
    when it has none); ``mean_kwh`` averages the totals present and ``hours`` counts the hours.
    """
    s = _site_readings(tables).where(F.col("starttimedaily").isNotNull())
    s = s.withColumn("hour", reading_hour(_T)).where(F.col("hour").isNotNull())
    hourly = s.groupBy("code", "starttimedaily", "hour").agg(F.sum(_E).alias("kwh"))
    kind = F.when(F.dayofweek("starttimedaily").isin(1, 7), "weekend").otherwise("weekday")
    return hourly.groupBy(F.col("code").alias("cdscode"), kind.alias("day_kind"), "hour").agg(
        F.avg(F.col("kwh").cast("double")).alias("mean_kwh"), F.count(F.lit(1)).alias("hours"))


def high_usage_hours(tables, threshold=HIGH_USAGE_KWH) -> DataFrame:
    """Meter hours whose total electricity exceeds ``threshold`` kWh."""
    return high_usage_hours_from(_staged_with_time(tables), threshold)


def high_usage_hours_from(staged_with_time: DataFrame, threshold=HIGH_USAGE_KWH) -> DataFrame:
    """:func:`high_usage_hours` over staged readings that still carry their time text."""
    s = staged_with_time.withColumn("code", numeric_code("cdscode")).where(F.col("code").isNotNull())
    s = s.withColumn("hour_start", hour_start(_T)).where(F.col("hour_start").isNotNull())
    hourly = s.groupBy(F.col("code").alias("cdscode"), "streetaddress", "hour_start").agg(
        F.sum(_E).cast("decimal(28,3)").alias("kwh"))
    return hourly.where(F.col("kwh") > F.lit(threshold))


def _site_values(tables) -> DataFrame:
    return _site_readings(tables).where(F.col(_E).isNotNull()).select(
        F.col("code").alias("cdscode"), F.col(_E).alias("v"))


def _rank_values(counts: DataFrame, keys: list[str], order: str, base=None) -> DataFrame:
    """Adds ``first`` and ``upto``: the 0-based rank range each (keys, order) count covers."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("c").over(w) + (base if base is not None else F.lit(0))
    return counts.withColumn("upto", upto).withColumn("first", F.col("upto") - F.col("c"))


def site_usage_percentiles(tables, fractions=(0.5, 0.95)) -> DataFrame:
    """Exact interpolated percentiles of interval energy per site (positions (n-1)p).

    Two levels, so that no task orders more than a small slice of one site's values: values
    are first counted per (site, whole-kWh bucket) with partial aggregation and the buckets
    holding the wanted ranks are found by a running count over buckets; only the values of
    those few buckets are then counted and ranked exactly. No value list is ever collected.
    """
    values = _site_values(tables).withColumn("b", F.floor("v").cast("bigint"))
    coarse = values.groupBy("cdscode", "b").agg(F.count(F.lit(1)).alias("c"))
    n = coarse.groupBy("cdscode").agg(F.sum("c").alias("n"))
    ranked = _rank_values(coarse, ["cdscode"], "b").join(n, "cdscode")
    wanted = []
    for p in fractions:
        pos = (F.col("n") - 1) * F.lit(p)
        for r in (F.floor(pos), F.ceil(pos)):
            wanted.append(F.when((F.col("first") <= r) & (r < F.col("upto")), True))
    hit = wanted[0]
    for w in wanted[1:]:
        hit = F.coalesce(hit, w)
    targets = ranked.where(hit.isNotNull()).select("cdscode", "b", F.col("first").alias("base"))
    fine = values.join(targets.select("cdscode", "b"), ["cdscode", "b"]).groupBy("cdscode", "b", "v").agg(
        F.count(F.lit(1)).alias("c")).join(targets, ["cdscode", "b"])
    fine = _rank_values(fine, ["cdscode", "b"], "v", F.col("base")).join(n, "cdscode")
    aggs = []
    for p in fractions:
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        tag = f"{int(round(p * 100))}"
        aggs.append(F.max(F.when((F.col("first") <= lo) & (lo < F.col("upto")), F.col("v"))).alias(f"lo{tag}"))
        aggs.append(F.max(F.when((F.col("first") <= hi) & (hi < F.col("upto")), F.col("v"))).alias(f"hi{tag}"))
        aggs.append(F.first(pos - lo).alias(f"fr{tag}"))
    out = fine.groupBy("cdscode", "n").agg(*aggs)
    cols = ["cdscode", F.col("n").alias("readings")]
    for p in fractions:
        tag = f"{int(round(p * 100))}"
        lo, hi = F.col(f"lo{tag}").cast("double"), F.col(f"hi{tag}").cast("double")
        cols.append((lo + (hi - lo) * F.col(f"fr{tag}")).alias(f"p{tag}"))
    return out.select(*cols)


def approx_site_usage_quantiles(tables, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per site from mergeable quantile sketches.

    Each returned value is one of the site's values with rank error at most n/accuracy.
    """
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    out = _site_values(tables).groupBy("cdscode").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return out.select("cdscode", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_meters_by_month(tables, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct meters with a reading in each month (HyperLogLog++)."""
    r = tables["meter_readings"].select(
        F.trunc(reading_day(_T), "month").alias("month"), F.struct("cdscode", "streetaddress").alias("meter"))
    return r.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.approx_count_distinct("meter", rsd).alias("meters"))


def approx_heavy_usage_sites(tables, min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Sites holding at least ``min_share`` of all positive metered energy, with their share.

    Energy is summed per site with partial aggregation; the programme total is a one-row
    aggregate of those sums joined back by a constant key (a one-row broadcast).
    """
    s = _site_readings(tables).where(F.col(_E) > 0)
    per_site = s.groupBy(F.col("code").alias("cdscode")).agg(F.sum(_E).alias("e")).withColumn("k", F.lit(1))
    total = per_site.groupBy("k").agg(F.sum("e").alias("total"))
    shares = per_site.join(F.broadcast(total), "k").select(
        "cdscode", (F.col("e").cast("double") / F.col("total").cast("double")).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share - slack)


def sampled_reading_audit(tables, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of staged readings.

    Each distinct raw reading is kept when a seeded 64-bit hash of its columns falls below
    ``fraction``, so the draw does not depend on partitioning or task order, and every site,
    however large, is sampled at the same rate.
    """
    s = _staged_with_time(tables)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in READING_COLUMNS])
    u = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return s.where(u < fraction).select(
        "cdscode", "streetaddress", "starttimedaily", "starttimemonthly", _E)


def meter_address_variants(tables) -> DataFrame:
    """Street addresses of one site that differ only in letter case or spacing.

    Such variants split one meter's readings across keys. Per site code and normalised
    address (lower case, runs of white space as one space, edges trimmed): the number of
    distinct spellings, two of them (the smallest and largest), and the raw reading rows.
    Spellings are counted with partial aggregation; no group's values are collected.
    """
    norm = F.trim(F.regexp_replace(F.lower("streetaddress"), r"\s+", " "))
    spellings = tables["meter_readings"].groupBy("cdscode", norm.alias("address"), "streetaddress").agg(
        F.count(F.lit(1)).alias("n"))
    out = spellings.groupBy("cdscode", "address").agg(
        F.count(F.lit(1)).alias("variants"), F.min("streetaddress").alias("first_variant"),
        F.max("streetaddress").alias("last_variant"), F.sum("n").alias("readings"))
    return out.where(F.col("variants") >= 2)


# Reference SQL (DuckDB) for the reading reports whose result is exactly defined.

MONTHLY_SITE_USAGE_SQL = f"""
SELECT cdscode, streetaddress, CAST(date_trunc('month', starttimedaily) AS DATE) AS month,
       CAST(sum(intervalreadingenergydelivered) AS DECIMAL(28, 3)) AS energy, count(*) AS readings
FROM ({STAGED_SQL}) GROUP BY ALL
"""

DAILY_SITE_USAGE_SQL = f"""
SELECT cdscode, streetaddress, starttimedaily AS day,
       CAST(sum(intervalreadingenergydelivered) AS DECIMAL(28, 3)) AS energy, count(*) AS readings
FROM ({STAGED_SQL}) GROUP BY ALL
"""

CONFLICTING_READINGS_SQL = """
SELECT cdscode, streetaddress, intervalreading_starttime,
       count(DISTINCT intervalreadingenergydelivered) AS n_values,
       min(intervalreadingenergydelivered) AS min_energy, max(intervalreadingenergydelivered) AS max_energy
FROM meter_readings GROUP BY ALL HAVING count(DISTINCT intervalreadingenergydelivered) >= 2
"""

READING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM (SELECT cdscode, streetaddress, intervalreading_starttime,
                                          intervalreadingenergydelivered FROM meter_readings)),
c AS (SELECT cdscode, count(*) AS k FROM (
        SELECT cdscode, streetaddress, intervalreading_starttime FROM d
        GROUP BY ALL HAVING count(intervalreadingenergydelivered) >= 2) GROUP BY cdscode),
r AS (SELECT cdscode, count(*) AS rows,
        count(*) FILTER (WHERE {READING_DAY_SQL.format(c="intervalreading_starttime")} IS NULL) AS bad_times,
        count(*) FILTER (WHERE intervalreadingenergydelivered IS NULL) AS null_energy,
        count(*) FILTER (WHERE intervalreadingenergydelivered < 0) AS negative_energy
      FROM meter_readings GROUP BY cdscode),
u AS (SELECT cdscode, count(*) AS n FROM d GROUP BY cdscode)
SELECT r.cdscode, r.rows, r.rows - u.n AS exact_repeats, coalesce(c.k, 0) AS conflicting_intervals,
       r.bad_times, r.null_energy, r.negative_energy
FROM r JOIN u ON u.cdscode IS NOT DISTINCT FROM r.cdscode
LEFT JOIN c ON c.cdscode IS NOT DISTINCT FROM r.cdscode
"""

_START_SQL = (
    "CASE WHEN {day} IS NOT NULL AND regexp_full_match(substr({c}, 12, 2), '[0-9]{{2}}') "
    "AND regexp_full_match(substr({c}, 15, 2), '[0-9]{{2}}') AND CAST(substr({c}, 12, 2) AS INT) <= 23 "
    "AND CAST(substr({c}, 15, 2) AS INT) <= 59 THEN CAST({day} AS TIMESTAMP) "
    "+ to_hours(CAST(substr({c}, 12, 2) AS INT)) + to_minutes(CAST(substr({c}, 15, 2) AS INT)) END"
)
_DAY = READING_DAY_SQL.format(c="intervalreading_starttime")
_STARTS_SQL = (
    f"SELECT cdscode, streetaddress, {_DAY} AS day, "
    f"{_START_SQL.format(day=_DAY, c='intervalreading_starttime')} AS start FROM meter_readings"
)

METER_COVERAGE_BY_FISCAL_YEAR_SQL = f"""
SELECT cdscode, streetaddress,
       CAST(year(day) - CASE WHEN month(day) < 7 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
       count(DISTINCT start) AS intervals, count(DISTINCT day) AS days
FROM ({_STARTS_SQL}) WHERE start IS NOT NULL GROUP BY ALL
"""

READING_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT cdscode, streetaddress, start FROM ({_STARTS_SQL}) WHERE start IS NOT NULL),
o AS (SELECT cdscode, streetaddress, lag(start) OVER (PARTITION BY cdscode, streetaddress ORDER BY start) AS gap_start,
             start AS gap_end FROM s)
SELECT cdscode, streetaddress, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours
FROM o WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 86400
"""

_SITE_SQL = (
    f"SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, streetaddress, starttimedaily, intervalreading_starttime AS t, "
    f"intervalreadingenergydelivered AS e FROM ({STAGED_SQL}) WHERE TRY_CAST(trim(cdscode) AS BIGINT) IS NOT NULL"
)

PEAK_INTERVAL_BY_SITE_MONTH_SQL = f"""
WITH s AS (SELECT code, CAST(date_trunc('month', starttimedaily) AS DATE) AS month, e,
                  {_START_SQL.format(day='starttimedaily', c='t')} AS start
           FROM ({_SITE_SQL}) WHERE starttimedaily IS NOT NULL AND e IS NOT NULL),
m AS (SELECT code, month, max(e) AS peak FROM s GROUP BY ALL)
SELECT m.code AS cdscode, m.month, m.peak AS peak_energy,
       CAST(min(s.start) AS TIMESTAMP) AS peak_start
FROM m JOIN s ON s.code = m.code AND s.month = m.month AND s.e = m.peak
GROUP BY ALL
"""

_HOUR_SQL = "CASE WHEN regexp_full_match(substr(t, 12, 2), '[0-9]{2}') AND CAST(substr(t, 12, 2) AS INT) <= 23 THEN CAST(substr(t, 12, 2) AS INT) END"

HOURLY_LOAD_PROFILE_SQL = f"""
WITH h AS (SELECT code, starttimedaily AS d, {_HOUR_SQL} AS hour, sum(e) AS kwh
           FROM ({_SITE_SQL}) WHERE starttimedaily IS NOT NULL AND {_HOUR_SQL} IS NOT NULL
           GROUP BY ALL)
SELECT code AS cdscode, CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CAST(hour AS INT) AS hour, avg(CAST(kwh AS DOUBLE)) AS mean_kwh, count(*) AS hours
FROM h GROUP BY ALL
"""

HIGH_USAGE_HOURS_SQL = f"""
SELECT code AS cdscode, streetaddress, CAST(starttimedaily AS TIMESTAMP) + to_hours({_HOUR_SQL}) AS hour_start,
       CAST(sum(e) AS DECIMAL(28, 3)) AS kwh
FROM ({_SITE_SQL}) WHERE starttimedaily IS NOT NULL AND {_HOUR_SQL} IS NOT NULL
GROUP BY ALL HAVING sum(e) > {HIGH_USAGE_KWH}
"""

SITE_USAGE_PERCENTILES_SQL = f"""
SELECT code AS cdscode, count(e) AS readings,
       quantile_cont(CAST(e AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(e AS DOUBLE), 0.95) AS p95
FROM ({_SITE_SQL}) WHERE e IS NOT NULL GROUP BY code
"""

METER_ADDRESS_VARIANTS_SQL = r"""
SELECT cdscode, address, count(*) AS variants, min(streetaddress) AS first_variant,
       max(streetaddress) AS last_variant, sum(n) AS readings
FROM (SELECT cdscode, trim(regexp_replace(lower(streetaddress), '\s+', ' ', 'g')) AS address, streetaddress,
             count(*) AS n FROM meter_readings GROUP BY ALL)
GROUP BY cdscode, address HAVING count(*) >= 2
"""
