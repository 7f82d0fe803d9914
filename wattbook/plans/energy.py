"""Energy before and after installation: staged readings, baseline, follow-up and the pre/post mart.

Readings are the largest input. Every job here first reduces them to energy per numeric site
code and day (one partial aggregation after de-duplication) and only then joins the small
site tables to those daily totals on the site code, with the window as a residual test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import completion_day, fallback, fiscal_bounds, numeric_code
from wattbook.operators.meters import daily_code_energy, stage_readings
from wattbook.operators.relational import approved_plans_strict, lookup, phase

FOLLOW_UP_DAYS = 365


def staged_readings(tables) -> DataFrame:
    """De-duplicated readings with calendar day and month (the staged readings table)."""
    return tables["staged_readings"] if "staged_readings" in tables else stage_readings(tables["meter_readings"])


def _daily_energy(tables) -> DataFrame:
    return daily_code_energy(staged_readings(tables))


def baseline_site_rows(tables) -> DataFrame:
    """Approved plan site rows (repeats kept) with numeric code, reported kWh, plan and baseline year id."""
    sites = phase(tables["site_information"], "general")
    summaries = phase(tables["site_summaries"], "general").select("ssid", "submissionid")
    plans = approved_plans_strict(tables["submissions"]).select("submissionid")
    return sites.join(summaries, "ssid").join(plans, "submissionid").select(
        numeric_code("schoolsitecdscode").alias("cdscode"),
        fallback("kwhpurchasefromutility", "totalannualelectricusekwh").alias("pre_peps"),
        "submissionid",
        "energybillfiscalyear",
    )


def fiscal_windows(tables) -> DataFrame:
    """First and last day of each fiscal-year id's July-to-June window (fixed-size lookup)."""
    years = tables["selection_types"].select(
        F.col("selectionid").alias("energybillfiscalyear"), "selectiondescription").distinct()
    first, last = fiscal_bounds("selectiondescription")
    return lookup(years.select(
        "energybillfiscalyear", first.alias("window_start"), F.last_day(last).alias("window_end")
    ).where(F.col("window_start").isNotNull()))


def window_energy(windows: DataFrame, daily: DataFrame) -> DataFrame:
    """Energy per distinct ``code, window_start, window_end``, however many site rows share it.

    Site rows join these totals afterwards, so a code with many rows meets its days only once.
    """
    spans = windows.select("code", "window_start", "window_end").distinct()
    days = daily.withColumnRenamed("code", "day_code")
    return spans.join(days, (F.col("code") == F.col("day_code")) & F.col("day").between(F.col("window_start"), F.col("window_end"))).groupBy(
        "code", "window_start", "window_end").agg(F.sum("energy").alias("energy"))


def baseline_usage(tables) -> DataFrame:
    """Reported (``pre_peps``) and metered (``pre_imd``) electricity of approved plan sites in
    their baseline fiscal year, July to June.

    Metered totals are summed per (code, reported kWh, plan) over every matching site row and
    joined back on code and reported kWh only, so two plans of one site with the same kWh see
    each other's totals. Sites without readings keep one row with a NULL total.
    """
    rows = baseline_site_rows(tables)
    windowed = rows.join(fiscal_windows(tables), "energybillfiscalyear")
    windowed = windowed.withColumn("code", F.col("cdscode"))
    matched = windowed.join(window_energy(windowed, _daily_energy(tables)), ["code", "window_start", "window_end"])
    totals = matched.groupBy(
        F.col("cdscode").alias("t_code"), F.col("pre_peps").alias("t_peps"), F.col("submissionid").alias("t_sub")
    ).agg(F.sum("energy").cast("decimal(38,3)").alias("pre_imd")).drop("t_sub")
    out = rows.join(totals, (rows.cdscode == totals.t_code) & (rows.pre_peps == totals.t_peps), "left")
    return out.select("cdscode", "pre_peps", "submissionid", "pre_imd")


def final_site_chain(tables) -> DataFrame:
    """Final-report site summaries chained to their submission and report: ssid, completion day
    and the report's plan submission id."""
    summaries = phase(tables["site_summaries"], "fsa").select("ssid", "submissionid")
    subs = phase(tables["submissions"], "fsa").select("submissionid", "reportingid")
    reports = phase(tables["reporting"], "fsa").select(
        "reportingid", completion_day("completiondate").alias("completion_day"),
        F.col("submissionid").alias("finalreporting_submissionid"))
    return summaries.join(subs, "submissionid").join(reports, "reportingid").select(
        "ssid", "completion_day", "finalreporting_submissionid")


def follow_up_usage(tables) -> DataFrame:
    """Reported and metered electricity of final-report sites in the 366 days from completion.

    Totals are summed per (numeric code, kWh) over every chained report of the distinct
    (code, kWh, ssid) site rows, then attached to each chained site row by code and kWh.
    """
    sites = phase(tables["site_information"], "fsa")
    chain = final_site_chain(tables)
    distinct_sites = sites.select(
        numeric_code("schoolsitecdscode").alias("code"), F.col("kwhpurchasefromutility").alias("kwh"), "ssid"
    ).distinct()
    windows = distinct_sites.join(chain, "ssid").select(
        "code", "kwh", F.col("completion_day").alias("window_start"),
        F.date_add("completion_day", FOLLOW_UP_DAYS).alias("window_end"))
    matched = windows.join(window_energy(windows, _daily_energy(tables)), ["code", "window_start", "window_end"])
    totals = matched.groupBy(F.col("code").alias("t_code"), F.col("kwh").alias("post_peps")).agg(
        F.sum("energy").cast("decimal(38,3)").alias("post_imd"))
    rows = sites.join(chain, "ssid").select(
        "schoolsitecdscode", "kwhpurchasefromutility", numeric_code("schoolsitecdscode").alias("code"),
        "finalreporting_submissionid")
    out = rows.join(
        totals, (rows.code == totals.t_code) & (rows.kwhpurchasefromutility == totals.post_peps), "left")
    return out.select(
        "schoolsitecdscode", "kwhpurchasefromutility", "post_peps", "post_imd", "finalreporting_submissionid"
    ).distinct()


def pre_post_usage(tables) -> DataFrame:
    """Baseline and follow-up electricity side by side per approved site (distinct rows).

    Each baseline row meets the follow-up rows of the same numeric code whose final report
    names the same plan submission; ``post_peps`` is the final site's own reported kWh.
    """
    base = baseline_usage(tables)
    follow = follow_up_usage(tables).select(
        numeric_code("schoolsitecdscode").alias("f_code"), "finalreporting_submissionid",
        F.col("kwhpurchasefromutility").alias("post_peps"), "post_imd")
    out = base.join(
        follow,
        (base.cdscode == follow.f_code) & (base.submissionid == follow.finalreporting_submissionid),
        "left",
    )
    return out.select("cdscode", "pre_peps", "pre_imd", "post_peps", "post_imd").distinct()


def pre_post_savings(tables) -> DataFrame:
    """Metered and reported savings of each pre/post row that has both metered totals.

    ``metered_saving = pre_imd - post_imd`` and its share of ``pre_imd``;
    ``reported_saving = pre_peps - post_peps`` (NULL when either is missing).
    """
    rows = pre_post_usage(tables).where(F.col("pre_imd").isNotNull() & F.col("post_imd").isNotNull())
    saving = (F.col("pre_imd") - F.col("post_imd")).cast("decimal(38,3)")
    return rows.select(
        "cdscode", "pre_peps", "post_peps", "pre_imd", "post_imd", saving.alias("metered_saving"),
        F.when(F.col("pre_imd") != 0, saving.cast("double") / F.col("pre_imd").cast("double")).alias(
            "metered_saving_pct"),
        (F.col("pre_peps") - F.col("post_peps")).cast("decimal(19,3)").alias("reported_saving"),
    )


# Shared SQL pieces: reading day of 'MM/dd/yyyy...' text, numeric site code, and staged readings.
READING_DAY_SQL = (
    "CASE WHEN regexp_full_match(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' "
    "|| substr({c}, 4, 2) AS DATE) END"
)
STAGED_SQL = (
    "SELECT cdscode, streetaddress, intervalreading_starttime, intervalreadingenergydelivered, "
    + READING_DAY_SQL.format(c="intervalreading_starttime") + " AS starttimedaily "
    "FROM (SELECT DISTINCT cdscode, streetaddress, intervalreading_starttime, intervalreadingenergydelivered "
    "FROM meter_readings)"
)
COMPLETION_DAY_SQL = (
    "CASE WHEN regexp_full_match(y || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(y || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE) END"
)
COMPLETION_YEAR_SQL = (
    "CASE WHEN regexp_full_match(substr({c}, 7, 4), '[0-9]{{4}}') THEN substr({c}, 7, 4) "
    "WHEN regexp_full_match(substr({c}, 7, 2), '[0-9]{{2}}') THEN '20' || substr({c}, 7, 2) END"
)

STAGE_METER_READINGS_SQL = (
    "SELECT cdscode, streetaddress, starttimedaily, CAST(date_trunc('month', starttimedaily) AS DATE) AS starttimemonthly, "
    "intervalreadingenergydelivered FROM (" + STAGED_SQL + ")"
)

BASELINE_USAGE_SQL = f"""
WITH staged AS ({STAGED_SQL}),
daily AS (
  SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, starttimedaily AS day, sum(intervalreadingenergydelivered) AS energy
  FROM staged WHERE starttimedaily IS NOT NULL GROUP BY 1, 2
),
years AS (
  SELECT DISTINCT selectionid, selectiondescription AS d FROM selection_types
),
win AS (
  SELECT selectionid,
    CASE WHEN regexp_full_match(d, '[0-9]{{4}}-([0-9]{{2}}|[0-9]{{4}})')
         THEN make_date(CAST(substr(d, 1, 4) AS INT), 7, 1) END AS lo,
    CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}') THEN make_date(2000 + CAST(substr(d, 6, 2) AS INT), 6, 30)
         WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{4}}') THEN make_date(CAST(substr(d, 6, 4) AS INT), 6, 30) END AS hi
  FROM years
),
rows AS (
  SELECT TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AS cdscode,
         coalesce(si.kwhpurchasefromutility, si.totalannualelectricusekwh) AS pre_peps,
         sub.submissionid, si.energybillfiscalyear AS fy
  FROM site_information si
  JOIN site_summaries ss ON ss.phase = 'general' AND ss.ssid = si.ssid
  JOIN submissions sub ON sub.phase = 'general' AND sub.submissionid = ss.submissionid
   AND sub.statusid IN (5, 10) AND sub.aaasubmissionid IS NULL
  WHERE si.phase = 'general'
),
totals AS (
  SELECT r.cdscode, r.pre_peps, r.submissionid, sum(dl.energy) AS pre_imd
  FROM rows r JOIN win w ON w.selectionid = r.fy
  JOIN daily dl ON dl.code = r.cdscode AND dl.day BETWEEN w.lo AND w.hi
  GROUP BY 1, 2, 3
)
SELECT r.cdscode, r.pre_peps, r.submissionid, CAST(t.pre_imd AS DECIMAL(38, 3)) AS pre_imd
FROM rows r LEFT JOIN totals t ON t.cdscode = r.cdscode AND t.pre_peps = r.pre_peps
"""

FOLLOW_UP_USAGE_SQL = f"""
WITH staged AS ({STAGED_SQL}),
daily AS (
  SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, starttimedaily AS day, sum(intervalreadingenergydelivered) AS energy
  FROM staged WHERE starttimedaily IS NOT NULL GROUP BY 1, 2
),
rep AS (
  SELECT reportingid, submissionid AS plan_id, completiondate AS c,
         {COMPLETION_YEAR_SQL.format(c="completiondate")} AS y
  FROM reporting WHERE phase = 'fsa'
),
chain AS (
  SELECT ss.ssid, {COMPLETION_DAY_SQL.format(c="rep.c")} AS d, rep.plan_id
  FROM site_summaries ss
  JOIN submissions sub ON sub.phase = 'fsa' AND sub.submissionid = ss.submissionid
  JOIN rep ON rep.reportingid = sub.reportingid
  WHERE ss.phase = 'fsa'
),
trip AS (
  SELECT DISTINCT TRY_CAST(trim(schoolsitecdscode) AS BIGINT) AS code, kwhpurchasefromutility AS kwh, ssid
  FROM site_information WHERE phase = 'fsa'
),
totals AS (
  SELECT t.code, t.kwh, sum(dl.energy) AS post_imd
  FROM trip t JOIN chain c ON c.ssid = t.ssid
  JOIN daily dl ON dl.code = t.code AND dl.day BETWEEN c.d AND c.d + 365
  GROUP BY 1, 2
)
SELECT DISTINCT si.schoolsitecdscode, si.kwhpurchasefromutility, t.kwh AS post_peps,
       CAST(t.post_imd AS DECIMAL(38, 3)) AS post_imd, c.plan_id AS finalreporting_submissionid
FROM site_information si JOIN chain c ON c.ssid = si.ssid
LEFT JOIN totals t ON t.code = TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AND t.kwh = si.kwhpurchasefromutility
WHERE si.phase = 'fsa'
"""

PRE_POST_USAGE_SQL = f"""
WITH b AS ({BASELINE_USAGE_SQL}),
f AS ({FOLLOW_UP_USAGE_SQL})
SELECT DISTINCT b.cdscode, b.pre_peps, b.pre_imd, f.kwhpurchasefromutility AS post_peps, f.post_imd
FROM b LEFT JOIN f ON TRY_CAST(trim(f.schoolsitecdscode) AS BIGINT) = b.cdscode
  AND f.finalreporting_submissionid = b.submissionid
"""

PRE_POST_SAVINGS_SQL = f"""
SELECT cdscode, pre_peps, post_peps, pre_imd, post_imd, CAST(pre_imd - post_imd AS DECIMAL(38, 3)) AS metered_saving,
  CASE WHEN pre_imd <> 0 THEN CAST(pre_imd - post_imd AS DOUBLE) / CAST(pre_imd AS DOUBLE) END AS metered_saving_pct,
  CAST(pre_peps - post_peps AS DECIMAL(19, 3)) AS reported_saving
FROM ({PRE_POST_USAGE_SQL}) WHERE pre_imd IS NOT NULL AND post_imd IS NOT NULL
"""
