"""Savings around project completion: metered year before and after, rollups, trend forecasts,
and the calibration of self-reported kWh against metered use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import numeric_code
from wattbook.operators.meters import daily_code_energy
from wattbook.operators.relational import lookup, phase
from wattbook.plans.energy import (
    BASELINE_USAGE_SQL,
    COMPLETION_DAY_SQL,
    COMPLETION_YEAR_SQL,
    STAGED_SQL,
    baseline_usage,
    final_site_chain,
    staged_readings,
)

TRAINING_MONTHS = 24
MIN_TRAINING_MONTHS = 12
FORECAST_MONTHS = 12


def completions(tables) -> DataFrame:
    """Distinct (numeric site code, completion day) pairs of final-report sites, both present."""
    sites = phase(tables["site_information"], "fsa").select(numeric_code("schoolsitecdscode").alias("cdscode"), "ssid")
    chain = final_site_chain(tables)
    return sites.join(chain, "ssid").select("cdscode", "completion_day").where(
        F.col("cdscode").isNotNull() & F.col("completion_day").isNotNull()).distinct()


def completion_window_savings(tables) -> DataFrame:
    """Metered electricity in the 365 days before completion and the 366 days from it, with the saving.

    One range join of the completions to daily site totals covers both windows; a
    conditional sum splits them.
    """
    pairs = completions(tables)
    daily = daily_code_energy(staged_readings(tables))
    d = F.col("completion_day")
    matched = pairs.join(
        daily, (pairs.cdscode == daily.code) & daily.day.between(F.date_sub(d, 365), F.date_add(d, 365)))
    totals = matched.groupBy("cdscode", "completion_day").agg(
        F.sum(F.when(F.col("day") < d, F.col("energy"))).alias("pre_e"),
        F.count(F.when(F.col("day") < d, 1)).alias("pre_n"),
        F.sum(F.when(F.col("day") >= d, F.col("energy"))).alias("post_e"),
        F.count(F.when(F.col("day") >= d, 1)).alias("post_n"),
    )
    out = pairs.join(totals, ["cdscode", "completion_day"], "left")
    pre = F.when(F.col("pre_n") > 0, F.col("pre_e")).cast("decimal(38,3)")
    post = F.when(F.col("post_n") > 0, F.col("post_e")).cast("decimal(38,3)")
    out = out.select("cdscode", "completion_day", pre.alias("pre_kwh"), post.alias("post_kwh"))
    saving = (F.col("pre_kwh") - F.col("post_kwh")).cast("decimal(38,3)")
    return out.select(
        "cdscode", "completion_day", "pre_kwh", "post_kwh", saving.alias("saving"),
        F.when(F.col("pre_kwh") != 0, saving.cast("double") / F.col("pre_kwh").cast("double")).alias("saving_pct"))


def savings_rollup_by_county(tables) -> DataFrame:
    """Completed-site savings rolled up by (county, agency), by county, and for the programme."""
    rows = completion_window_savings(tables).where(F.col("pre_kwh").isNotNull() & F.col("post_kwh").isNotNull())
    code = F.lpad(F.col("cdscode").cast("string"), 14, "0")
    rows = rows.select(
        F.substring(code, 1, 2).alias("county_code"),
        F.concat(F.substring(code, 1, 7), F.lit("0000000")).alias("lea_code"),
        "pre_kwh", "post_kwh", "saving")
    out = rows.rollup("county_code", "lea_code").agg(
        F.count(F.lit(1)).alias("completions"),
        F.sum("pre_kwh").cast("decimal(38,3)").alias("pre_kwh"),
        F.sum("post_kwh").cast("decimal(38,3)").alias("post_kwh"),
        F.sum("saving").cast("decimal(38,3)").alias("saving"))
    return out.withColumn(
        "saving_pct", F.when(F.col("pre_kwh") != 0, F.col("saving").cast("double") / F.col("pre_kwh").cast("double")))


def baseline_trend_forecast(tables) -> DataFrame:
    """Linear monthly trend of the 24 months before completion, forecast for the 12 months from it.

    Least squares uses the five running sums per completion (one aggregation); the forecast
    months come from a fixed-length sequence per completion, never from a join between
    completions.
    """
    pairs = completions(tables).withColumn("m0", F.trunc("completion_day", "month"))
    staged = staged_readings(tables).where(F.col("intervalreadingenergydelivered").isNotNull())
    monthly = staged.select(
        numeric_code("cdscode").alias("code"), F.col("starttimemonthly").alias("month"),
        F.col("intervalreadingenergydelivered").alias("e"),
    ).where(F.col("code").isNotNull() & F.col("month").isNotNull()).groupBy("code", "month").agg(
        F.sum("e").alias("kwh"))
    m0 = F.col("m0")
    train = pairs.join(
        monthly,
        (pairs.cdscode == monthly.code)
        & monthly.month.between(F.add_months(m0, -TRAINING_MONTHS), F.add_months(m0, -1)),
    ).select("cdscode", "completion_day", "m0",
             F.months_between("month", F.add_months(m0, -TRAINING_MONTHS)).cast("double").alias("t"),
             F.col("kwh").cast("double").alias("y"))
    fit = train.groupBy("cdscode", "completion_day", "m0").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
    ).where(F.col("n") >= MIN_TRAINING_MONTHS)
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (
        F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    ahead = fit.select(
        "cdscode", "completion_day", "a", "b",
        F.explode(F.sequence(F.lit(0), F.lit(FORECAST_MONTHS - 1))).alias("k"), "m0",
    ).select("cdscode", "completion_day", F.add_months("m0", F.col("k")).alias("month"),
             (F.col("a") + F.col("b") * (F.col("k") + TRAINING_MONTHS)).alias("expected_kwh"))
    out = ahead.join(monthly.withColumnRenamed("code", "cdscode"), ["cdscode", "month"], "left")
    return out.select(
        "cdscode", "completion_day", "month", "expected_kwh",
        F.col("kwh").cast("decimal(28,3)").alias("actual_kwh"),
        (F.col("expected_kwh") - F.col("kwh").cast("double")).alias("avoided_kwh"))


def reported_vs_metered_calibration(tables) -> DataFrame:
    """Least-squares line of metered baseline energy against self-reported annual kWh."""
    points = baseline_usage(tables).where(
        F.col("pre_peps").isNotNull() & F.col("pre_imd").isNotNull() & (F.col("pre_peps") > 0)
    ).select(F.col("pre_peps").cast("double").alias("x"), F.col("pre_imd").cast("double").alias("y")).distinct()
    fit = points.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    ok = (F.col("points") >= 2) & (F.col("vx") > 0)
    r2 = F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return fit.select(
        "points", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, r2).alias("r2"))


_DAILY_SQL = f"""
SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, starttimedaily AS day, sum(intervalreadingenergydelivered) AS energy
FROM ({STAGED_SQL}) WHERE starttimedaily IS NOT NULL GROUP BY 1, 2
"""

_COMPLETIONS_SQL = f"""
SELECT DISTINCT TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AS cdscode, {COMPLETION_DAY_SQL.format(c="r.completiondate")} AS d
FROM site_information si
JOIN site_summaries ss ON ss.phase = 'fsa' AND ss.ssid = si.ssid
JOIN submissions s ON s.phase = 'fsa' AND s.submissionid = ss.submissionid
JOIN (SELECT *, {COMPLETION_YEAR_SQL.format(c="completiondate")} AS y FROM reporting WHERE phase = 'fsa') r
  ON r.reportingid = s.reportingid
WHERE si.phase = 'fsa'
"""

COMPLETION_WINDOW_SAVINGS_SQL = f"""
WITH p AS (SELECT * FROM ({_COMPLETIONS_SQL}) WHERE cdscode IS NOT NULL AND d IS NOT NULL),
dl AS ({_DAILY_SQL}),
w AS (
  SELECT p.cdscode, p.d,
    CAST((SELECT sum(energy) FROM dl WHERE dl.code = p.cdscode AND dl.day BETWEEN p.d - 365 AND p.d - 1) AS DECIMAL(38, 3)) AS pre_kwh,
    CAST((SELECT sum(energy) FROM dl WHERE dl.code = p.cdscode AND dl.day BETWEEN p.d AND p.d + 365) AS DECIMAL(38, 3)) AS post_kwh
  FROM p)
SELECT cdscode, d AS completion_day, pre_kwh, post_kwh, CAST(pre_kwh - post_kwh AS DECIMAL(38, 3)) AS saving,
  CASE WHEN pre_kwh <> 0 THEN CAST(pre_kwh - post_kwh AS DOUBLE) / CAST(pre_kwh AS DOUBLE) END AS saving_pct
FROM w
"""

SAVINGS_ROLLUP_BY_COUNTY_SQL = f"""
WITH s AS (SELECT * FROM ({COMPLETION_WINDOW_SAVINGS_SQL}) WHERE pre_kwh IS NOT NULL AND post_kwh IS NOT NULL),
c AS (SELECT substr(lpad(CAST(cdscode AS VARCHAR), 14, '0'), 1, 2) AS county_code,
             substr(lpad(CAST(cdscode AS VARCHAR), 14, '0'), 1, 7) || '0000000' AS lea_code, pre_kwh, post_kwh, saving FROM s),
g AS (SELECT county_code, lea_code, count(*) AS completions, CAST(sum(pre_kwh) AS DECIMAL(38, 3)) AS pre_kwh,
             CAST(sum(post_kwh) AS DECIMAL(38, 3)) AS post_kwh, CAST(sum(saving) AS DECIMAL(38, 3)) AS saving
      FROM c GROUP BY ROLLUP (county_code, lea_code))
SELECT *, CASE WHEN pre_kwh <> 0 THEN CAST(saving AS DOUBLE) / CAST(pre_kwh AS DOUBLE) END AS saving_pct FROM g
"""

BASELINE_TREND_FORECAST_SQL = f"""
WITH p AS (SELECT cdscode, d, CAST(date_trunc('month', d) AS DATE) AS m0 FROM ({_COMPLETIONS_SQL})
           WHERE cdscode IS NOT NULL AND d IS NOT NULL),
m AS (SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, CAST(date_trunc('month', starttimedaily) AS DATE) AS month,
             sum(intervalreadingenergydelivered) AS kwh
      FROM ({STAGED_SQL}) WHERE intervalreadingenergydelivered IS NOT NULL AND starttimedaily IS NOT NULL
        AND TRY_CAST(trim(cdscode) AS BIGINT) IS NOT NULL GROUP BY 1, 2),
t AS (SELECT p.cdscode, p.d, p.m0, CAST(datediff('month', p.m0 - INTERVAL 24 MONTH, m.month) AS DOUBLE) AS x,
             CAST(m.kwh AS DOUBLE) AS y
      FROM p JOIN m ON m.code = p.cdscode AND m.month BETWEEN p.m0 - INTERVAL 24 MONTH AND p.m0 - INTERVAL 1 MONTH),
f AS (SELECT cdscode, d, m0, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM t GROUP BY ALL HAVING count(*) >= 12),
e AS (SELECT cdscode, d, CAST(m0 + to_months(k) AS DATE) AS month, a + b * (k + 24) AS expected_kwh
      FROM f, range(0, 12) r(k))
SELECT e.cdscode, e.d AS completion_day, e.month, e.expected_kwh, CAST(m.kwh AS DECIMAL(28, 3)) AS actual_kwh,
       e.expected_kwh - CAST(m.kwh AS DOUBLE) AS avoided_kwh
FROM e LEFT JOIN m ON m.code = e.cdscode AND m.month = e.month
"""

REPORTED_VS_METERED_CALIBRATION_SQL = f"""
WITH p AS (SELECT DISTINCT CAST(pre_peps AS DOUBLE) AS x, CAST(pre_imd AS DOUBLE) AS y FROM ({BASELINE_USAGE_SQL})
           WHERE pre_peps IS NOT NULL AND pre_imd IS NOT NULL AND pre_peps > 0)
SELECT count(*) AS points,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p
"""


def measure_category_savings(tables) -> DataFrame:
    """Metered saving around completion per technology category of the site's plan measures.

    Completed sites with both a before and an after total are matched, by numeric site code,
    to the categories of their plan sites' efficiency measures (a site with unmapped measures
    counts under 'Unmapped'; a site in two categories counts in both). Per category:
    completions, distinct sites, summed kWh before and after, the saving and its share.
    """
    done = completion_window_savings(tables).where(F.col("pre_kwh").isNotNull() & F.col("post_kwh").isNotNull())
    sites = phase(tables["site_information"], "general").select(
        "siid", numeric_code("schoolsitecdscode").alias("cdscode")).where(F.col("cdscode").isNotNull()).distinct()
    names = lookup(tables["selection_types"].select(
        F.col("selectionid").alias("energyefficiencymeasure"), "selectiondescription").distinct())
    cats = lookup(tables["technology_summary"].select(
        "selectiondescription", F.col("visualization_measure_category").alias("category")).distinct())
    measured = tables["efficiency_measures"].select("siid", "energyefficiencymeasure").distinct().join(
        names, "energyefficiencymeasure").join(cats, "selectiondescription", "left")
    site_cats = measured.join(sites, "siid").select(
        "cdscode", F.coalesce("category", F.lit("Unmapped")).alias("category")).distinct()
    rows = done.join(site_cats, "cdscode")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("completions"),
        F.count_distinct("cdscode").alias("sites"),
        F.sum("pre_kwh").cast("decimal(38,3)").alias("pre_kwh"),
        F.sum("post_kwh").cast("decimal(38,3)").alias("post_kwh"),
        F.sum("saving").cast("decimal(38,3)").alias("saving"))
    return out.withColumn(
        "saving_pct", F.when(F.col("pre_kwh") != 0, F.col("saving").cast("double") / F.col("pre_kwh").cast("double")))


MEASURE_CATEGORY_SAVINGS_SQL = f"""
WITH done AS (SELECT * FROM ({COMPLETION_WINDOW_SAVINGS_SQL}) WHERE pre_kwh IS NOT NULL AND post_kwh IS NOT NULL),
sites AS (SELECT DISTINCT siid, TRY_CAST(trim(schoolsitecdscode) AS BIGINT) AS cdscode FROM site_information
          WHERE phase = 'general' AND TRY_CAST(trim(schoolsitecdscode) AS BIGINT) IS NOT NULL),
m AS (SELECT DISTINCT e.siid, n.selectiondescription AS d
      FROM (SELECT DISTINCT siid, energyefficiencymeasure FROM efficiency_measures) e
      JOIN (SELECT DISTINCT selectionid, selectiondescription FROM selection_types) n
        ON n.selectionid = e.energyefficiencymeasure),
sc AS (SELECT DISTINCT s.cdscode, coalesce(c.visualization_measure_category, 'Unmapped') AS category
       FROM m JOIN sites s ON s.siid = m.siid
       LEFT JOIN (SELECT DISTINCT selectiondescription, visualization_measure_category FROM technology_summary) c
         ON c.selectiondescription = m.d)
SELECT sc.category, count(*) AS completions, count(DISTINCT done.cdscode) AS sites,
  CAST(sum(pre_kwh) AS DECIMAL(38, 3)) AS pre_kwh, CAST(sum(post_kwh) AS DECIMAL(38, 3)) AS post_kwh,
  CAST(sum(saving) AS DECIMAL(38, 3)) AS saving,
  CASE WHEN sum(pre_kwh) <> 0 THEN CAST(sum(saving) AS DOUBLE) / CAST(sum(pre_kwh) AS DOUBLE) END AS saving_pct
FROM done JOIN sc ON sc.cdscode = done.cdscode GROUP BY sc.category
"""
