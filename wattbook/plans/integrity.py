"""Data-quality checks over the extracts: references, repeats, site codes and dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import completion_day, numeric_code
from wattbook.operators.relational import approved_plans, phase
from wattbook.plans.energy import COMPLETION_DAY_SQL, COMPLETION_YEAR_SQL

# Tables checked for exact repeats, in report order.
EXTRACT_TABLES = [
    "submissions", "reporting", "site_summaries", "site_information", "efficiency_measures", "solar_measures",
    "site_districts", "school_directory", "meter_readings", "meter_reports", "selection_types", "technology_summary",
]


def completion_date_validation(tables) -> DataFrame:
    """How each final-report completion date is read: the day, and 'ok', 'missing' or 'invalid'."""
    rows = phase(tables["reporting"], "fsa").distinct()
    day = completion_day("completiondate")
    missing = F.col("completiondate").isNull() | F.col("completiondate").rlike(r"^\s*$")
    status = F.when(missing, "missing").when(day.isNull(), "invalid").otherwise("ok")
    return rows.select("reportingid", "completiondate", day.alias("completion_day"), status.alias("status"))


def unmatched_site_codes(tables) -> DataFrame:
    """Plan site codes and whether they match a directory code as text, only as numbers, or not at all."""
    codes = phase(tables["site_information"], "general").groupBy("schoolsitecdscode").agg(
        F.count(F.lit(1)).alias("sites"))
    directory = tables["school_directory"]
    exact = directory.select(F.col("cds_code").alias("schoolsitecdscode"), F.lit(True).alias("exact")).distinct()
    numeric = directory.select(numeric_code("cds_code").alias("n"), F.lit(True).alias("numeric")).where(
        F.col("n").isNotNull()).distinct()
    rows = codes.join(exact, "schoolsitecdscode", "left").withColumn("n", numeric_code("schoolsitecdscode"))
    rows = rows.join(numeric, "n", "left")
    match = F.when(F.col("exact"), "exact").when(F.col("numeric"), "numeric").otherwise("none")
    return rows.select("schoolsitecdscode", "sites", match.alias("match"))


def sites_without_readings(tables) -> DataFrame:
    """Approved plan sites whose numeric site code never appears in the meter readings."""
    sites = phase(tables["site_information"], "general")
    summaries = phase(tables["site_summaries"], "general").select("ssid", "submissionid")
    plans = approved_plans(tables["submissions"]).select("submissionid")
    approved = sites.join(summaries, "ssid").join(plans, "submissionid").select(
        "siid", "schoolsitecdscode").distinct().withColumn("code", numeric_code("schoolsitecdscode"))
    metered = tables["meter_readings"].select(numeric_code("cdscode").alias("code")).where(
        F.col("code").isNotNull()).distinct()
    return approved.join(metered, "code", "left_anti").select("siid", "schoolsitecdscode")


def _relation(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str,
              same_phase: bool = False) -> DataFrame:
    """Counts of child rows, NULL keys and orphan keys of one reference."""
    keys = [key] + (["phase"] if same_phase else [])
    parents = parent.select(F.col(parent_key).alias(key), *(["phase"] if same_phase else [])).where(
        F.col(key).isNotNull()).distinct().withColumn("__found", F.lit(True))
    joined = child.select(*keys).join(parents, keys, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & F.col("__found").isNull(), 1)).alias("orphan_rows"),
    ).select(F.lit(name).alias("relation"), "child_rows", "null_keys", "orphan_rows")


def referential_integrity_report(tables) -> DataFrame:
    """Per reference between extracts: child rows, NULL keys and orphan keys without a parent row."""
    subs, rep = tables["submissions"], tables["reporting"]
    ss, si = tables["site_summaries"], tables["site_information"]
    general_subs = phase(subs, "general")
    general_sites = phase(si, "general")
    sel = tables["selection_types"]
    directory = tables["school_directory"]
    parts = [
        _relation("ssid", si, "ssid", ss, "ssid", same_phase=True),
        _relation("submissionid", ss, "submissionid", subs, "submissionid", same_phase=True),
        _relation("orisubmissionid", phase(subs, "asa"), "orisubmissionid", general_subs, "submissionid"),
        _relation("reportingid", subs.where(F.col("phase").isin("asa", "fsa")), "reportingid", rep, "reportingid",
                  same_phase=True),
        _relation("final_plan", phase(rep, "fsa"), "submissionid", general_subs, "submissionid"),
        _relation("siid_efficiency", tables["efficiency_measures"], "siid", general_sites, "siid"),
        _relation("siid_solar", tables["solar_measures"], "siid", si, "siid", same_phase=True),
        _relation("siid_district", tables["site_districts"], "siid", general_sites, "siid"),
        _relation("measure_id", tables["efficiency_measures"], "energyefficiencymeasure", sel, "selectionid"),
        _relation("baseline_year", general_sites, "energybillfiscalyear", sel, "selectionid"),
        _relation("report_year", rep, "fiscalyear", sel, "selectionid"),
        _relation("lea_code", ss, "leacdscode", directory, "cds_code"),
        _relation("site_code", si, "schoolsitecdscode", directory, "cds_code"),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_report(tables, names=EXTRACT_TABLES) -> DataFrame:
    """Per extract: all rows, distinct rows (NULLs equal, nested values compared whole) and repeats."""
    parts = []
    for name in names:
        df = tables[name]
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(counted.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


COMPLETION_DATE_VALIDATION_SQL = f"""
WITH r AS (SELECT reportingid, completiondate, {COMPLETION_YEAR_SQL.format(c="completiondate")} AS y
           FROM (SELECT DISTINCT * FROM reporting WHERE phase = 'fsa')),
d AS (SELECT reportingid, completiondate, {COMPLETION_DAY_SQL.format(c="completiondate")} AS completion_day FROM r)
SELECT reportingid, completiondate, completion_day,
  CASE WHEN completiondate IS NULL OR regexp_full_match(completiondate, '\\s*') THEN 'missing'
       WHEN completion_day IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM d
"""

UNMATCHED_SITE_CODES_SQL = """
SELECT c.schoolsitecdscode, c.sites,
  CASE WHEN EXISTS (SELECT 1 FROM school_directory d WHERE d.cds_code = c.schoolsitecdscode) THEN 'exact'
       WHEN EXISTS (SELECT 1 FROM school_directory d
                    WHERE TRY_CAST(trim(d.cds_code) AS BIGINT) = TRY_CAST(trim(c.schoolsitecdscode) AS BIGINT))
         THEN 'numeric' ELSE 'none' END AS match
FROM (SELECT schoolsitecdscode, count(*) AS sites FROM site_information WHERE phase = 'general' GROUP BY 1) c
"""

SITES_WITHOUT_READINGS_SQL = """
SELECT DISTINCT si.siid, si.schoolsitecdscode
FROM site_information si
JOIN site_summaries ss ON ss.phase = 'general' AND ss.ssid = si.ssid
JOIN submissions s ON s.phase = 'general' AND s.submissionid = ss.submissionid AND s.statusid IN (5, 10)
  AND (s.aaasubmissionid IS NULL OR s.aaasubmissionid = '')
WHERE si.phase = 'general'
  AND NOT EXISTS (SELECT 1 FROM meter_readings m
                  WHERE TRY_CAST(trim(m.cdscode) AS BIGINT) = TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT))
"""


def _rel_sql(name, child, key, parent, pkey, same_phase=False):
    cond = f"p.{pkey} = c.{key}" + (" AND p.phase = c.phase" if same_phase else "")
    return (f"SELECT '{name}' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE c.{key} IS NULL) AS null_keys, "
            f"count(*) FILTER (WHERE c.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {cond})) "
            f"AS orphan_rows FROM {child} c")


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _rel_sql("ssid", "site_information", "ssid", "site_summaries", "ssid", True),
    _rel_sql("submissionid", "site_summaries", "submissionid", "submissions", "submissionid", True),
    _rel_sql("orisubmissionid", "(SELECT * FROM submissions WHERE phase = 'asa')", "orisubmissionid",
             "(SELECT * FROM submissions WHERE phase = 'general')", "submissionid"),
    _rel_sql("reportingid", "(SELECT * FROM submissions WHERE phase IN ('asa', 'fsa'))", "reportingid",
             "reporting", "reportingid", True),
    _rel_sql("final_plan", "(SELECT * FROM reporting WHERE phase = 'fsa')", "submissionid",
             "(SELECT * FROM submissions WHERE phase = 'general')", "submissionid"),
    _rel_sql("siid_efficiency", "efficiency_measures", "siid",
             "(SELECT * FROM site_information WHERE phase = 'general')", "siid"),
    _rel_sql("siid_solar", "solar_measures", "siid", "site_information", "siid", True),
    _rel_sql("siid_district", "site_districts", "siid",
             "(SELECT * FROM site_information WHERE phase = 'general')", "siid"),
    _rel_sql("measure_id", "efficiency_measures", "energyefficiencymeasure", "selection_types", "selectionid"),
    _rel_sql("baseline_year", "(SELECT * FROM site_information WHERE phase = 'general')", "energybillfiscalyear",
             "selection_types", "selectionid"),
    _rel_sql("report_year", "reporting", "fiscalyear", "selection_types", "selectionid"),
    _rel_sql("lea_code", "site_summaries", "leacdscode", "school_directory", "cds_code"),
    _rel_sql("site_code", "site_information", "schoolsitecdscode", "school_directory", "cds_code"),
])

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in EXTRACT_TABLES
)
