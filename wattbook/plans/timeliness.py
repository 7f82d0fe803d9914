"""How soon agencies report on their approved plans, from the dated history of submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions import reading_day
from wattbook.operators.relational import APPROVED_STATUSES, approved_plans, phase


def first_changes(tables) -> DataFrame:
    """``phase, submissionid, filed, approved``: the earliest change of each submission, and the earliest
    to an approved status. Changes are entered late and out of order, so only their dates count."""
    day = reading_day("changedon")
    return tables["status_changes"].groupBy("phase", "submissionid").agg(
        F.min(day).alias("filed"), F.min(F.when(F.col("statusid").isin(*APPROVED_STATUSES), day)).alias("approved"))


def report_days(tables, changes: DataFrame) -> DataFrame:
    """``plan, kind, report, reported`` of every dated ``annual`` and ``final`` report."""
    annual = phase(tables["submissions"], "asa").select(F.col("orisubmissionid").alias("plan"), "submissionid", F.lit("asa").alias("phase"))
    records = phase(tables["reporting"], "fsa").select("reportingid", F.col("submissionid").alias("plan"))
    final = phase(tables["submissions"], "fsa").select("reportingid", "submissionid").join(records, "reportingid").select(
        "plan", "submissionid", F.lit("fsa").alias("phase"))
    dated = annual.unionByName(final).distinct().join(changes.where("filed IS NOT NULL"), ["phase", "submissionid"])
    return dated.select("plan", F.when(F.col("phase") == "asa", "annual").otherwise("final").alias("kind"), F.col("submissionid").alias("report"),
                        F.col("filed").alias("reported"))


def agency_reporting_timeliness(tables) -> DataFrame:
    """Per agency: approved plans, those without any report, and mean days from approval to the first
    annual and the final report and between annual reports. Reports before approval count as negative.

    Reports are first summed up per plan, so an agency with very many plans costs no task more.
    """
    changes = first_changes(tables)
    plans = approved_plans(tables["submissions"]).select("submissionid").distinct().join(
        phase(changes, "general").where("approved IS NOT NULL").select("submissionid", "approved"), "submissionid")
    reports = report_days(tables, changes)
    before = F.lag("reported").over(Window.partitionBy("plan", "kind").orderBy("reported", "report"))
    gaps = reports.withColumn("gap", F.datediff("reported", before))
    annual = F.col("kind") == "annual"
    per_plan = gaps.groupBy(F.col("plan").alias("submissionid")).agg(
        F.min(F.when(annual, F.col("reported"))).alias("annual"), F.min(F.when(~annual, F.col("reported"))).alias("final"),
        F.sum(F.when(annual, F.col("gap"))).alias("gap_days"), F.count(F.when(annual, F.col("gap"))).alias("gaps"))
    agencies = phase(tables["site_summaries"], "general").select("submissionid", "leacdscode").distinct()
    joined = plans.join(agencies, "submissionid").join(per_plan, "submissionid", "left")
    return joined.groupBy("leacdscode").agg(
        F.count(F.lit(1)).alias("plans"), F.count_if(F.col("annual").isNull() & F.col("final").isNull()).alias("silent_plans"),
        F.avg(F.datediff("annual", "approved")).alias("first_annual_days"),
        F.try_divide(F.sum("gap_days"), F.sum("gaps")).cast("double").alias("annual_gap_days"),
        F.avg(F.datediff("final", "approved")).alias("final_days"))


_DAY = "try_strptime(left(changedon, 10), '%m/%d/%Y')::DATE"
AGENCY_REPORTING_TIMELINESS_SQL = f"""
WITH c AS (SELECT phase, submissionid, statusid, CASE WHEN regexp_full_match(left(changedon, 10), '[0-9]{{2}}.[0-9]{{2}}.[0-9]{{4}}') THEN {_DAY} END AS day
           FROM status_changes),
filed AS (SELECT phase, submissionid, min(day) AS day FROM c GROUP BY ALL HAVING min(day) IS NOT NULL),
plans AS (
  SELECT DISTINCT s.submissionid AS plan, a.day AS approved FROM submissions s
  JOIN (SELECT submissionid, min(day) AS day FROM c WHERE phase = 'general' AND statusid IN (5, 10) GROUP BY 1) a USING (submissionid)
  WHERE s.phase = 'general' AND s.statusid IN (5, 10) AND (s.aaasubmissionid IS NULL OR s.aaasubmissionid = '') AND a.day IS NOT NULL),
annual AS (SELECT DISTINCT s.orisubmissionid AS plan, s.submissionid, f.day FROM submissions s JOIN filed f USING (phase, submissionid) WHERE s.phase = 'asa'),
final AS (
  SELECT DISTINCT r.submissionid AS plan, s.submissionid, f.day FROM submissions s JOIN filed f USING (phase, submissionid)
  JOIN reporting r ON r.reportingid = s.reportingid AND r.phase = 'fsa' WHERE s.phase = 'fsa'),
gaps AS (SELECT plan, day - lag(day) OVER (PARTITION BY plan ORDER BY day) AS gap FROM annual),
agency AS (SELECT DISTINCT p.*, a.leacdscode FROM plans p JOIN site_summaries a ON a.submissionid = p.plan AND a.phase = 'general'),
firsts AS (SELECT a.*, (SELECT min(day) FROM annual x WHERE x.plan = a.plan) AS annual, (SELECT min(day) FROM final x WHERE x.plan = a.plan) AS final FROM agency a)
SELECT leacdscode, count(*) AS plans, count(*) FILTER (annual IS NULL AND final IS NULL) AS silent_plans, avg(annual - approved) AS first_annual_days,
  (SELECT avg(gap) FROM gaps JOIN agency a USING (plan) WHERE a.leacdscode IS NOT DISTINCT FROM f.leacdscode) AS annual_gap_days,
  avg(final - approved) AS final_days
FROM firsts f GROUP BY leacdscode
"""
