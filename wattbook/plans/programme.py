"""Programme reports over plans, reports, sites and measures (no meter readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions import clean_amount, fallback, numeric_code
from wattbook.operators.relational import approved_plans, lookup, phase

TOP_SITES = 100


def _ratio(num, den):
    """num / den as DOUBLE; NULL when either is NULL or the denominator is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _distinct_measures(tables) -> DataFrame:
    return tables["efficiency_measures"].distinct()


def _site_costs(tables) -> DataFrame:
    """Per site: total cost and number of distinct efficiency-measure rows (NULL costs add nothing)."""
    return _distinct_measures(tables).groupBy("siid").agg(
        F.sum("measurecost").alias("total_cost"), F.count(F.lit(1)).alias("measures"))


def _year_labels(tables) -> DataFrame:
    return tables["selection_types"].select("selectionid", "selectiondescription").distinct()


def agency_funding_vs_allocation(tables) -> DataFrame:
    """Per agency: award allocation, approved plans filed under it, their requested money and
    the share of the allocation requested."""
    agencies = tables["school_directory"].where(F.col("kind") == "LEA").select(
        F.col("cds_code").alias("lea_code"), "name",
        clean_amount("total_award_allocation", 3, "decimal(28,2)").alias("allocation"))
    plans = approved_plans(tables["submissions"]).select("submissionid", "grantamountrequested").distinct()
    filed = phase(tables["site_summaries"], "general").select(
        F.col("leacdscode").alias("lea_code"), "submissionid").distinct()
    per_agency = filed.join(plans, "submissionid").groupBy("lea_code").agg(
        F.count(F.lit(1)).alias("approved_plans"),
        F.sum("grantamountrequested").cast("decimal(28,2)").alias("requested"))
    out = agencies.join(per_agency, "lea_code", "left")
    return out.select(
        "lea_code", "name", "allocation",
        F.coalesce("approved_plans", F.lit(0)).alias("approved_plans"), "requested",
        _ratio(F.col("requested"), F.col("allocation")).alias("requested_share"))


def measure_cost_by_category_year(tables) -> DataFrame:
    """Efficiency measure counts and costs per technology category and the site's baseline year."""
    names = lookup(_year_labels(tables).select(
        F.col("selectionid").alias("energyefficiencymeasure"), "selectiondescription"))
    cats = lookup(tables["technology_summary"].select(
        "selectiondescription", F.col("visualization_measure_category").alias("category")).distinct())
    rows = _distinct_measures(tables).join(names, "energyefficiencymeasure").join(
        cats, "selectiondescription", "left").withColumn("category", F.coalesce("category", F.lit("Unmapped")))
    site_year = phase(tables["site_information"], "general").select("siid", "energybillfiscalyear").distinct()
    years = lookup(_year_labels(tables).select(
        F.col("selectionid").alias("energybillfiscalyear"), F.col("selectiondescription").alias("fiscal_year")))
    rows = rows.join(site_year, "siid", "left").join(years, "energybillfiscalyear", "left")
    return rows.groupBy("category", "fiscal_year").agg(
        F.count(F.lit(1)).alias("measures"), F.sum("measurecost").cast("decimal(28,2)").alias("cost"))


def top_sites_by_measure_cost(tables, k: int = TOP_SITES) -> DataFrame:
    """The ``k`` plan sites with the largest total efficiency-measure cost (ties: smaller siid).

    The ordering limit runs as a per-partition top-k followed by one small merge.
    """
    costs = _site_costs(tables).where(F.col("total_cost").isNotNull())
    top = costs.orderBy(F.desc("total_cost"), F.asc("siid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_cost"), F.asc("siid")))
    return top.select(rank.cast("int").alias("rank"), "siid",
                      F.col("total_cost").cast("decimal(28,2)").alias("total_cost"), "measures")


def _site_agencies(tables) -> DataFrame:
    sites = phase(tables["site_information"], "general").select("siid", "ssid").distinct()
    summaries = phase(tables["site_summaries"], "general").select("ssid", "leacdscode").distinct()
    return sites.join(summaries, "ssid").select("siid", "leacdscode")


def site_cost_rank_within_agency(tables) -> DataFrame:
    """Each plan site's efficiency cost rank within its agency, and its share of the agency total.

    Agency totals come from a partially aggregated ``groupBy``. Ranks are computed over each
    agency's distinct cost values with their site counts (rank = 1 + sites with a larger
    cost), so an agency with very many sites is ordered by its distinct costs, not its rows.
    """
    costs = _site_costs(tables).where(F.col("total_cost").isNotNull())
    rows = costs.join(_site_agencies(tables), "siid")
    totals = rows.groupBy(F.col("leacdscode").alias("t_agency")).agg(F.sum("total_cost").alias("agency_total"))
    levels = rows.groupBy(F.col("leacdscode").alias("l_agency"), F.col("total_cost").alias("l_cost")).agg(
        F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("l_agency").orderBy(F.desc("l_cost")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("l_agency", "l_cost",
                           (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("cost_rank"))
    out = rows.join(levels, F.col("leacdscode").eqNullSafe(F.col("l_agency")) & (F.col("total_cost") == F.col("l_cost")))
    out = out.join(totals, F.col("leacdscode").eqNullSafe(F.col("t_agency")))
    return out.select(
        "siid", "leacdscode", F.col("total_cost").cast("decimal(28,2)").alias("total_cost"), "cost_rank",
        _ratio(F.col("total_cost"), F.col("agency_total")).alias("agency_share"))


def _annual_amount(prefix: str = "") -> "F.Column":
    cols = ["amountrequestingforenergymanager", "amountrequestingfortraining", "prop39shareestimatedtotal"]
    return sum((F.coalesce(F.col(prefix + c), F.lit(0)) for c in cols[1:]),
               F.coalesce(F.col(prefix + cols[0]), F.lit(0)))


def annual_report_history(tables) -> DataFrame:
    """Each plan's annual reports in fiscal-year order with a running total of their amounts."""
    subs = phase(tables["submissions"], "asa").where(F.col("orisubmissionid").isNotNull()).distinct()
    reports = phase(tables["reporting"], "asa").distinct().select("reportingid", "fiscalyear")
    labels = lookup(_year_labels(tables).select(
        F.col("selectionid").alias("fiscalyear"), F.col("selectiondescription").alias("fiscal_label")))
    rows = subs.join(reports, "reportingid", "left").join(labels, "fiscalyear", "left")
    rows = rows.withColumn("amount", _annual_amount().cast("decimal(28,2)"))
    w = Window.partitionBy("orisubmissionid").orderBy(F.asc_nulls_last("fiscalyear"), F.asc("submissionid"))
    return rows.select(
        "orisubmissionid", "submissionid", "fiscalyear", "fiscal_label", "amount",
        F.row_number().over(w).cast("int").alias("report_number"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(38,2)").alias("running_amount"))


def submission_status_summary(tables) -> DataFrame:
    """Submissions and requested money per extract phase and status."""
    subs = tables["submissions"].distinct()
    cols = ["amountrequestingforenergymanager", "amountrequestingfortraining", "prop39shareestimatedtotal"]
    any_value = F.coalesce(*[F.col(c) for c in cols]).isNotNull()
    return subs.groupBy("phase", "statusid").agg(
        F.count_distinct("submissionid").alias("submissions"),
        F.sum("grantamountrequested").cast("decimal(28,2)").alias("requested"),
        F.sum(F.when(any_value, _annual_amount())).cast("decimal(38,2)").alias("annual_amount"))


def sites_per_assembly_district(tables) -> DataFrame:
    """Plan sites and their efficiency-measure cost per assembly district."""
    plan_sites = phase(tables["site_information"], "general").select("siid").distinct()
    members = tables["site_districts"].where(F.col("districtid") == 1).select("siid", "districtnumber").distinct()
    members = members.join(plan_sites, "siid", "left_semi")
    costs = _site_costs(tables).select("siid", "total_cost")
    return members.join(costs, "siid", "left").groupBy("districtnumber").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("total_cost").cast("decimal(28,2)").alias("measure_cost"))


def measure_costs_by_agency(tables) -> DataFrame:
    """Efficiency and solar measure costs per applicant agency across its plan sites."""
    eff = _site_costs(tables).select("siid", F.col("total_cost").alias("eff"))
    solar = phase(tables["solar_measures"], "general").distinct().groupBy("siid").agg(F.sum("measurecost").alias("pv"))
    sites = _site_agencies(tables).distinct()
    rows = sites.join(eff, "siid", "left").join(solar, "siid", "left")
    return rows.groupBy("leacdscode").agg(
        F.count_distinct("siid").alias("sites"),
        F.sum("eff").cast("decimal(28,2)").alias("efficiency_cost"),
        F.sum("pv").cast("decimal(28,2)").alias("solar_cost"))


def plan_final_kwh_change(tables) -> DataFrame:
    """Final-report kWh of each site against the kWh its plan reported for the same site."""
    fsi = phase(tables["site_information"], "fsa")
    fss = phase(tables["site_summaries"], "fsa").select("ssid", "submissionid")
    fsub = phase(tables["submissions"], "fsa").select("submissionid", "reportingid")
    frep = phase(tables["reporting"], "fsa").select("reportingid", F.col("submissionid").alias("plan_submissionid"))
    final = fsi.join(fss, "ssid").join(fsub, "submissionid").join(frep, "reportingid").select(
        "plan_submissionid", numeric_code("schoolsitecdscode").alias("cdscode"),
        F.col("kwhpurchasefromutility").alias("final_kwh"))
    gsi = phase(tables["site_information"], "general")
    gss = phase(tables["site_summaries"], "general").select("ssid", F.col("submissionid").alias("plan_submissionid"))
    plan = gsi.join(gss, "ssid").select(
        "plan_submissionid", numeric_code("schoolsitecdscode").alias("cdscode"),
        fallback("kwhpurchasefromutility", "totalannualelectricusekwh").alias("plan_kwh"))
    out = final.join(plan, ["plan_submissionid", "cdscode"])
    return out.select(
        "plan_submissionid", "cdscode", "plan_kwh", "final_kwh",
        _ratio(F.col("final_kwh") - F.col("plan_kwh"), F.col("plan_kwh")).alias("change_pct")).distinct()


def approved_plans_by_fiscal_year(tables) -> DataFrame:
    """Approved plans, sites and requested grant money per baseline fiscal year."""
    sites = phase(tables["site_information"], "general").select("siid", "ssid", "energybillfiscalyear").distinct()
    summaries = phase(tables["site_summaries"], "general").select("ssid", "submissionid").distinct()
    plans = approved_plans(tables["submissions"]).select("submissionid", "grantamountrequested").distinct()
    labels = lookup(_year_labels(tables).select(
        F.col("selectionid").alias("energybillfiscalyear"), F.col("selectiondescription").alias("fiscal_year")))
    rows = sites.join(summaries, "ssid").join(plans, "submissionid").join(labels, "energybillfiscalyear", "left")
    first_of_plan = F.row_number().over(Window.partitionBy("fiscal_year", "submissionid").orderBy("siid")) == 1
    rows = rows.withColumn("first", first_of_plan)
    return rows.groupBy("fiscal_year").agg(
        F.count_distinct("submissionid").alias("plans"),
        F.count_distinct("siid").alias("sites"),
        F.sum(F.when(F.col("first"), F.col("grantamountrequested"))).cast("decimal(28,2)").alias("requested"))


_APPROVED = "phase = 'general' AND statusid IN (5, 10) AND (aaasubmissionid IS NULL OR aaasubmissionid = '')"

AGENCY_FUNDING_VS_ALLOCATION_SQL = f"""
WITH a AS (SELECT cds_code AS lea_code, name,
                  TRY_CAST(trim(replace(substr(total_award_allocation, 4), ',', '')) AS DECIMAL(28, 2)) AS allocation
           FROM school_directory WHERE kind = 'LEA'),
p AS (SELECT DISTINCT submissionid, grantamountrequested FROM submissions WHERE {_APPROVED}),
f AS (SELECT DISTINCT leacdscode, submissionid FROM site_summaries WHERE phase = 'general'),
g AS (SELECT f.leacdscode, count(*) AS n, sum(p.grantamountrequested) AS req
      FROM f JOIN p ON p.submissionid = f.submissionid GROUP BY 1)
SELECT a.lea_code, a.name, a.allocation, coalesce(g.n, 0) AS approved_plans,
       CAST(g.req AS DECIMAL(28, 2)) AS requested,
       CASE WHEN a.allocation <> 0 THEN CAST(g.req AS DOUBLE) / CAST(a.allocation AS DOUBLE) END AS requested_share
FROM a LEFT JOIN g ON g.leacdscode = a.lea_code
"""

MEASURE_COST_BY_CATEGORY_YEAR_SQL = """
WITH m AS (SELECT DISTINCT * FROM efficiency_measures),
n AS (SELECT DISTINCT selectionid, selectiondescription FROM selection_types),
c AS (SELECT DISTINCT selectiondescription, visualization_measure_category FROM technology_summary),
sy AS (SELECT DISTINCT siid, energybillfiscalyear FROM site_information WHERE phase = 'general')
SELECT coalesce(c.visualization_measure_category, 'Unmapped') AS category, y.selectiondescription AS fiscal_year,
       count(*) AS measures, CAST(sum(m.measurecost) AS DECIMAL(28, 2)) AS cost
FROM m JOIN n ON n.selectionid = m.energyefficiencymeasure
LEFT JOIN c ON c.selectiondescription = n.selectiondescription
LEFT JOIN sy ON sy.siid = m.siid
LEFT JOIN n y ON y.selectionid = sy.energybillfiscalyear
GROUP BY ALL
"""

TOP_SITES_BY_MEASURE_COST_SQL = f"""
WITH s AS (SELECT siid, sum(measurecost) AS total_cost, count(*) AS measures
           FROM (SELECT DISTINCT * FROM efficiency_measures) GROUP BY siid HAVING sum(measurecost) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, siid) AS INT) AS rank, siid,
       CAST(total_cost AS DECIMAL(28, 2)) AS total_cost, measures
FROM s ORDER BY total_cost DESC, siid LIMIT {TOP_SITES}
"""

_SITE_AGENCY_SQL = """
SELECT si.siid, ss.leacdscode
FROM (SELECT DISTINCT siid, ssid FROM site_information WHERE phase = 'general') si
JOIN (SELECT DISTINCT ssid, leacdscode FROM site_summaries WHERE phase = 'general') ss ON ss.ssid = si.ssid
"""

SITE_COST_RANK_WITHIN_AGENCY_SQL = f"""
WITH c AS (SELECT siid, sum(measurecost) AS total_cost FROM (SELECT DISTINCT * FROM efficiency_measures)
           GROUP BY siid HAVING sum(measurecost) IS NOT NULL),
r AS (SELECT c.siid, a.leacdscode, c.total_cost FROM c JOIN ({_SITE_AGENCY_SQL}) a ON a.siid = c.siid)
SELECT siid, leacdscode, CAST(total_cost AS DECIMAL(28, 2)) AS total_cost,
       CAST(rank() OVER (PARTITION BY leacdscode ORDER BY total_cost DESC) AS INT) AS cost_rank,
       CASE WHEN sum(total_cost) OVER (PARTITION BY leacdscode) <> 0
            THEN CAST(total_cost AS DOUBLE) / CAST(sum(total_cost) OVER (PARTITION BY leacdscode) AS DOUBLE) END
         AS agency_share
FROM r
"""

ANNUAL_REPORT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM submissions WHERE phase = 'asa' AND orisubmissionid IS NOT NULL),
r AS (SELECT DISTINCT * FROM reporting WHERE phase = 'asa'),
l AS (SELECT DISTINCT selectionid, selectiondescription FROM selection_types),
x AS (SELECT s.orisubmissionid, s.submissionid, r.fiscalyear, l.selectiondescription AS fiscal_label,
             CAST(coalesce(s.amountrequestingforenergymanager, 0) + coalesce(s.amountrequestingfortraining, 0)
                  + coalesce(s.prop39shareestimatedtotal, 0) AS DECIMAL(28, 2)) AS amount
      FROM s LEFT JOIN r ON r.reportingid = s.reportingid LEFT JOIN l ON l.selectionid = r.fiscalyear)
SELECT orisubmissionid, submissionid, fiscalyear, fiscal_label, amount,
  CAST(row_number() OVER w AS INT) AS report_number,
  CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_amount
FROM x WINDOW w AS (PARTITION BY orisubmissionid ORDER BY fiscalyear ASC NULLS LAST, submissionid)
"""

SUBMISSION_STATUS_SUMMARY_SQL = """
SELECT phase, statusid, count(DISTINCT submissionid) AS submissions,
  CAST(sum(grantamountrequested) AS DECIMAL(28, 2)) AS requested,
  CAST(sum(CASE WHEN coalesce(amountrequestingforenergymanager, amountrequestingfortraining,
                              prop39shareestimatedtotal) IS NOT NULL
           THEN coalesce(amountrequestingforenergymanager, 0) + coalesce(amountrequestingfortraining, 0)
                + coalesce(prop39shareestimatedtotal, 0) END) AS DECIMAL(38, 2)) AS annual_amount
FROM (SELECT DISTINCT * FROM submissions) GROUP BY ALL
"""

SITES_PER_ASSEMBLY_DISTRICT_SQL = """
WITH m AS (SELECT DISTINCT siid, districtnumber FROM site_districts
           WHERE districtid = 1 AND siid IN (SELECT siid FROM site_information WHERE phase = 'general')),
e AS (SELECT DISTINCT * FROM efficiency_measures)
SELECT m.districtnumber, count(DISTINCT m.siid) AS sites, CAST(sum(e.measurecost) AS DECIMAL(28, 2)) AS measure_cost
FROM m LEFT JOIN e ON e.siid = m.siid GROUP BY m.districtnumber
"""

MEASURE_COSTS_BY_AGENCY_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({_SITE_AGENCY_SQL})),
e AS (SELECT siid, sum(measurecost) AS c FROM (SELECT DISTINCT * FROM efficiency_measures) GROUP BY siid),
p AS (SELECT siid, sum(measurecost) AS c FROM (SELECT DISTINCT * FROM solar_measures WHERE phase = 'general') GROUP BY siid)
SELECT a.leacdscode, count(DISTINCT a.siid) AS sites, CAST(sum(e.c) AS DECIMAL(28, 2)) AS efficiency_cost,
       CAST(sum(p.c) AS DECIMAL(28, 2)) AS solar_cost
FROM a LEFT JOIN e ON e.siid = a.siid LEFT JOIN p ON p.siid = a.siid GROUP BY a.leacdscode
"""

PLAN_FINAL_KWH_CHANGE_SQL = """
WITH f AS (
  SELECT r.submissionid AS plan_submissionid, TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AS cdscode,
         si.kwhpurchasefromutility AS final_kwh
  FROM site_information si
  JOIN site_summaries ss ON ss.phase = 'fsa' AND ss.ssid = si.ssid
  JOIN submissions s ON s.phase = 'fsa' AND s.submissionid = ss.submissionid
  JOIN reporting r ON r.phase = 'fsa' AND r.reportingid = s.reportingid
  WHERE si.phase = 'fsa'),
p AS (
  SELECT ss.submissionid AS plan_submissionid, TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AS cdscode,
         coalesce(si.kwhpurchasefromutility, si.totalannualelectricusekwh) AS plan_kwh
  FROM site_information si JOIN site_summaries ss ON ss.phase = 'general' AND ss.ssid = si.ssid
  WHERE si.phase = 'general')
SELECT DISTINCT f.plan_submissionid, f.cdscode, p.plan_kwh, f.final_kwh,
  CASE WHEN p.plan_kwh <> 0 THEN (CAST(f.final_kwh AS DOUBLE) - CAST(p.plan_kwh AS DOUBLE)) / CAST(p.plan_kwh AS DOUBLE) END
    AS change_pct
FROM f JOIN p ON p.plan_submissionid = f.plan_submissionid AND p.cdscode = f.cdscode
"""

APPROVED_PLANS_BY_FISCAL_YEAR_SQL = f"""
WITH r AS (
  SELECT si.siid, sub.submissionid, sub.grantamountrequested, l.selectiondescription AS fiscal_year
  FROM (SELECT DISTINCT siid, ssid, energybillfiscalyear FROM site_information WHERE phase = 'general') si
  JOIN (SELECT DISTINCT ssid, submissionid FROM site_summaries WHERE phase = 'general') ss ON ss.ssid = si.ssid
  JOIN (SELECT DISTINCT submissionid, grantamountrequested FROM submissions WHERE {_APPROVED}) sub
    ON sub.submissionid = ss.submissionid
  LEFT JOIN (SELECT DISTINCT selectionid, selectiondescription FROM selection_types) l
    ON l.selectionid = si.energybillfiscalyear),
p AS (SELECT DISTINCT fiscal_year, submissionid, grantamountrequested FROM r)
SELECT a.fiscal_year, a.plans, a.sites, b.requested FROM
  (SELECT fiscal_year, count(DISTINCT submissionid) AS plans, count(DISTINCT siid) AS sites FROM r GROUP BY 1) a
  JOIN (SELECT fiscal_year, CAST(sum(grantamountrequested) AS DECIMAL(28, 2)) AS requested FROM p GROUP BY 1) b
  ON a.fiscal_year IS NOT DISTINCT FROM b.fiscal_year
"""
