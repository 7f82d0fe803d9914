"""Graph reports: amendment chains of plan submissions, and agency-site clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions import numeric_code
from wattbook.operators.graph import bipartite_components, find_roots
from wattbook.operators.relational import phase


def submission_lineage_roots(tables) -> DataFrame:
    """The original submission at the head of each plan's amendment chain, and the chain depth.

    A plan's parent is the plan named by its ``aaasubmissionid`` (trimmed, read as a number);
    unreadable ids and ids of no plan mean no parent. Chains that run into a cycle get NULLs.
    """
    general = phase(tables["submissions"], "general")
    nodes = general.select("submissionid").distinct()
    links = general.select("submissionid", numeric_code("aaasubmissionid").alias("parent")).distinct()
    links = links.join(nodes.withColumnRenamed("submissionid", "parent"), "parent", "left_semi")
    forest = nodes.join(links, "submissionid", "left").select(F.col("submissionid").alias("node"), "parent")
    out = find_roots(forest)
    return out.select(F.col("node").alias("submissionid"), F.col("root").alias("root_submissionid"),
                      F.col("depth").cast("int").alias("depth"))


def agency_site_components(tables) -> DataFrame:
    """Clusters of agencies and school sites linked through plan sites.

    Each plan site row links its numeric site code to its summary's agency code. Returns, per
    site code, the smallest site code of its cluster and the cluster's site and agency counts.
    """
    sites = phase(tables["site_information"], "general").select(
        numeric_code("schoolsitecdscode").alias("left"), "ssid")
    summaries = phase(tables["site_summaries"], "general").select("ssid", F.col("leacdscode").alias("right"))
    edges = sites.join(summaries, "ssid").where(F.col("left").isNotNull() & F.col("right").isNotNull())
    labels = bipartite_components(edges.select("left", "right"))
    agencies = edges.select("left", "right").distinct().join(labels, "left").select("label", "right").distinct()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_sites"))
    agency_counts = agencies.groupBy("label").agg(F.count(F.lit(1)).alias("component_agencies"))
    return labels.join(sizes, "label").join(agency_counts, "label").select(
        F.col("left").alias("cdscode"), F.col("label").alias("component"), "component_sites", "component_agencies")


SUBMISSION_LINEAGE_ROOTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT submissionid AS node FROM submissions WHERE phase = 'general'),
links AS (
  SELECT DISTINCT s.submissionid AS node, TRY_CAST(trim(s.aaasubmissionid) AS BIGINT) AS parent
  FROM submissions s WHERE s.phase = 'general'
    AND TRY_CAST(trim(s.aaasubmissionid) AS BIGINT) IN (SELECT node FROM nodes)),
walk(node, cur, steps) AS (
  SELECT node, node, 0 FROM nodes
  UNION ALL
  SELECT w.node, l.parent, w.steps + 1 FROM walk w JOIN links l ON l.node = w.cur
  WHERE w.steps < (SELECT count(*) FROM nodes)),
ends AS (
  SELECT w.node, w.cur, w.steps FROM walk w WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.node = w.cur))
SELECT n.node AS submissionid, e.cur AS root_submissionid, CAST(e.steps AS INT) AS depth
FROM nodes n LEFT JOIN ends e ON e.node = n.node
"""

AGENCY_SITE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) AS s, ss.leacdscode AS a
  FROM site_information si JOIN site_summaries ss ON ss.phase = 'general' AND ss.ssid = si.ssid
  WHERE si.phase = 'general' AND TRY_CAST(trim(si.schoolsitecdscode) AS BIGINT) IS NOT NULL
    AND ss.leacdscode IS NOT NULL),
reach(s, t) AS (
  SELECT DISTINCT s, s FROM e
  UNION
  SELECT r.s, e2.s FROM reach r JOIN e e1 ON e1.s = r.t JOIN e e2 ON e2.a = e1.a)
SELECT r.s AS cdscode, min(r.t) AS component, count(DISTINCT r.t) AS component_sites,
       (SELECT count(DISTINCT e.a) FROM reach r2 JOIN e ON e.s = r2.t WHERE r2.s = r.s) AS component_agencies
FROM reach r GROUP BY r.s
"""
