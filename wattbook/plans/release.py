"""Checks of the stored marts, alone and against each other, before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNTS = ["hvac_measure", "lighting_measure", "hvac_lighting_control_measure", "other_ee_measure", "comm_rcomm_measure"]
_COSTS = ["hvac_measurecost", "lighting_measurecost", "hvac_lighting_control_measurecost", "other_ee_measurecost", "comm_rcomm_measurecost",
          "photovoltaic_measurecost"]

#: Conditions that no row of a mart may meet.
ROW_CHECKS = {
    "funding_summary": {
        "missing_amount": "amount_spent IS NULL OR amount_approved IS NULL OR amount_allocated IS NULL",
        "overspent": "CAST(amount_spent AS DECIMAL(38, 2)) > CAST(amount_approved AS DECIMAL(38, 2))",
    },
    "measure_details": {
        "no_category": " AND ".join(f"{c} IS NULL" for c in _COUNTS),
        "negative_cost": " OR ".join(f"{c} < 0" for c in _COSTS),
    },
    "pre_post_usage": {"no_baseline": "pre_imd IS NULL", "no_follow_up": "post_imd IS NULL"},
}
#: Marts whose ``key`` must be unique: (mart, check, key).
UNIQUE_CHECKS = [("site_master", "repeated_site", "siid")]
#: Marts whose ``key`` must be found in another one: (mart, check, key, other mart).
REFERENCE_CHECKS = [("measure_details", "no_district", "siid", "site_master"), ("site_master", "no_measures", "siid", "measure_details")]


def mart_release_checks(spark: SparkSession) -> DataFrame:
    """``mart, check_name, checked, failures`` for every declared check of the marts' tables.

    The marts are found by name and each is read once for all conditions on its rows. A comparison
    with NULL never fails, and a mart without rows has 0 failures.
    """
    parts = []
    for mart, checks in ROW_CHECKS.items():
        counts = spark.table(mart).agg(F.count(F.lit(1)).alias("checked"), *[F.count_if(F.expr(c)).alias(n) for n, c in checks.items()])
        parts.append(counts.unpivot("checked", list(checks), "check_name", "failures").withColumn("mart", F.lit(mart)))
    for mart, check, key in UNIQUE_CHECKS:
        keys = spark.table(mart).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.when((F.col("n") > 1) & F.col(key).isNotNull(), F.col("n")).otherwise(0)
        parts.append(_check(keys, mart, check, F.sum("n"), F.sum(repeated)))
    for mart, check, key, other in REFERENCE_CHECKS:
        known = spark.table(other).select(F.col(key).alias("known")).distinct()
        rows = spark.table(mart).select(key).join(known, F.col(key) == F.col("known"), "left")
        parts.append(_check(rows, mart, check, F.count(F.lit(1)), F.count_if(F.col("known").isNull() & F.col(key).isNotNull())))
    return reduce(DataFrame.unionByName, [p.select("mart", "check_name", "checked", "failures") for p in parts])


def _check(rows: DataFrame, mart: str, check: str, checked: F.Column, failures: F.Column) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return rows.agg(F.coalesce(checked, zero).alias("checked"), F.coalesce(failures, zero).alias("failures")).select(
        F.lit(mart).alias("mart"), F.lit(check).alias("check_name"), "checked", "failures")
