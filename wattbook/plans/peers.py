"""Metered savings corrected by what the other sites of the county did in the same days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.operators.meters import daily_code_energy
from wattbook.plans.energy import STAGED_SQL, staged_readings
from wattbook.plans.savings import COMPLETION_WINDOW_SAVINGS_SQL, completions

DAYS = 365


def county_of(code: str) -> Column:
    """The first two of a site code's fourteen digits."""
    return F.substring(F.lpad(F.col(code).cast("string"), 14, "0"), 1, 2)


def running_county_totals(daily: DataFrame) -> DataFrame:
    """``county, at, kwh, site_days``: a county's energy and site days up to and with each calendar day
    from its first to its last one. There is one row per county and day, however many sites there are."""
    totals = daily.groupBy("county", "day").agg(F.sum("energy").alias("kwh"), F.count(F.lit(1)).alias("site_days"))
    order = Window.partitionBy("county").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.col("day"))
    running = totals.select("county", F.sequence("day", until).alias("held"), *[F.sum(c).over(order).alias(c) for c in ("kwh", "site_days")])
    return running.select("county", F.explode("held").alias("at"), "kwh", "site_days")


def peer_adjusted_savings(tables) -> DataFrame:
    """Mean daily electricity before and after each completion, for the site and for all other sites of
    its county, and the site's saving relative to theirs.

    A window's peer total is the difference of two running totals less the site's own share, so no site
    is joined with the days of its peers. Every site and day weighs the same.
    """
    done = completions(tables).withColumn("county", county_of("cdscode"))
    daily = daily_code_energy(staged_readings(tables)).where("energy IS NOT NULL").withColumn("county", county_of("code"))
    day = F.col("completion_day")

    own = done.join(daily.select("code", "day", "energy"), (F.col("cdscode") == F.col("code")) & F.col("day").between(
        F.date_sub(day, DAYS), F.date_add(day, DAYS)))
    before = F.col("day") < day
    own = own.groupBy("cdscode", "completion_day").agg(
        *[f(F.when(side, F.col("energy"))).alias(f"own_{name}_{kind}") for name, side in (("before", before), ("after", ~before))
          for kind, f in (("kwh", F.sum), ("days", F.count))])

    # The last days before, between and in the two windows.
    edges = done.select("cdscode", "completion_day", "county", F.explode(F.array(*[
        F.struct(F.lit(name).alias("edge"), F.date_add(day, offset).alias("at")) for name, offset in (("first", -DAYS - 1), ("middle", -1), ("last", DAYS))
    ])).alias("e")).select("cdscode", "completion_day", "county", "e.*")
    running = running_county_totals(daily)
    last = running.groupBy("county").agg(F.max("at").alias("last_day"))
    met = edges.join(last, "county").withColumn("at", F.least("at", "last_day")).join(running, ["county", "at"])
    sums = met.groupBy("cdscode", "completion_day").agg(*[
        F.coalesce(F.max(F.when(F.col("edge") == edge, F.col(c))), F.lit(0)).alias(f"{edge}_{c}") for edge in ("first", "middle", "last") for c in ("kwh", "site_days")])

    joined = done.join(own, ["cdscode", "completion_day"], "left").join(sums, ["cdscode", "completion_day"], "left")

    def mean(kwh: Column, days: Column) -> Column:
        return F.when(days > 0, kwh.cast("double") / days)

    def peers(start: str, stop: str, name: str) -> Column:
        kwh, days = (F.col(f"{stop}_{c}") - F.col(f"{start}_{c}") - F.coalesce(F.col(f"own_{name}_{o}"), F.lit(0))
                     for c, o in (("kwh", "kwh"), ("site_days", "days")))
        return mean(kwh, days)

    means = joined.select("cdscode", "completion_day", *[mean(F.col(f"own_{n}_kwh"), F.col(f"own_{n}_days")).alias(f"{n}_kwh") for n in ("before", "after")],
                          peers("first", "middle", "before").alias("peer_before_kwh"), peers("middle", "last", "after").alias("peer_after_kwh"))
    own_change = F.try_divide(F.col("after_kwh"), F.col("before_kwh"))
    peer_change = F.try_divide(F.col("peer_after_kwh"), F.col("peer_before_kwh"))
    return means.withColumn("adjusted_saving_pct", 1 - F.try_divide(own_change, peer_change))


PEER_ADJUSTED_SAVINGS_SQL = f"""
WITH completions AS (SELECT DISTINCT cdscode, completion_day FROM ({COMPLETION_WINDOW_SAVINGS_SQL})),
daily AS (
  SELECT TRY_CAST(trim(cdscode) AS BIGINT) AS code, starttimedaily AS day, sum(intervalreadingenergydelivered) AS kwh
  FROM ({STAGED_SQL}) WHERE starttimedaily IS NOT NULL GROUP BY ALL HAVING code IS NOT NULL AND kwh IS NOT NULL),
placed AS (SELECT *, left(lpad(CAST(code AS VARCHAR), 14, '0'), 2) AS county FROM daily),
means AS (
  SELECT c.cdscode, c.completion_day,
    avg(kwh) FILTER (code = cdscode AND day < completion_day)::DOUBLE AS before_kwh,
    avg(kwh) FILTER (code = cdscode AND day >= completion_day)::DOUBLE AS after_kwh,
    avg(kwh) FILTER (code <> cdscode AND day < completion_day)::DOUBLE AS peer_before_kwh,
    avg(kwh) FILTER (code <> cdscode AND day >= completion_day)::DOUBLE AS peer_after_kwh
  FROM completions c LEFT JOIN placed p ON p.county = left(lpad(CAST(c.cdscode AS VARCHAR), 14, '0'), 2)
    AND day BETWEEN completion_day - 365 AND completion_day + 365
  GROUP BY ALL)
SELECT *, 1 - (after_kwh / nullif(before_kwh, 0)) / nullif(peer_after_kwh / nullif(peer_before_kwh, 0), 0) AS adjusted_saving_pct FROM means
"""
