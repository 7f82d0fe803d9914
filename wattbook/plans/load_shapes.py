"""Groups of metered sites by the shape of their daily electricity use (k-means)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions import numeric_code, reading_day, reading_hour
from wattbook.operators.meters import distinct_readings
from wattbook.session import stored

CLUSTERS = 5
SEED = 2013
HOURS = range(24)
#: Shares are rounded to this unit, so that sums do not depend on the order of the sites.
UNIT = 1e-9
#: Rounds end once no more than this share of the sites changes its group.
SETTLED = 0.001
MAX_ROUNDS = 100


def load_profiles(tables) -> DataFrame:
    """``cdscode, profile``: the share of a site's energy in each hour of the day, over all its meters."""
    readings = distinct_readings(tables["meter_readings"]).select(
        numeric_code("cdscode").alias("cdscode"), reading_hour("intervalreading_starttime").alias("hour"),
        reading_day("intervalreading_starttime").alias("day"), F.col("intervalreadingenergydelivered").alias("energy")).dropna()
    hourly = readings.groupBy("cdscode").agg(
        F.sum("energy").alias("total"), *[F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("energy"))), F.lit(0)).alias(f"h{h}") for h in HOURS])
    share = [F.round(F.col(f"h{h}").cast("double") / F.col("total").cast("double") / UNIT).cast("bigint") for h in HOURS]
    return hourly.where("total > 0").select("cdscode", F.array(*share).alias("profile"))


def _nearest(centres: list[list[float]]) -> Column:
    """``cluster, distance`` of the centre nearest to ``profile``, in units; the first one wins ties."""
    table = np.array(centres, float)

    def find(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().astype(float).reshape(-1, table.shape[1])
        distances = np.sqrt(((points[:, None] - table) ** 2).sum(2))
        return pa.StructArray.from_arrays([pa.array(distances.argmin(1), pa.int32()), pa.array(distances.min(1))], ["cluster", "distance"])

    return F.arrow_udf(find, "struct<cluster:int,distance:double>")("profile")


def _spread_centres(profiles: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """One profile by the seed, then always the one furthest from those chosen, while any is left."""
    draw = F.xxhash64("profile", F.lit(seed))
    first = profiles.agg(F.min_by("profile", draw)).first()[0]
    centres = [first] if first else []
    while centres and len(centres) < clusters:
        far = profiles.select("profile", _nearest(centres)["distance"].alias("distance")).agg(
            F.max(F.struct("distance", "profile")).alias("far")).first().far
        if not far.distance:
            break
        centres.append(far.profile)
    return centres


def load_shape_clusters(tables, clusters: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """``cdscode, cluster, distance``: each site's group and its distance to the group's mean profile.

    Every round is one aggregation over the sites; only the centres reach the driver. Equal profiles
    are always in one group, and the same readings and seed give the same groups. With fewer different
    profiles than ``clusters`` there are as many groups as profiles.
    """
    profiles = stored(load_profiles(tables))
    centres = _spread_centres(profiles, clusters, seed)
    if not centres:
        return profiles.select("cdscode", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    before = None
    for _ in range(MAX_ROUNDS):
        found = profiles.select("profile", _nearest(centres)["cluster"].alias("cluster"), (
            _nearest(before)["cluster"] if before else F.lit(-1)).alias("last"))
        groups = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cluster") != F.col("last")).alias("changed"),
                                              *[F.sum(F.col("profile")[h]).alias(f"h{h}") for h in HOURS]).collect()
        if before and sum(g.changed for g in groups) <= SETTLED * sum(g.n for g in groups):
            break
        means = {g.cluster: [g[f"h{h}"] / g.n for h in HOURS] for g in groups}
        before, centres = centres, [means.get(n, [float(x) for x in c]) for n, c in enumerate(centres)]
    # Groups are those that the last means were taken of.
    means = profiles.sparkSession.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")
    placed = profiles.withColumn("cluster", _nearest(before)["cluster"]).join(F.broadcast(means), "cluster")
    squares = F.zip_with("profile", "centre", lambda x, c: (x - c) * (x - c))
    return placed.select("cdscode", "cluster", (F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)) * UNIT).alias("distance"))
