"""Learned reports: technology categories for unmapped measure names, and reading anomaly scores.

Both learn from whole tables with aggregations (token counts, per-meter profiles) and score
with joins, so training and scoring scale with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions import fiscal_bounds, reading_day, reading_hour
from wattbook.operators.meters import READING_COLUMNS

SMOOTHING = 1.0
ANOMALY_Z = 4.0
MIN_PROFILE_READINGS = 8


def _tokens(text) -> F.Column:
    """Lower-case word tokens of a measure name (letters and digits)."""
    words = F.split(F.lower(F.trim(text)), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def train_category_model(mapping: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over name tokens: log P(token | category) with add-one smoothing,
    plus each category's log prior and its log-probability for unseen tokens.

    ``mapping`` has ``selectiondescription`` and ``category``; repeated pairs count once.
    Returns ``category, token, logp, prior, unseen``.
    """
    pairs = mapping.select("selectiondescription", "category").distinct()
    docs = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("docs")).withColumn("k", F.lit(1))
    toks = pairs.select("category", F.explode(_tokens("selectiondescription")).alias("token"))
    counts = toks.groupBy("category", "token").agg(F.count(F.lit(1)).alias("n"))
    # One-row totals, attached through a constant key (a one-row broadcast).
    totals = docs.groupBy("k").agg(F.sum("docs").alias("all_docs")).join(
        counts.select("token").distinct().withColumn("k", F.lit(1)).groupBy("k").agg(F.count(F.lit(1)).alias("v")),
        "k")
    per_cat = counts.groupBy("category").agg(F.sum("n").alias("cat_tokens"))
    stats = docs.join(per_cat, "category", "left").join(F.broadcast(totals), "k")
    stats = stats.select(
        "category",
        F.log(F.col("docs") / F.col("all_docs")).alias("prior"),
        F.log(F.lit(SMOOTHING) / (F.coalesce("cat_tokens", F.lit(0)) + SMOOTHING * F.col("v"))).alias("unseen"),
        (F.coalesce("cat_tokens", F.lit(0)) + SMOOTHING * F.col("v")).alias("denom"),
    )
    return counts.join(stats, "category").select(
        "category", "token", F.log((F.col("n") + SMOOTHING) / F.col("denom")).alias("logp"), "prior", "unseen"
    ).unionByName(stats.select("category", F.lit(None).cast("string").alias("token"),
                               F.lit(None).cast("double").alias("logp"), "prior", "unseen"))


def classify_names(model: DataFrame, names: DataFrame) -> DataFrame:
    """Most likely category of each ``selectiondescription`` in ``names``, with its posterior probability.

    Every name is scored against every category through an explode of the list of categories
    (a fixed, small set, collected into one broadcast row), then the token log-probabilities
    are joined in.
    """
    cats = model.select("category", "prior", "unseen").distinct()
    cat_list = cats.withColumn("k", F.lit(1)).groupBy("k").agg(
        F.collect_list(F.struct("category", "prior", "unseen")).alias("cats"))
    scored_names = names.select("selectiondescription").distinct()
    per_cat = scored_names.withColumn("k", F.lit(1)).join(F.broadcast(cat_list), "k").select(
        "selectiondescription", F.explode("cats").alias("c")).select(
        "selectiondescription", "c.category", "c.prior", "c.unseen")
    toks = scored_names.select("selectiondescription", F.explode(_tokens("selectiondescription")).alias("token"))
    probs = model.where(F.col("token").isNotNull()).select("category", "token", "logp")
    tok_scores = toks.join(per_cat.select("selectiondescription", "category", "unseen"), "selectiondescription").join(
        probs, ["category", "token"], "left").groupBy("selectiondescription", "category").agg(
        F.sum(F.coalesce("logp", "unseen")).alias("ll"))
    scored = per_cat.join(tok_scores, ["selectiondescription", "category"], "left").select(
        "selectiondescription", "category", (F.col("prior") + F.coalesce("ll", F.lit(0.0))).alias("score"))
    w = Window.partitionBy("selectiondescription")
    scored = scored.withColumn("best", F.max("score").over(w)).withColumn(
        "z", F.sum(F.exp(F.col("score") - F.col("best"))).over(w))
    top = scored.withColumn("r", F.row_number().over(w.orderBy(F.desc("score"), F.asc("category")))).where(
        F.col("r") == 1)
    return top.select("selectiondescription", F.col("category").alias("predicted_category"),
                      (F.lit(1.0) / F.col("z")).alias("probability"))


def measure_category_classifier(tables) -> DataFrame:
    """Categories for measure names that the category table lacks, learned from the mapped names.

    Every selection name used by at least one efficiency measure that is neither in the
    category table nor a fiscal-year label is classified. Returns ``selectionid,
    selectiondescription, predicted_category, probability, measures`` (efficiency measures using it).
    """
    mapping = tables["technology_summary"].select(
        "selectiondescription", F.col("visualization_measure_category").alias("category"))
    model = train_category_model(mapping)
    names = tables["selection_types"].select("selectionid", "selectiondescription").distinct()
    used = tables["efficiency_measures"].groupBy(F.col("energyefficiencymeasure").alias("selectionid")).agg(
        F.count(F.lit(1)).alias("measures"))
    known = mapping.select("selectiondescription").distinct()
    first, _ = fiscal_bounds("selectiondescription")
    unmapped = names.where(first.isNull()).join(known, "selectiondescription", "left_anti").join(used, "selectionid")
    predicted = classify_names(model, unmapped)
    return unmapped.join(predicted, "selectiondescription").select(
        "selectionid", "selectiondescription", "predicted_category", "probability", "measures")


def reading_anomaly_scores(tables, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Scores every staged reading against its meter's normal load for that hour and day kind.

    The profile is the count, mean and standard deviation per meter, weekday or weekend, and hour.
    Readings are shuffled once, by meter, day kind and hour: repeats are found and profiles are
    learned where they arrive, and a meter with a very large share of them is spread over 48 groups.
    ``z_score`` is NULL where the profile has fewer than ``MIN_PROFILE_READINGS`` values or no spread.
    """
    keys = ["cdscode", "streetaddress", "day_kind", "hour"]
    weekend = F.dayofweek(reading_day("intervalreading_starttime")).isin(1, 7)
    readings = tables["meter_readings"].select(
        *READING_COLUMNS, F.when(weekend, "weekend").when(~weekend, "weekday").alias("day_kind"),
        reading_hour("intervalreading_starttime").alias("hour"),
    ).where("day_kind IS NOT NULL AND hour IS NOT NULL AND intervalreadingenergydelivered IS NOT NULL")
    staged = readings.repartition(*keys).distinct().withColumn("kwh", F.col("intervalreadingenergydelivered").cast("double"))
    profile = Window.partitionBy(*keys)
    scored = staged.withColumns({
        "profile_readings": F.count(F.lit(1)).over(profile), "expected_kwh": F.avg("kwh").over(profile),
        "sd": F.stddev_samp("kwh").over(profile)})
    z = F.when((F.col("profile_readings") >= MIN_PROFILE_READINGS) & (F.col("sd") > 0),
               (F.col("kwh") - F.col("expected_kwh")) / F.col("sd"))
    return scored.select(
        "cdscode", "streetaddress", "intervalreading_starttime", F.col("kwh").alias("energy"),
        "expected_kwh", z.alias("z_score"), F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("is_anomaly"))
