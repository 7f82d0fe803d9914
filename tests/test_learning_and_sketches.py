"""Learned and approximate jobs: held-out accuracy, error bounds against exact answers, samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattbook.plans import learning, readings
from wattbook.sources.tables import load_tables


def test_category_classifier_held_out_accuracy(spark, data_root):
    ts = load_tables(spark, f"{data_root}/sf0.01")["technology_summary"].select(
        "selectiondescription", F.col("visualization_measure_category").alias("category")).distinct()
    names = ts.select("selectiondescription").distinct().withColumn(
        "fold", F.pmod(F.xxhash64("selectiondescription"), F.lit(5)))
    train = ts.join(names.where("fold != 0"), "selectiondescription")
    test = ts.join(names.where("fold = 0"), "selectiondescription")
    model = learning.train_category_model(train)
    pred = learning.classify_names(model, test.select("selectiondescription"))
    scored = test.join(pred, "selectiondescription").select(
        (F.col("category") == F.col("predicted_category")).cast("int").alias("hit"))
    n, hits = scored.count(), scored.agg(F.sum("hit")).collect()[0][0]
    assert n > 0
    assert hits / n >= 0.6, f"{hits}/{n}"


def test_anomaly_scores_flag_an_injected_spike(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    r = tables["meter_readings"]
    # A made-up spike at a busy meter: 1000 kWh in one interval.
    spike = r.where("cdscode = '37799999000001'").limit(1).select(
        "cdscode", "streetaddress", F.lit("03/03/2015 03:00").alias("intervalreading_starttime"),
        F.lit(1000).cast("decimal(18,3)").alias("intervalreadingenergydelivered"))
    scored = learning.reading_anomaly_scores(tables.with_tables(meter_readings=r.unionByName(spike)))
    hit = scored.where("intervalreading_starttime = '03/03/2015 03:00' AND energy = 1000").collect()
    assert hit and hit[0].is_anomaly
    assert scored.where("is_anomaly").count() < 0.01 * scored.count()


def test_approximate_quantiles_within_rank_error(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    approx = readings.approx_site_usage_quantiles(tables)
    vals = readings._site_values(tables).groupBy("cdscode").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    for row in approx.join(vals, "cdscode").collect():
        vs = row.vs
        n = len(vs)
        assert row.readings == n
        for p, got in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert ranks, "returned value must be one of the site's values"
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_approximate_distinct_meters_within_five_percent(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    approx = {r.month: r.meters for r in readings.approx_distinct_meters_by_month(tables).collect()}
    r = tables["meter_readings"].select(
        F.trunc(readings.reading_day("intervalreading_starttime"), "month").alias("m"), "cdscode", "streetaddress")
    exact = {x.m: x.n for x in r.where("m IS NOT NULL").groupBy("m").agg(
        F.count_distinct(F.struct("cdscode", "streetaddress")).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_sites_match_exact_shares(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    got = {r.cdscode: r.share_estimate for r in readings.approx_heavy_usage_sites(tables).collect()}
    s = readings._site_readings(tables).where("intervalreadingenergydelivered > 0").groupBy(
        F.col("code").alias("c")).agg(F.sum("intervalreadingenergydelivered").alias("e"))
    rows = s.collect()
    total = float(sum(x.e for x in rows))
    exact = {x.c: float(x.e) / total for x in rows}
    assert {c for c, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[c] >= 0.009 and abs(exact[c] - v) <= 0.001 for c, v in got.items())


def test_sample_is_reproducible_and_near_one_percent(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    a = readings.sampled_reading_audit(tables)
    b = readings.sampled_reading_audit(tables.with_tables(
        meter_readings=tables["meter_readings"].repartition(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = readings._staged_with_time(tables).count()
    k = a.count()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(k - 0.01 * n) <= 5 * sd
