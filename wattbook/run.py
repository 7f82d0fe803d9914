"""Jobs as functions of (spark, folder): each reads the programme tables from ``folder``
(``<folder>/<name>.parquet``). Reports return their DataFrame without running it; mart and staging
jobs replace their table, which ``spark.table(<name>)`` then finds, and return the stored rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wattbook.plans import (
    digests,
    energy,
    integrity,
    learning,
    lineage,
    load_shapes,
    operations,
    peers,
    programme,
    readings,
    release,
    reports,
    savings,
    schools,
    text,
    timeliness,
)
from wattbook.session import shared_dir
from wattbook.sources.tables import load_tables
from wattbook.sources.zones import TableStore, new_run_id


def on_folder(job: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job over a table mapping as a function of the session and the tables' folder."""

    @wraps(job)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return job(load_tables(spark, folder))

    return run


def mart(name: str) -> Callable[..., DataFrame]:
    """A mart job that replaces the mart's table and exports it as tab-separated files.

    Both go below ``root``, by default the cluster's shared folder."""

    def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        root = root or shared_dir(spark)
        return operations.refresh_mart(load_tables(spark, folder), TableStore(spark, f"{root}/tables"), name, f"{root}/export")

    return run


def staging(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job whose rows replace the staged readings table below ``root``."""

    @wraps(job)
    def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        store = TableStore(spark, f"{root or shared_dir(spark)}/tables")
        return operations.replace_staged(job(load_tables(spark, folder)), store, new_run_id())

    return run


funding_summary = mart("funding_summary")
measure_details = mart("measure_details")
site_master = mart("site_master")
pre_post_usage = mart("pre_post_usage")
stage_meter_readings = staging(energy.staged_readings)
xml_readings_to_stage = staging(reports.xml_readings_to_stage)
baseline_usage = on_folder(energy.baseline_usage)
follow_up_usage = on_folder(energy.follow_up_usage)
monthly_site_usage = on_folder(readings.monthly_site_usage)
daily_site_usage = on_folder(readings.daily_site_usage)
conflicting_readings = on_folder(readings.conflicting_readings)
reading_quality_report = on_folder(readings.reading_quality_report)
meter_coverage_by_fiscal_year = on_folder(readings.meter_coverage_by_fiscal_year)
reading_gaps = on_folder(readings.reading_gaps)
peak_interval_by_site_month = on_folder(readings.peak_interval_by_site_month)
hourly_load_profile = on_folder(readings.hourly_load_profile)
high_usage_hours = on_folder(readings.high_usage_hours)
site_usage_percentiles = on_folder(readings.site_usage_percentiles)
approx_site_usage_quantiles = on_folder(readings.approx_site_usage_quantiles)
approx_distinct_meters_by_month = on_folder(readings.approx_distinct_meters_by_month)
approx_heavy_usage_sites = on_folder(readings.approx_heavy_usage_sites)
sampled_reading_audit = on_folder(readings.sampled_reading_audit)
agency_funding_vs_allocation = on_folder(programme.agency_funding_vs_allocation)
measure_cost_by_category_year = on_folder(programme.measure_cost_by_category_year)
top_sites_by_measure_cost = on_folder(programme.top_sites_by_measure_cost)
site_cost_rank_within_agency = on_folder(programme.site_cost_rank_within_agency)
annual_report_history = on_folder(programme.annual_report_history)
submission_status_summary = on_folder(programme.submission_status_summary)
sites_per_assembly_district = on_folder(programme.sites_per_assembly_district)
measure_costs_by_agency = on_folder(programme.measure_costs_by_agency)
plan_final_kwh_change = on_folder(programme.plan_final_kwh_change)
approved_plans_by_fiscal_year = on_folder(programme.approved_plans_by_fiscal_year)
completion_date_validation = on_folder(integrity.completion_date_validation)
unmatched_site_codes = on_folder(integrity.unmatched_site_codes)
sites_without_readings = on_folder(integrity.sites_without_readings)
referential_integrity_report = on_folder(integrity.referential_integrity_report)
duplicate_row_report = on_folder(integrity.duplicate_row_report)
completion_window_savings = on_folder(savings.completion_window_savings)
savings_rollup_by_county = on_folder(savings.savings_rollup_by_county)
baseline_trend_forecast = on_folder(savings.baseline_trend_forecast)
reported_vs_metered_calibration = on_folder(savings.reported_vs_metered_calibration)
word_count = on_folder(text.word_count)
line_count = on_folder(text.line_count)
digest_column = on_folder(digests.digest_column)
meter_report_daily_totals = on_folder(reports.meter_report_daily_totals)
submission_lineage_roots = on_folder(lineage.submission_lineage_roots)
agency_site_components = on_folder(lineage.agency_site_components)
measure_category_classifier = on_folder(learning.measure_category_classifier)
reading_anomaly_scores = on_folder(learning.reading_anomaly_scores)
measure_category_savings = on_folder(savings.measure_category_savings)
meter_address_variants = on_folder(readings.meter_address_variants)
pre_post_savings = on_folder(energy.pre_post_savings)
site_school_matches = on_folder(schools.site_school_matches)
peer_adjusted_savings = on_folder(peers.peer_adjusted_savings)
agency_reporting_timeliness = on_folder(timeliness.agency_reporting_timeliness)
load_shape_clusters = on_folder(load_shapes.load_shape_clusters)


def mart_release_checks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace all marts below ``root`` and check their tables before they are published."""
    operations.build_marts(load_tables(spark, folder), TableStore(spark, f"{root or shared_dir(spark)}/tables"), new_run_id())
    return release.mart_release_checks(spark)
