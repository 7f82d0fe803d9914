"""Declared schemas of the programme extracts, the meter XML and the audit log.

Ids are BIGINT, money DECIMAL(18,2), energy DECIMAL(18,3); everything else is text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
KWH = "decimal(18,3)"

INPUT_DDL = {
    "submissions": (
        "submissionid bigint, phase string, statusid bigint, aaasubmissionid string, "
        "grantamountrequested decimal(18,2), orisubmissionid bigint, reportingid bigint, "
        "amountrequestingforenergymanager decimal(18,2), amountrequestingfortraining decimal(18,2), "
        "prop39shareestimatedtotal decimal(18,2)"
    ),
    "reporting": (
        "reportingid bigint, phase string, submissionid bigint, fiscalyear bigint, "
        "completiondate string, statusid bigint"
    ),
    "site_summaries": "ssid bigint, phase string, submissionid bigint, leacdscode string",
    "site_information": (
        "siid bigint, phase string, ssid bigint, schoolsitecdscode string, energybillfiscalyear bigint, "
        "kwhpurchasefromutility decimal(18,3), totalannualelectricusekwh decimal(18,3), "
        "localeducationagencyleaname string, schoolsitename string, schoolsitemailingaddress string, "
        "city string, zipcode string, estimatedprojectstartdate string, "
        "proposition39sharetobeusedformeasureimplementation decimal(18,2)"
    ),
    "efficiency_measures": "emid bigint, siid bigint, energyefficiencymeasure bigint, measurecost decimal(18,2)",
    "solar_measures": "pvid bigint, phase string, siid bigint, measurecost decimal(18,2)",
    "site_districts": "sdid bigint, siid bigint, districtid bigint, districtnumber bigint",
    "school_directory": (
        "cds_code string, kind string, name string, county_code string, county_name string, "
        "lea_type string, tier string, state_name string, latitude double, longitude double, "
        "total_award_allocation string"
    ),
    "meter_readings": (
        "cdscode string, streetaddress string, intervalreading_starttime string, "
        "intervalreadingenergydelivered decimal(18,3)"
    ),
    "meter_reports": (
        "report_file string, lea_customer_cdscode string, "
        "lea_data struct<lea_streetaddress: string, lea_city: string, lea_zipplus4: string, lea_customername: string>, "
        "schoolsitedata struct<schoolsite_cdscode: string, schoolsite_zipplus4: string, schoolsite_streetaddress: string>, "
        "intervalblockday array<struct<intervalreadings: array<struct<intervalreading_starttime: string, "
        "intervalreading_energyusage: string>>>>"
    ),
    "status_changes": "changeid bigint, phase string, submissionid bigint, statusid bigint, changedon string",
    "selection_types": "selectionid bigint, selectiondescription string",
    "technology_summary": "selectiondescription string, visualization_measure_category string",
}

# The extracts that exist as flat tables and can travel through tab-separated files.
FLAT_TABLES = [name for name in INPUT_DDL if name not in ("meter_reports", "status_changes")]

STAGED_READINGS_DDL = (
    "cdscode string, streetaddress string, starttimedaily date, starttimemonthly date, "
    "intervalreadingenergydelivered decimal(18,3)"
)

AUDIT_DDL = "source string, destination string, size bigint, row_count bigint, time timestamp"

# Meter XML as the utility sends it: every tag carries the ns2: prefix, and repeated
# elements are declared as arrays so that a single day or reading is still a list.
METER_XML_DDL = (
    "`ns2:LEA_Customer_CDSCode` string, "
    "`ns2:LEA_CustomerData` struct<`ns2:LEA_Data`: struct<`ns2:LEA_StreetAddress`: string, "
    "`ns2:LEA_City`: string, `ns2:LEA_ZipPlus4`: string, `ns2:LEA_CustomerName`: string>>, "
    "`ns2:SchoolSiteData` struct<`ns2:SchoolSite_CDSCode`: string, `ns2:SchoolSite_ZipPlus4`: string, "
    "`ns2:SchoolSite_StreetAddress`: string>, "
    "`ns2:UsageData` struct<`ns2:ElectricityUsageData`: struct<`ns2:ElectricityIntervalData`: "
    "struct<`ns2:ElectricityIntervalDataForAgreement`: struct<`ns2:IntervalBlockDay`: "
    "array<struct<`ns2:IntervalReadings`: array<struct<`ns2:IntervalReading_StartTime`: string, "
    "`ns2:IntervalReadingEnergy`: struct<`ns2:IntervalReading_EnergyUsage`: string>>>>>>>>>"
)

METER_XML_ROW_TAG = "ns2:utilDataProp39Report"

# Output columns of each job, in order, with their types.
OUTPUT_DDL = {
    "funding_summary": "amount_spent string, amount_approved string, amount_allocated string",
    "measure_details": (
        "siid bigint, statusid bigint, submissionid bigint, ssid bigint, localeducationagencyleaname "
        "string, schoolsitename string, schoolsitemailingaddress string, city string, zipcode string, "
        "schoolsitecdscode string, estimatedprojectstartdate string, "
        "proposition39sharetobeusedformeasureimplementation decimal(18,2), leacdscode string, county_code "
        "string, county_name string, lea_code_cds string, lea_type string, tier string, state_name "
        "string, school_name string, latitude double, longitude double, school_cds_code string, "
        "hvac_measure bigint, lighting_measure bigint, hvac_lighting_control_measure bigint, "
        "other_ee_measure bigint, comm_rcomm_measure bigint, hvac_measurecost decimal(28,2), "
        "lighting_measurecost decimal(28,2), hvac_lighting_control_measurecost decimal(28,2), "
        "other_ee_measurecost decimal(28,2), comm_rcomm_measurecost decimal(28,2), photovoltaic_measure "
        "bigint, photovoltaic_measurecost decimal(28,2)"
    ),
    "site_master": (
        "siid bigint, assembly string, senate string, congress string, assemblynumber bigint, "
        "senatenumber bigint"
    ),
    "stage_meter_readings": (
        "cdscode string, streetaddress string, starttimedaily date, starttimemonthly date, "
        "intervalreadingenergydelivered decimal(18,3)"
    ),
    "baseline_usage": "cdscode bigint, pre_peps decimal(18,3), submissionid bigint, pre_imd decimal(38,3)",
    "follow_up_usage": (
        "schoolsitecdscode string, kwhpurchasefromutility decimal(18,3), post_peps decimal(18,3), "
        "post_imd decimal(38,3), finalreporting_submissionid bigint"
    ),
    "pre_post_usage": (
        "cdscode bigint, pre_peps decimal(18,3), pre_imd decimal(38,3), post_peps decimal(18,3), post_imd "
        "decimal(38,3)"
    ),
    "monthly_site_usage": "cdscode string, streetaddress string, month date, energy decimal(28,3), readings bigint",
    "daily_site_usage": "cdscode string, streetaddress string, day date, energy decimal(28,3), readings bigint",
    "conflicting_readings": (
        "cdscode string, streetaddress string, intervalreading_starttime string, n_values bigint, "
        "min_energy decimal(18,3), max_energy decimal(18,3)"
    ),
    "reading_quality_report": (
        "cdscode string, rows bigint, exact_repeats bigint, conflicting_intervals bigint, bad_times "
        "bigint, null_energy bigint, negative_energy bigint"
    ),
    "meter_coverage_by_fiscal_year": "cdscode string, streetaddress string, fiscal_year int, intervals bigint, days bigint",
    "reading_gaps": (
        "cdscode string, streetaddress string, gap_start timestamp_ntz, gap_end timestamp_ntz, gap_hours "
        "double"
    ),
    "peak_interval_by_site_month": "cdscode bigint, month date, peak_energy decimal(18,3), peak_start timestamp_ntz",
    "hourly_load_profile": "cdscode bigint, day_kind string, hour int, mean_kwh double, hours bigint",
    "high_usage_hours": "cdscode bigint, streetaddress string, hour_start timestamp_ntz, kwh decimal(28,3)",
    "site_usage_percentiles": "cdscode bigint, readings bigint, p50 double, p95 double",
    "approx_site_usage_quantiles": "cdscode bigint, readings bigint, p50 decimal(18,3), p95 decimal(18,3)",
    "approx_distinct_meters_by_month": "month date, meters bigint",
    "approx_heavy_usage_sites": "cdscode bigint, share_estimate double",
    "sampled_reading_audit": (
        "cdscode string, streetaddress string, starttimedaily date, starttimemonthly date, "
        "intervalreadingenergydelivered decimal(18,3)"
    ),
    "agency_funding_vs_allocation": (
        "lea_code string, name string, allocation decimal(28,2), approved_plans bigint, requested "
        "decimal(28,2), requested_share double"
    ),
    "measure_cost_by_category_year": "category string, fiscal_year string, measures bigint, cost decimal(28,2)",
    "top_sites_by_measure_cost": "rank int, siid bigint, total_cost decimal(28,2), measures bigint",
    "site_cost_rank_within_agency": "siid bigint, leacdscode string, total_cost decimal(28,2), cost_rank int, agency_share double",
    "annual_report_history": (
        "orisubmissionid bigint, submissionid bigint, fiscalyear bigint, fiscal_label string, amount "
        "decimal(28,2), report_number int, running_amount decimal(38,2)"
    ),
    "submission_status_summary": (
        "phase string, statusid bigint, submissions bigint, requested decimal(28,2), annual_amount "
        "decimal(38,2)"
    ),
    "sites_per_assembly_district": "districtnumber bigint, sites bigint, measure_cost decimal(28,2)",
    "measure_costs_by_agency": "leacdscode string, sites bigint, efficiency_cost decimal(28,2), solar_cost decimal(28,2)",
    "plan_final_kwh_change": (
        "plan_submissionid bigint, cdscode bigint, plan_kwh decimal(18,3), final_kwh decimal(18,3), "
        "change_pct double"
    ),
    "approved_plans_by_fiscal_year": "fiscal_year string, plans bigint, sites bigint, requested decimal(28,2)",
    "completion_date_validation": "reportingid bigint, completiondate string, completion_day date, status string",
    "unmatched_site_codes": "schoolsitecdscode string, sites bigint, match string",
    "sites_without_readings": "siid bigint, schoolsitecdscode string",
    "referential_integrity_report": "relation string, child_rows bigint, null_keys bigint, orphan_rows bigint",
    "duplicate_row_report": "table_name string, rows bigint, distinct_rows bigint, repeated_rows bigint",
    "completion_window_savings": (
        "cdscode bigint, completion_day date, pre_kwh decimal(38,3), post_kwh decimal(38,3), saving "
        "decimal(38,3), saving_pct double"
    ),
    "savings_rollup_by_county": (
        "county_code string, lea_code string, completions bigint, pre_kwh decimal(38,3), post_kwh "
        "decimal(38,3), saving decimal(38,3), saving_pct double"
    ),
    "baseline_trend_forecast": (
        "cdscode bigint, completion_day date, month date, expected_kwh double, actual_kwh decimal(28,3), "
        "avoided_kwh double"
    ),
    "reported_vs_metered_calibration": "points bigint, slope double, intercept double, r2 double",
    "word_count": "word string, count bigint",
    "line_count": "lines bigint",
    "digest_column": "c_custkey bigint, digest string",
    "meter_report_daily_totals": "schoolsite_cdscode string, day date, readings bigint, energy decimal(38,3)",
    "xml_readings_to_stage": (
        "cdscode string, streetaddress string, starttimedaily date, starttimemonthly date, "
        "intervalreadingenergydelivered decimal(18,3)"
    ),
    "submission_lineage_roots": "submissionid bigint, root_submissionid bigint, depth int",
    "agency_site_components": "cdscode bigint, component bigint, component_sites bigint, component_agencies bigint",
    "measure_category_classifier": (
        "selectionid bigint, selectiondescription string, predicted_category string, probability double, "
        "measures bigint"
    ),
    "reading_anomaly_scores": (
        "cdscode string, streetaddress string, intervalreading_starttime string, energy double, "
        "expected_kwh double, z_score double, is_anomaly boolean"
    ),
    "measure_category_savings": (
        "category string, completions bigint, sites bigint, pre_kwh decimal(38,3), post_kwh "
        "decimal(38,3), saving decimal(38,3), saving_pct double"
    ),
    "meter_address_variants": (
        "cdscode string, address string, variants bigint, first_variant string, last_variant string, "
        "readings bigint"
    ),
    "site_school_matches": "siid bigint, cds_code string, matched_by string, distance int",
    "peer_adjusted_savings": (
        "cdscode bigint, completion_day date, before_kwh double, after_kwh double, peer_before_kwh double, "
        "peer_after_kwh double, adjusted_saving_pct double"
    ),
    "agency_reporting_timeliness": (
        "leacdscode string, plans bigint, silent_plans bigint, first_annual_days double, annual_gap_days double, "
        "final_days double"
    ),
    "load_shape_clusters": "cdscode bigint, cluster int, distance double",
    "pre_post_savings": (
        "cdscode bigint, pre_peps decimal(18,3), post_peps decimal(18,3), pre_imd decimal(38,3), post_imd "
        "decimal(38,3), metered_saving decimal(38,3), metered_saving_pct double, reported_saving "
        "decimal(19,3)"
    ),
}


def schema_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def input_schema(name: str) -> StructType:
    return schema_of(INPUT_DDL[name])
