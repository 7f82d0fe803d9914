"""Utility meter reports in XML, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.schemas import METER_XML_DDL, METER_XML_ROW_TAG, schema_of


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def read_meter_xml(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per ``ns2:utilDataProp39Report`` element, in the nested reports shape.

    The schema is declared, so codes keep their leading zeros and a single day or reading is
    still a list. Text is kept exactly (surrounding spaces included); empty leaves become NULL.
    Returns the columns ``lea_customer_cdscode, lea_data, schoolsitedata, intervalblockday``.
    """
    raw = (
        spark.read.format("xml")
        .option("rowTag", METER_XML_ROW_TAG)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "PERMISSIVE")
        .schema(schema_of(METER_XML_DDL))
        .load(paths)
    )
    lea = F.col("`ns2:LEA_CustomerData`.`ns2:LEA_Data`")
    site = F.col("`ns2:SchoolSiteData`")
    days = F.col(
        "`ns2:UsageData`.`ns2:ElectricityUsageData`.`ns2:ElectricityIntervalData`"
        ".`ns2:ElectricityIntervalDataForAgreement`.`ns2:IntervalBlockDay`")

    def reading(r: Column) -> Column:
        return F.struct(
            _blank_to_null(r["ns2:IntervalReading_StartTime"]).alias("intervalreading_starttime"),
            _blank_to_null(r["ns2:IntervalReadingEnergy"]["ns2:IntervalReading_EnergyUsage"]).alias(
                "intervalreading_energyusage"),
        )

    def day(d: Column) -> Column:
        return F.struct(F.transform(d["ns2:IntervalReadings"], reading).alias("intervalreadings"))

    return raw.select(
        _blank_to_null(F.col("`ns2:LEA_Customer_CDSCode`")).alias("lea_customer_cdscode"),
        F.struct(*[_blank_to_null(lea[f"ns2:{n}"]).alias(n.lower()) for n in
                   ["LEA_StreetAddress", "LEA_City", "LEA_ZipPlus4", "LEA_CustomerName"]]).alias("lea_data"),
        F.struct(*[_blank_to_null(site[f"ns2:{n}"]).alias(n.lower()) for n in
                   ["SchoolSite_CDSCode", "SchoolSite_ZipPlus4", "SchoolSite_StreetAddress"]]).alias("schoolsitedata"),
        F.transform(days, day).alias("intervalblockday"),
    )
