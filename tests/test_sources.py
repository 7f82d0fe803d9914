"""Round trips through tab-separated files, XML reading, and the versioned table store."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from wattbook.plans import digests
from wattbook.plans.reports import flatten_meter_reports
from wattbook.sources.xml import read_meter_xml
from wattbook.sources.zones import TableStore


# A made-up utility report for the test (codes, address and readings are invented).
XML = (
    '<ns2:utilDataProp39Report xmlns:ns2="urn:test">'
    "<ns2:LEA_Customer_CDSCode>0123</ns2:LEA_Customer_CDSCode>"
    "<ns2:LEA_CustomerData><ns2:LEA_Data><ns2:LEA_StreetAddress> 1 Main &amp; Co </ns2:LEA_StreetAddress>"
    "<ns2:LEA_City></ns2:LEA_City></ns2:LEA_Data></ns2:LEA_CustomerData>"
    "<ns2:SchoolSiteData><ns2:SchoolSite_CDSCode>0456</ns2:SchoolSite_CDSCode></ns2:SchoolSiteData>"
    "<ns2:UsageData><ns2:ElectricityUsageData><ns2:ElectricityIntervalData><ns2:ElectricityIntervalDataForAgreement>"
    "{days}"
    "</ns2:ElectricityIntervalDataForAgreement></ns2:ElectricityIntervalData></ns2:ElectricityUsageData></ns2:UsageData>"
    "</ns2:utilDataProp39Report>"
)


def _reading(start, energy):
    return (f"<ns2:IntervalReadings><ns2:IntervalReading_StartTime>{start}</ns2:IntervalReading_StartTime>"
            f"<ns2:IntervalReadingEnergy><ns2:IntervalReading_EnergyUsage>{energy}</ns2:IntervalReading_EnergyUsage>"
            "</ns2:IntervalReadingEnergy></ns2:IntervalReadings>")


def test_meter_xml_reports_flatten_with_declared_schema(spark, scratch):
    import os

    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    two_days = "".join(f"<ns2:IntervalBlockDay>{_reading(t, '1.500') + _reading(t + 900, '')}</ns2:IntervalBlockDay>"
                       for t in (1419811200, 1419897600))
    one = f"<ns2:IntervalBlockDay>{_reading('', '2.000')}</ns2:IntervalBlockDay>"
    for name, days in [("a", two_days), ("b", one), ("c", "")]:
        with open(f"{folder}/{name}.xml", "w") as fh:
            fh.write(XML.format(days=days))
    flat = flatten_meter_reports(read_meter_xml(spark, f"{folder}/*.xml"))
    rows = flat.collect()
    assert len(rows) == 5
    assert {r.lea_customer_cdscode for r in rows} == {"0123"}
    assert {r.schoolsite_cdscode for r in rows} == {"0456"}
    assert {r.lea_streetaddress for r in rows} == {" 1 Main & Co "}
    assert {r.lea_city for r in rows} == {None}
    assert sorted(r.intervalreading_starttime or "" for r in rows)[:2] == ["", "2014-12-29 00:00:00"]
    assert sum(r.intervalreading_energyusage is None for r in rows) == 2


def test_table_store_versions_and_resume(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store.write("t", df, "r1")
    assert store.is_committed("t", "r1")
    store.write("t", df.where("id < 3"), "r2")
    assert store.read("t").count() == 3
    assert store.read("t", "r1").count() == 5
    assert store.committed_versions("t") == ["r1", "r2"]


def test_digests_are_computed_by_all_cores(spark):
    customers = spark.createDataFrame([(i, f"name {i}") for i in range(100)], "c_custkey bigint, c_name string").coalesce(1)
    digested = digests.digest_column({"customer": customers})
    cores = spark.sparkContext.defaultParallelism
    assert digested.rdd.getNumPartitions() >= cores
    assert digests.reconcile_digests(customers, digested.withColumnRenamed("digest", "stored")).where("matches").count() == 100


def test_a_named_version_may_have_other_columns(spark, scratch):
    store, name = TableStore(spark, scratch), f"named_{uuid.uuid4().hex[:8]}"
    for run_id, rows in (("r1", spark.range(3)), ("r2", spark.range(2).selectExpr("id", "'x' AS more"))):
        store.write(name, rows, run_id)
        store.name_version(name, run_id)
        assert sorted(spark.table(name).collect()) == sorted(rows.collect())
    assert store.read(name, "r1").count() == 3  # its files are still there
