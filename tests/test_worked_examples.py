"""Worked examples of the marts on small made-up programme rows."""

from __future__ import annotations

from decimal import Decimal

from wattbook.plans import energy
from tests.helpers import tables_of


def funding_rows(training_null=False):
    g = [dict(submissionid=i, phase="general", statusid=s, aaasubmissionid=a, grantamountrequested=m)
         for i, s, a, m in [(1, 5, None, 1000.75), (2, 10, "", 2000.50), (3, 5, "1", 400), (4, 1, None, 800),
                            (5, 5, None, 300), (6, 5, " ", 50)]]
    f = [dict(submissionid=i, phase="fsa", reportingid=r, statusid=s, grantamountrequested=m)
         for i, r, s, m in [(900, 70, 5, 1000.60), (901, 71, 1, 500), (12, 72, 5, 200.30)]]
    a = [dict(submissionid=i, phase="asa", orisubmissionid=o, reportingid=r, statusid=s,
              amountrequestingforenergymanager=em, amountrequestingfortraining=None if training_null else tr,
              prop39shareestimatedtotal=p)
         for i, o, r, s, em, tr, p in [(11, 1, 51, 5, 10, 1, 100.50), (12, 1, 52, 5, 20, 2, 200),
                                       (13, 2, 51, 5, 30, 3, 300), (14, 2, 52, 5, 40, None, 400),
                                       (15, 2, 52, 5, 50, 5, 500), (16, None, 52, 5, 60, 6, 600),
                                       (17, 3, 52, 1, 70, 7, 700)]]
    return dict(
        submissions=g + f + a,
        reporting=[dict(reportingid=51, phase="asa", fiscalyear=1), dict(reportingid=52, phase="asa", fiscalyear=2)],
        selection_types=[dict(selectionid=1, selectiondescription="2013-14"),
                         dict(selectionid=2, selectiondescription="2014-15")],
        school_directory=[dict(cds_code=str(i), kind="LEA", name="x", county_code="01", county_name="c",
                               total_award_allocation=t)
                          for i, t in enumerate(["US$1,234,567.89", "US$1,000", "$5,000", "US$n/a", None])],
    )


def test_baseline_joins_totals_on_code_and_kwh_only(spark):
    subs = [dict(submissionid=i, phase="general", statusid=5, aaasubmissionid=a) for i, a in [(1, None), (5, None),
                                                                                               (2, "")]]
    ss = [dict(ssid=i * 10, phase="general", submissionid=i) for i in (1, 5, 2)]
    si = [dict(siid=100, phase="general", ssid=10, schoolsitecdscode="0101", energybillfiscalyear=1,
               kwhpurchasefromutility=5000),
          dict(siid=500, phase="general", ssid=50, schoolsitecdscode="0101", energybillfiscalyear=2,
               kwhpurchasefromutility=5000),
          dict(siid=200, phase="general", ssid=20, schoolsitecdscode="0201", energybillfiscalyear=1,
               kwhpurchasefromutility=900)]
    sel = [dict(selectionid=1, selectiondescription="2013-14"), dict(selectionid=2, selectiondescription="2014-15")]
    mr = [dict(cdscode="101", streetaddress="A", intervalreading_starttime=t, intervalreadingenergydelivered=e)
          for t, e in [("06/30/2013 23:45", 1), ("07/01/2013 00:00", 2), ("07/01/2013 00:00", 2),
                       ("07/01/2013 00:15", 2), ("06/30/2014 23:45", 8), ("07/01/2014 00:00", 16)]]
    t = tables_of(spark, submissions=subs, site_summaries=ss, site_information=si, selection_types=sel,
                  meter_readings=mr)
    got = sorted((r.cdscode, r.submissionid, r.pre_imd) for r in energy.baseline_usage(t).collect())
    # plans 1 and 5 share the site code and kWh, so each sees both totals; plan 2 fails ('' is not NULL).
    assert got == [(101, 1, Decimal("12.000")), (101, 1, Decimal("16.000")),
                   (101, 5, Decimal("12.000")), (101, 5, Decimal("16.000"))]


def _follow_up_tables(spark, repeat_site=False, readings=()):
    si = [dict(siid=80, phase="fsa", ssid=80, schoolsitecdscode="0101", kwhpurchasefromutility=4200)]
    if repeat_site:
        si = si * 2
    return tables_of(
        spark,
        submissions=[dict(submissionid=900, phase="fsa", reportingid=70, statusid=5)],
        site_summaries=[dict(ssid=80, phase="fsa", submissionid=900)],
        site_information=si,
        reporting=[dict(reportingid=70, phase="fsa", submissionid=1, completiondate="09/01/15 0:00")],
        meter_readings=[dict(cdscode="101", streetaddress="A", intervalreading_starttime=t,
                             intervalreadingenergydelivered=e) for t, e in readings],
    )


def test_follow_up_window_spans_366_days_inclusive(spark):
    readings = [("08/31/2015 23:45", 32), ("09/01/2015 00:00", 64), ("08/31/2016 23:45", 128),
                ("09/01/2016 00:00", 256)]
    got = [tuple(r) for r in energy.follow_up_usage(_follow_up_tables(spark, readings=readings)).collect()]
    assert got == [("0101", Decimal("4200.000"), Decimal("4200.000"), Decimal("192.000"), 1)]


def test_repeated_final_site_rows_keep_one_output_row(spark):
    readings = [("09/01/2015 00:00", 64)]
    got = energy.follow_up_usage(_follow_up_tables(spark, repeat_site=True, readings=readings)).collect()
    assert [(r.post_imd, r.finalreporting_submissionid) for r in got] == [(Decimal("64.000"), 1)]
