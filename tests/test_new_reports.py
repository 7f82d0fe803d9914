"""School matches, peer-adjusted savings, load shapes, timeliness and release checks on small tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.helpers import tables_of
from wattbook.operators.meters import distinct_readings
from wattbook.plans import load_shapes, release, schools
from wattbook.plans.peers import peer_adjusted_savings
from wattbook.plans.timeliness import agency_reporting_timeliness
from wattbook.sources.tables import load_tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_sites_match_as_in_a_comparison_with_every_school(spark):
    rng = random.Random(2)
    words = ["Oak", "Élan", "High", "School", "North", "Elementary", "Park"]
    code = lambda agency, n: f"{agency:07d}{n:07d}"
    directory = [{"cds_code": code(a, n), "kind": "School", "name": " ".join(rng.choices(words, k=rng.randint(1, 4)))} for a in (100001, 1900002) for n in range(1, 16)]
    directory += [{"cds_code": code(100001, 0), "kind": "LEA", "name": "Oak"}, {"cds_code": code(100001, 99), "kind": "School", "name": " "}]
    sites, summaries = [], []
    for i in range(80):
        name = rng.choice(directory[:30])["name"]
        at = rng.randrange(len(name))
        name = rng.choice([name, name[:at] + rng.choice("xyz") + name[at + 1:], f"  {name.upper()} ", name.replace(" ", "\t "), "", None])
        school = rng.choice([None, "0", " 1000010000003 ", code(1900002, 7), "abc"])
        sites.append({"siid": i, "phase": "general", "ssid": i, "schoolsitecdscode": school, "schoolsitename": name})
        summaries.append({"ssid": i, "phase": "general", "leacdscode": rng.choice([code(100001, 0), code(1900002, 0), "19000", None])})
    sites += [sites[0], {"siid": 500, "phase": "fsa", "ssid": 1}]
    found = schools.site_school_matches(tables_of(spark, site_information=sites, site_summaries=summaries + summaries[:1], school_directory=directory)).collect()

    plain = lambda n: " ".join((n or "").lower().split())
    number = lambda c: int(c) if c and c.strip().isdigit() else None
    want, only = [], [d for d in directory if d["kind"] == "School"]
    for site, summary in zip(sites, summaries):
        coded = [d["cds_code"] for d in only if number(d["cds_code"]) == number(site["schoolsitecdscode"])]
        agency, name = (summary["leacdscode"] or "")[:7], plain(site["schoolsitename"])
        near = [(edits(name, plain(d["name"])), d["cds_code"]) for d in only if len(agency) == 7 and d["cds_code"].startswith(agency) and name and plain(d["name"])
                and 5 * edits(name, plain(d["name"])) <= max(len(name), len(plain(d["name"])))]
        want.append((site["siid"], min(coded), "code", None) if coded else (site["siid"], min(near)[1], "name", min(near)[0]) if near else (site["siid"], None, "none", None))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r.matched_by for r in found} == {"code", "name", "none"} and any(r.distance for r in found)


def reading(code, day, kwh, hour=8):
    return {"cdscode": str(code), "streetaddress": "a", "intervalreading_starttime": f"{day:%m/%d/%Y} {hour:02d}:00", "intervalreadingenergydelivered": kwh}


def test_savings_are_corrected_by_the_peers_change(spark):
    done, site, peer, far = dt.date(2016, 7, 1), 19000000000001, 19000000000002, 38000000000001
    days = lambda start, stop: [done + dt.timedelta(d) for d in range(start, stop)]
    # The site falls from 100 to 60 a day, its only peer from 50 to 40; another county does not count.
    readings = [reading(site, d, 100) for d in days(-400, 0)] + [reading(site, d, 60) for d in days(0, 30)]
    readings += [reading(peer, d, 50) for d in days(-3, 0)] + [reading(peer, d, 40) for d in days(200, 500)] + [reading(far, d, 7) for d in days(-9, 9)]
    tables = tables_of(
        spark, meter_readings=readings,
        site_information=[{"siid": i, "phase": "fsa", "ssid": i, "schoolsitecdscode": str(c)} for i, c in ((1, site), (2, far))],
        site_summaries=[{"ssid": i, "phase": "fsa", "submissionid": i} for i in (1, 2)],
        submissions=[{"submissionid": i, "phase": "fsa", "reportingid": i, "statusid": 5} for i in (1, 2)],
        reporting=[{"reportingid": i, "phase": "fsa", "submissionid": i, "completiondate": "07/01/2016", "statusid": 5} for i in (1, 2)])
    found = {r.cdscode: r for r in peer_adjusted_savings(tables).collect()}
    r = found[site]
    assert (r.before_kwh, r.after_kwh, r.peer_before_kwh, r.peer_after_kwh) == (100, 60, 50, 40)
    assert math.isclose(r.adjusted_saving_pct, 0.25)
    assert (found[far].before_kwh, found[far].peer_before_kwh, found[far].adjusted_saving_pct) == (7, None, None)


def test_timeliness_by_hand(spark):
    change = lambda phase, i, status, day: {"changeid": i * 10 + status, "phase": phase, "submissionid": i, "statusid": status, "changedon": f"{day} 10:00"}
    tables = tables_of(
        spark,
        submissions=[{"phase": "general", "submissionid": 1, "statusid": 5}, {"phase": "general", "submissionid": 2, "statusid": 10, "aaasubmissionid": ""},
                     {"phase": "general", "submissionid": 3, "statusid": 5}, {"phase": "asa", "submissionid": 11, "orisubmissionid": 1},
                     {"phase": "asa", "submissionid": 12, "orisubmissionid": 1}, {"phase": "asa", "submissionid": 13, "orisubmissionid": 1},
                     {"phase": "fsa", "submissionid": 11, "reportingid": 7}],
        reporting=[{"phase": "fsa", "reportingid": 7, "submissionid": 1}],
        site_summaries=[{"ssid": i, "phase": "general", "submissionid": i, "leacdscode": "A"} for i in (1, 2, 3)],
        status_changes=[change("general", 1, 1, "01/01/2015"), change("general", 1, 5, "03/01/2015"), change("general", 1, 4, "02/30/2014"),
                        change("general", 1, 10, "02/01/2015"), change("general", 2, 10, "01/05/2015"), change("general", 3, 1, "01/05/2015"),
                        change("asa", 11, 1, "01/22/2015"), change("asa", 12, 1, "02/11/2015"), change("asa", 13, 1, "bad"), change("fsa", 11, 5, "03/03/2015")])
    assert [tuple(r) for r in agency_reporting_timeliness(tables).collect()] == [("A", 2, 1, -10.0, 20.0, 30.0)]


def test_load_shapes_are_settled_groups(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01")
    found = {r.cdscode: r for r in load_shapes.load_shape_clusters(tables).collect()}
    profiles = {}
    for r in distinct_readings(tables["meter_readings"]).collect():
        code, time = (r.cdscode or "").strip(), r.intervalreading_starttime
        try:
            dt.datetime.strptime(time[:10], "%m/%d/%Y")
            hour = int(time[11:13])
        except ValueError:
            continue
        if code.isdigit() and r.intervalreadingenergydelivered is not None and 0 <= hour < 24:
            profiles.setdefault(int(code), [0.0] * 24)[hour] += float(r.intervalreadingenergydelivered)
    profiles = {c: [x / sum(p) for x in p] for c, p in profiles.items() if sum(p) > 0}
    assert set(found) == set(profiles)
    members = {}
    for code, r in found.items():
        members.setdefault(r.cluster, []).append(profiles[code])
    assert sorted(members) == list(range(load_shapes.CLUSTERS))
    means = {c: [sum(x) / len(x) for x in zip(*m)] for c, m in members.items()}
    away = [min(means, key=lambda c: math.dist(means[c], profiles[code])) != r.cluster for code, r in found.items()]
    assert sum(away) <= 0.01 * len(away)
    assert all(math.isclose(r.distance, math.dist(means[r.cluster], profiles[code]), abs_tol=1e-6) for code, r in found.items())
    assert all(r.cluster == found[r.cdscode].cluster for r in load_shapes.load_shape_clusters(tables).collect())
    assert load_shapes.load_shape_clusters(tables_of(spark)).count() == 0
