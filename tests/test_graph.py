"""Root finding and connected components against brute-force versions."""

from __future__ import annotations

import random

from wattbook.operators.graph import bipartite_components, connected_components, find_roots


def brute_roots(parent):
    out = {}
    for n in parent:
        seen, cur, d = set(), n, 0
        while parent.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur, d = parent[cur], d + 1
        out[n] = (None, None) if parent.get(cur) is not None else (cur, d)
    return out


def test_find_roots_chains_and_cycles(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: None, 11: 10,
              20: 21, 21: 22, 22: 20, 23: 22, 30: 30}
    df = spark.createDataFrame(list(parent.items()), "node bigint, parent bigint")
    got = {r.node: (r.root, r.depth) for r in find_roots(df).collect()}
    assert got == brute_roots(parent)


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = sorted({(rng.randrange(60), f"a{rng.randrange(25)}") for _ in range(70)})
    df = spark.createDataFrame(edges, "left bigint, right string")
    got = {r.left: r.label for r in bipartite_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, a in edges:
        parent[find(("s", s))] = find(("a", a))
    groups = {}
    for s, _ in edges:
        groups.setdefault(find(("s", s)), set()).add(s)
    expected = {s: min(g) for g in groups.values() for s in g}
    assert got == expected


def test_long_chains_are_followed_to_the_end(spark):
    chain = spark.range(200).selectExpr("id AS left", "concat('a', id) AS right").unionByName(
        spark.range(1, 200).selectExpr("id AS left", "concat('a', id - 1) AS right"))
    assert {r.label for r in bipartite_components(chain).collect()} == {0}
    path = spark.range(300).selectExpr("(id * 7) % 300 AS a", "((id + 1) * 7) % 300 AS b").where("a <> 0")
    got = connected_components(path)
    assert got.count() == 300 and {r.component for r in got.collect()} == {0}


def test_agency_site_components_match_union_find(spark, data_root):
    from wattbook.plans.lineage import agency_site_components
    from wattbook.sources.tables import load_tables

    tables = load_tables(spark, f"{data_root}/odd")
    got = {r.cdscode: (r.component, r.component_sites, r.component_agencies)
           for r in agency_site_components(tables).collect()}
    si = {(r.ssid, r.schoolsitecdscode) for r in tables["site_information"].where("phase = 'general'").collect()}
    ss = {(r.ssid, r.leacdscode) for r in tables["site_summaries"].where("phase = 'general'").collect()}
    by_ssid = {}
    for ssid, lea in ss:
        by_ssid.setdefault(ssid, set()).add(lea)
    edges = set()
    for ssid, code in si:
        try:
            n = int(code.strip(" ")) if code is not None else None
        except ValueError:
            n = None
        for lea in by_ssid.get(ssid, ()):
            if n is not None and lea is not None:
                edges.add((n, lea))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, a in edges:
        parent[find(("s", s))] = find(("a", a))
    members = {}
    for s, a in edges:
        members.setdefault(find(("s", s)), set()).update({("s", s), ("a", a)})
    expected = {}
    for m in members.values():
        sites = [x[1] for x in m if x[0] == "s"]
        for s in sites:
            expected[s] = (min(sites), len(sites), sum(1 for x in m if x[0] == "a"))
    assert got == expected
