"""Rules and link trust on made-up pages."""

from __future__ import annotations

from wattbook.llm.link_trust import Rule, spread, with_url_verdict


def test_rules_and_spread_verdicts(spark):
    pages = [
        (1, "http://A.Example.NET/en/x?q", ""), (2, "https://a.example.net/de/", ""), (3, "x://b.org/fr/1#t", ""), (4, "http://mynet/", ""),
        (5, "no scheme", None), (6, None, None), (7, "http://bad.net", ""), (8, "http://c.example.com/de/1", ""), (9, "http://c.example.com/en/1", ""),
        (10, "http://farm.com/", '<a href="http://spam.net/1">x</a><a href=//SPAM.net/2>'), (11, "http://spam.net/", None), (11, "http://spam.net/", None),
    ]
    got = with_url_verdict(spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 AS host")).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(pages)
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow") and found[2][2:] == ("net/", "block")
    assert found[3] == ("b.org", "/fr/1", "org/fr/", "allow") and found[4] == ("mynet", "/", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow") and found[7] == ("bad.net", "", None, "allow")
    assert found[8][2:] == ("example.com/de/", "block") and found[9][2:] == (None, "allow")
    assert found[10][2:] == (None, "block")


def test_distrust_does_not_depend_on_other_linking_hosts(spark):
    spam, fine = '<a href="http://spam.net/">', "".join(f'<a href="http://fine{i}.com/">' for i in range(3))
    pages = [(f"http://farm{i}.com/", spam) for i in range(20)] + [("http://mostly-fine.com/", spam + fine), ("http://spam.net/", None)]
    got = with_url_verdict(spark.createDataFrame(pages, "url string, html string"), [Rule("block", "spam.net", "/")]).collect()
    assert {r.host for r in got if r.verdict == "allow"} == {"mostly-fine.com"}


def test_trusted_hosts_count_alike_whatever_their_links(spark):
    spam = '<a href="http://spam.net/">'
    pages = [("http://spam.net/", None), ("http://unknown.com/", spam)]
    for size in (1, 2, 50):
        targets = [f"http://site{i}.of{size}.com/" for i in range(size)]
        pages += [(f"http://hub{size}.org/", "".join(f'<a href="{t}">' for t in targets))] + [(t, spam) for t in targets]
    rules = [Rule("block", "spam.net", "/"), Rule("allow", "org", "/")]
    got = with_url_verdict(spark.createDataFrame(pages, "url string, html string"), rules)
    assert {r.host for r in got.where("verdict = 'block'").collect()} == {"spam.net", "unknown.com"}
    assert with_url_verdict(got.select("url", "html").limit(0)).count() == 0


def test_scores_match_power_iteration(spark):
    links, seeds = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2)], [1.0, 0.0, 0.5, 0.0]
    score = list(seeds)
    for _ in range(200):
        score = [0.15 * s + 0.85 * sum(score[a] / sum(y == b for _, y in links) for a, b in links if b == i) for i, s in enumerate(seeds)]
    got = spread(spark.createDataFrame([(str(i), s) for i, s in enumerate(seeds)], "host string, seed double"),
                 spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string"))
    assert all(abs(r.score - score[int(r.host)]) < 1e-3 for r in got.collect())
