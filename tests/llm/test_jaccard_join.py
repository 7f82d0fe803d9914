"""Jaccard components against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from tests.llm.texts import corpus, frame, sentence
from wattbook.llm import jaccard_join as jj


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_components(sets: dict) -> dict:
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != group[b]:
                group[a], group[b], changed = low, low, True
    return group


def test_shingle_sets_have_the_right_sizes():
    texts = ["a b c d a b c d a b c d", "", None, "A b", "a B", "a b c d e", "x\x0by\tz\nü ß  X", "a" * 300_000 + " b c d"]
    values, begins = jj.shingle_sets(pa.array(texts))
    sets = [set(values[a:b].tolist()) for a, b in zip(begins, begins[1:])]
    assert [len(s) for s in sets] == [len(plain_set(t)) for t in texts]
    assert sets[3] == sets[4] and sets[0] & sets[5]


def test_components_match_all_pairs(spark):
    rng, rows = random.Random(8), corpus()
    # Copies with more and more changes, so that many pairs lie on either side of the radius.
    base = sentence(rng, 150).split()
    for i in range(160):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(0, 7)):
            words[at] = f"w{rng.randint(0, 10 ** 6)}"
        rows.append((5000 + i, " ".join(words), "en", "a", None))
    # Texts that share a passage but not enough of it.
    rows += [(6000 + i, " ".join([*base[:40], sentence(rng, 25)]), "en", "a", None) for i in range(30)]
    sets = {r[0]: plain_set(r[1]) for r in rows if r[0] is not None}
    want = plain_components(sets)
    got = jj.jaccard_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in got if r.doc_id is not None)
    assert len(set(want.values())) < len(want) - 60


def test_links_through_a_row_without_id_and_empty_table(spark):
    words = [f"w{i}" for i in range(100)]
    other = [f"x{i}" for i in range(5)]
    chain = [" ".join(w) for w in (words, words[:95] + other, other + words[5:95] + other)]
    rows = [(1, chain[0], "en", "a", None), (None, chain[1], "en", "a", None), (3, chain[2], "en", "a", None)]
    assert {r.component_id for r in jj.jaccard_groups(frame(spark, rows)).collect()} == {1}
    assert {r.component_id for r in jj.jaccard_groups(frame(spark, rows[::2])).collect()} == {1, 3}
    assert jj.jaccard_groups(frame(spark, rows).limit(0)).count() == 0
