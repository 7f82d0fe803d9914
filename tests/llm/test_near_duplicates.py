"""Fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import corpus, frame
from wattbook.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    rows = corpus()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    want = plain_groups(prints, nd.MAX_BITS)
    got = nd.near_duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(r.simhash % 2**64 == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got if r.doc_id is not None)
    kept = nd.one_per_group(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(want.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert nd.near_duplicate_groups(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("segments", [5, 7, 10])
def test_dense_and_chained_fingerprints(spark, segments):
    """Clusters in which many fingerprints share segments, and chains whose ends are far apart."""
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(40):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            values.add(at - 2**64 if at >= 2**63 else at)
    prints = {v: v % 2**64 for v in sorted(values)}
    got = {r.node: r.component for r in nd.linked_groups(spark.createDataFrame([(v,) for v in prints], "simhash bigint"), segments=segments).collect()}
    assert {v: got.get(v, v) for v in prints} == plain_groups(prints, nd.MAX_BITS)


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # Fingerprints made up for the test: the middle one is close to both ends, which are 6 bits apart.
    monkeypatch.setattr(nd, "with_fingerprint", lambda docs, text, shingle: docs.withColumn("simhash", F.col(text).cast("bigint")))
    rows = [(5, "0"), (None, "7"), (9, "63"), (7, str(1 << 40 | 0xFFFFF << 12))]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {5: 5, None: 5, 9: 5, 7: 7}


def test_ring_filter_keeps_every_close_pair(spark):
    rng = random.Random(9)
    pairs = []
    for _ in range(3000):
        a = rng.getrandbits(63)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 9)))))
    df = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        nd.within_ring_budget(F.col("a"), F.col("b")).alias("ring"), F.expr("bit_count(a ^ b)").alias("bits"))
    rows = df.collect()
    assert all(r.ring for r in rows if r.bits <= nd.MAX_BITS)
    assert any(not r.ring for r in rows)
