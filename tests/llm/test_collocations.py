"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.texts import DOCS
from wattbook.llm import collocations as co
from wattbook.llm.words import word_places


def plain_collocations(rows, least, top):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        found = sorted(found)[:top]
        result += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(found, 1)]
    return sorted(result)


def test_collocations_match_plain_counts(spark):
    rng, rows = random.Random(6), []
    words = ["the", "of", "New", "york", "é", "a b", "x-1", "to", "be", "or", "not", "\x01"]
    for i in range(150):
        parts = [rng.choice([*words, "to be or not", "New York", "in the end.", "q\tq", "!", "\n"]) for _ in range(rng.randint(0, 60))]
        rows.append((i, rng.choice([" ", "  "]).join(parts), rng.choice(["en", "de", "und", None]), "a", None))
    rows += [rows[3], (900, None, "en", "a", None), (901, "", "fr", "a", None), (902, "so long " * 20_000, "en", None, None)]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS phrase", "1 AS n", "2 AS rank")
    want = plain_collocations(rows, 30, 40)
    assert len({r[0] for r in want}) == 3 and any(r[2].count(" ") == 3 for r in want)
    for trie_phrases in (co.TRIE_PHRASES, 20):
        got = co.top_collocations(df.repartition(4), top=40, trie_phrases=trie_phrases).collect()
        assert sorted(map(tuple, got)) == want
    assert co.top_collocations(df.limit(0)).count() == 0


def test_trie_counts_every_phrase():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    hubs = [f"w0 {w}" for w in words]  # one word before all others
    phrases = sorted({*hubs, *(" ".join(rng.choices(words[:60], k=rng.randint(2, 4))) for _ in range(3000))})
    text = [" ".join(rng.choices(words[:60], k=5000)), " . ".join(hubs), "w1"]
    places = word_places(pa.array(text), co.SEPARATORS, co.SPACES)
    seen = Counter(" ".join(w[i:i + k]) for t in text for w in [p.split() for p in t.split(".")] for w in [w] for k in (2, 3, 4) for i in range(len(w) - k + 1))
    assert co.PhraseTrie(pa.array(phrases)).count(places).tolist() == [seen[p] for p in phrases]
    assert np.array_equal(co.PhraseTrie(pa.array([], pa.string())).count(places), [])


def test_texts_are_read_once_however_many_phrases_there_are(spark):
    rows = [(i, "to be or not to be", "en", "a", None) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS).select("lang", "text").coalesce(1)
    phrases = spark.createDataFrame([("en", p) for p in ("to be", "be or", "or not", "not to", "be or not")], "lang string, phrase string")
    singles = spark.createDataFrame([("en", p) for p in ("to", "be", "or", "not")], "lang string, phrase string")
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    table = co.phrase_table(singles.unionByName(phrases))
    got = co.phrase_counts(docs.mapInArrow(read, docs.schema), phrases, table, trie_phrases=2).collect()
    assert {r.phrase: r.n for r in got} == {"to be": 80, "be or": 40, "or not": 40, "not to": 40, "be or not": 40}
    assert reads.value == len(rows)
