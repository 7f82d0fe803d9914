"""Benchmark overlap against a direct search for every window."""

from __future__ import annotations

import random
import re

from tests.llm.texts import corpus, frame, sentence
from wattbook.llm.decontamination import decontaminate, with_benchmark_hits


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_hits(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def setup(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, n)) for i, n in enumerate([25, 10, 9, 3, 40, 12])] + [(7, None), (8, ""), (9, "..."), (None, "abc")]
    rows = [r for r in corpus() if r[0] != 2003]
    for i, (_, body) in enumerate(items[:6]):
        rows.append((5000 + i, f"Before it, {body.upper() if i % 2 else body}; and (after)", "en", "a", 1))
        rows.append((5100 + i, " ".join(body.split()[1:]), "en", "a", 1))
    return rows, items, frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")


def test_hits_match_direct_search(spark):
    rows, items, docs, benchmark = setup(spark)
    want = sorted((r[0] or -1, *plain_hits(r[1], [i for i in items if i[0] is not None])) for r in rows)
    for block_bytes in (1 << 20, 300):
        found = with_benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()
        got = sorted((r.doc_id or -1, r.overlap.n_words, sum(s.stop - s.start for s in r.overlap.spans), list(r.overlap["items"])) for r in found)
        assert got == want
    assert with_benchmark_hits(docs, benchmark.limit(0)).where("size(overlap.items) > 0").count() == 0


def test_removal_of_documents_and_spans(spark):
    rows, items, docs, benchmark = setup(spark)
    clean = [r for r in rows if not plain_hits(r[1], [i for i in items if i[0] is not None])[1]]
    assert decontaminate(docs, benchmark).count() == len(clean)
    cut = decontaminate(docs, benchmark, remove="spans")
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert cut.where("doc_id = 5000").first().text == "Before it, ; and (after)"
