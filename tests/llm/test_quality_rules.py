"""Text measures against plain counts, and learned limits on a corpus with one odd source."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.texts import DOCS, corpus, frame, sentence
from wattbook.llm.quality_rules import MEASURES, with_measures, with_quality_verdict


def plain_measures(text):
    text = text or ""
    pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(pattern, text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        dup += bool(re.search(pattern, line)) and line in seen
        seen.add(line)
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_measures(spark):
    rows = corpus() + [(3000, "a b c\na b c\n\n\n \nx a b c #|& x\nA b c", "en", "a", 1), (3001, "w " * 90, "en", "a", 1)]
    got = sorted(tuple(r) for r in with_measures(frame(spark, rows)).fillna(-1, ["doc_id"]).select("doc_id", *MEASURES).collect())
    assert got == sorted((-1 if r[0] is None else r[0], *plain_measures(r[1])) for r in rows)


def test_limits_follow_language_and_source(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 100), "en", f"s{i % 3}", 1) for i in range(150)]
    rows += [(1000 + i, sentence(rng, 100).replace(" ", "# "), "en", "s1", 1) for i in range(3)]
    rows += [(2000 + i, sentence(rng, 100).replace(" ", "# "), "table", "s4", 1) for i in range(40)]
    rows += [(3000, "short", None, None, 1), (3001, None, None, None, None)]
    judged = with_quality_verdict(with_measures(spark.createDataFrame(rows, DOCS)))
    dropped = {r.doc_id for r in judged.where("NOT kept").collect()}
    assert dropped == {1000, 1001, 1002, 3000, 3001}
    assert {r.doc_id for r in judged.where("base_failed").collect()} == {3000, 3001}
    assert judged.count() == len(rows) and judged.limit(0).count() == 0
