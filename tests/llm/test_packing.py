"""Packed documents: ids as the tokenizer gives them, every piece once, and full sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import corpus, frame
from wattbook.llm.jobs import tokenizer_file
from wattbook.llm.packing import packed_documents, packing_plan


def test_round_trip(spark):
    odd = ["It's ÀÉ e\u0301t ΑΣ İx ªº ﬁ don't 'S x<|endoftext|>y <|ENDOFTEXT|>", "a\x1cb c\x85d", "word," * 3000]
    rows = corpus() + [(3000 + i, t, "en", "a", 1) for i, t in enumerate(odd)]
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(file), Counter()
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            want[row[0], piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packed_documents(frame(spark, rows), file).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed_documents(frame(spark, rows).limit(0), file).count() == 0


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(4)
    lengths = Counter(min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000))
    plan, used = packing_plan(dict(lengths)), Counter()
    for copies, parts in plan:
        assert sum(parts) <= 2048
        for length in parts:
            used[length] += copies
    assert used == lengths
    assert sum(copies for copies, _ in plan) <= -(-sum(k * n for k, n in lengths.items()) // 2048) + 1
