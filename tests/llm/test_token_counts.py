"""Token counts against the tokenizer applied to each whole text."""

from __future__ import annotations

import os

import sentencepiece

from tests.llm.texts import corpus, frame
from wattbook.llm.jobs import tokenizer_file
from wattbook.llm.token_counts import safe_parts, with_token_counts

ODD = ["a  b", " a", "a ", "x" * 300, "a\n b", "▁ a ▁b", "<s> a </s>", "日本 語 の", "a \t b c", "  "]


def test_counts_equal_the_tokenizer(spark):
    rows = corpus() + [(3000 + i, t * 40, "en", "a", 1) for i, t in enumerate(ODD)]
    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in with_token_counts(frame(spark, rows), file).collect())
    want = [(r[0] or -1, len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows]
    assert got == sorted((*w, w[2] > 4096) for w in want)
    assert with_token_counts(frame(spark, rows).limit(0), os.path.abspath(file)).count() == 0


def test_parts_have_the_tokens_of_the_whole():
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for text in [t * 50 for t in ODD] + [t for _, t, *_ in corpus() if t]:
        parts = list(safe_parts(text, 40))
        assert sum(len(model.encode(p)) for p in parts) == len(model.encode(text))
