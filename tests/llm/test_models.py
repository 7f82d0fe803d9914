"""Held-out accuracy of the quality model, and exact word scores and slopes of the language model."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tests.llm.texts import corpus, frame, sentence
from wattbook.llm import language_model as lm
from wattbook.llm.jobs import tokenizer_file
from wattbook.llm.quality_model import fit, train, with_quality_score


def test_quality_on_unseen_texts(spark):
    rng = random.Random(6)
    texts = [(i, sentence(rng, 60) if i % 2 else " ".join(w + "##" for w in sentence(rng, 60).split())) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    model = train(docs, labels)
    scored = with_quality_score(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in scored) >= 195
    odd = with_quality_score(frame(spark, corpus()), model).collect()
    assert len(odd) == len(corpus()) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in with_quality_score(docs, train(docs, labels.limit(0))).collect()} == {0.5}


def test_scoring_more_texts_takes_no_more_memory():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(f"w{k}" for k in rng.integers(0, 10**6, 300)) for _ in range(4000)])
    model = fit(texts[:40], [0, 1] * 20, epochs=1)

    def peak(n: int) -> int:
        tracemalloc.start()
        assert len(model.score(texts[:n])) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(4000) < 1.5 * peak(500)


def test_word_model_and_scores(spark):
    rows = corpus()
    file = tokenizer_file("piece_bpe_32k.model")
    docs = frame(spark, rows)
    got = lm.with_language_scores(docs, docs.where("doc_id % 3 <> 0"), file).collect()
    tokens = lambda t: [*(w.decode() for w in (t or "").encode().lower().split()), lm.END]
    counts = Counter(w for r in rows if r[0] is not None and r[0] % 3 for w in tokens(r[1]))
    total = sum(counts.values())
    want = sorted((r[0] or -1, len(tokens(r[1])), sum(counts[w] > 0 for w in tokens(r[1])),
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(r[1])), 3)) for r in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)


def subwords_and_proto():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    return lm.Subwords(proto), proto


def test_network_learns_from_every_text(spark):
    subwords, proto = subwords_and_proto()
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 40)) for _ in range(90)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    ids, begins = subwords.of_texts(pa.array(texts))
    stored = lm.encoded(docs, proto).collect()
    assert [bytes(r.ids) for r in stored] == [ids[a:b].tobytes() for a, b in zip(begins, begins[1:])]
    assert {r.turn for r in stored} == set(range(lm.ROUNDS))
    model = lm.train_attention(docs, lm.word_counts(docs), proto)
    # A round is the average of what its parts learn, by their tokens; here every partition is a part.
    divided = lm.encoded(docs.repartitionByRange(2, F.length("text")), proto)
    found = divided.withColumn("part", F.spark_partition_id()).toArrow()
    parts = [lm.joined(found.filter(pc.equal(found["part"], n))["ids"].combine_chunks()) for n in range(2)]
    alone = [lm.learned(model, *part, subwords.end_id, 0.01).weights for part in parts]
    together = lm.learned_together(divided, model, 0.01, subwords.end_id).weights
    for name in lm.FITTED:
        mean = np.average([w[name] for w in alone], axis=0, weights=[len(part) + len(begins) - 1 for part, begins in parts])
        assert np.allclose(together[name], mean, atol=1e-4) and not np.allclose(alone[0][name], alone[1][name], atol=1e-3)
    assert lm.learned_together(lm.encoded(docs.limit(0), proto), model, 0.01, subwords.end_id) is model


def test_slopes_and_single_scoring(spark):
    subwords, proto = subwords_and_proto()
    texts = [t for _, t, *_ in corpus(n=20) if t][:15]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.train_attention(docs, lm.word_counts(docs), proto)
    ids, begins = subwords.of_texts(pa.array(texts))
    rows, targets, _ = model.windows(ids, begins, subwords.end_id)
    expected = np.concatenate([[*ids[a:b], subwords.end_id] for a, b in zip(begins, begins[1:])])
    assert (targets[targets >= 0] == expected).all()
    assert len(model.token_scores(ids, begins, subwords.end_id)) == len(expected)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        logits, known = model.forward(rows[:4])[-1], targets[:4].ravel() >= 0
        chosen = logits[np.arange(len(logits)), model.class_of[np.maximum(targets[:4].ravel(), 0)]]
        return ((np.log(np.exp(logits).sum(1)) - chosen) * known).sum() / known.sum()

    slopes = lm.gradient(model, rows[:4], targets[:4])
    assert set(slopes) == set(lm.FITTED)
    for name, at in (("match", (1, 2)), ("context", (3, 4)), ("place", (5, 6))):
        weight, before = model.weights[name], model.weights[name][at]
        weight[at] = before + 1e-4
        high = loss()
        weight[at] = before - 1e-4
        assert abs((high - loss()) / 2e-4 - slopes[name][at]) < 1e-5
        weight[at] = before
