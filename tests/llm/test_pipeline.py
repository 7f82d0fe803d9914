"""The five stages from documents to packed sequences, on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import DOCS, sentence


def write_tables(spark, folder, documents, labels, benchmark):
    docs = spark.createDataFrame(documents, DOCS).selectExpr("*", "'x' AS score", "1 AS simhash", "'y' AS kept")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch):
    rng = random.Random(12)
    good = {i: sentence(rng, rng.randint(100, 300)) for i in range(240)}
    good[7] = sentence(rng, 5000)
    bad = {1000 + i: " ".join(w + "##" for w in sentence(rng, 150).split()) for i in range(120)}
    passage = " ".join(good[11].split()[20:35])
    copies = {2000: good[3], 2001: good[4] + " Ende", 2002: good[3]}
    odd = [(3000, None, None, None, None), (3001, "", "en", "a", 0), (3002, "too short", None, "a", 9), (None, None, None, None, None)]
    rows = [(i, t, rng.choice(["en", "de"]), rng.choice(["a", "b"]), len(t)) for i, t in {**good, **bad, **copies}.items()]
    labels = [(i, 1) for i in good] + [(i, 0) for i in bad] + [(None, 1), (5, None)]
    write_tables(spark, scratch, rows + [rows[9]] + odd, labels, [("q1", passage), ("q2", None), (None, "")])
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(good) - {11}
    assert len({(r.doc_id, r.piece) for r in pieces}) == len(pieces)  # the repeated row is packed once
    assert sum(r.length for r in pieces if r.doc_id == 7) > 5000


def test_stages_keep_the_columns_and_handle_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() == 0
