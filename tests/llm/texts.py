"""Small made-up corpora for the operator tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "é", "Su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus(seed: int = 3, n: int = 60) -> list[tuple]:
    """Random texts with close copies, exact repeats, NULLs in every column, and a long text."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = sentence(rng, rng.randint(1, 180))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(text)))
        if i % 5 == 0:
            rows.append((1000 + i, text + " Ende", "en", "a", None))
    return rows + [rows[4], (2000, None, None, None, None), (2001, "", "en", "a", 0), (2002, " \t\n\x0b ", "en", "a", 5),
                   (2003, sentence(rng, 30_000), "en", "b", 1), (None, "no id at all", "en", "b", 12)]


def frame(spark, rows: list[tuple]):
    """The corpus as a frame with extra columns named like results of the operators."""
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", "'x' AS n_tokens", "'y' AS overlap", "'z' AS simhash", "'w' AS n_words", "'v' AS score")
