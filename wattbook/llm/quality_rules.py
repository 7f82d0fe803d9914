"""Quality rules with thresholds learned from the corpus.

Every text is measured once. Mergeable quantile sketches of the measures are kept per language
and source and rolled up per language; a document fails when a measure lies far above what is
usual both in its own source and in its language. A few absolute rules come first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import struct_array, utf8

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measures with adaptive limits, each with the least distance of a limit from the upper quartile.
RATES = {
    "symbol_rate": ("n_symbols / nullif(word_chars, 0)", 0.05),
    "repeat_rate": ("n_repeat_words / nullif(n_words, 0)", 0.35),
    "duplicate_line_rate": ("n_dup_lines / nullif(n_words, 0)", 0.05),
    "word_length": ("word_chars / nullif(n_words, 0)", 3.0),
}
#: A limit lies this many interquartile ranges above the upper quartile.
FENCE = 4.0


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values named in ``MEASURES`` for one text."""
    words = text.split()
    letters = b"".join(words)
    chars = len(letters.decode())
    symbols = sum(letters.count(s.encode()) for s in SYMBOLS)
    return len(words), chars, symbols, duplicate_lines(text), repeated_words(words)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns in ``MEASURES``; a NULL text has no words and zeros throughout."""

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [measure(t) for t in utf8(texts)]
            columns = zip(*rows) if rows else [[]] * len(MEASURES)
            yield struct_array(dict(zip(MEASURES, map(list, columns))), [(m, pa.int64()) for m in MEASURES])

    out = docs.withColumn(MEASURES[0], F.arrow_udf(measured, f"struct<{':bigint,'.join(MEASURES)}:bigint>")(text))
    first = F.col(MEASURES[0])
    return out.withColumns({m: first[m] for m in reversed(MEASURES)})


def _limits(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    def limit(rate: str, margin: float):
        low, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(FENCE * (high - low), F.lit(margin))).alias(f"{prefix}_{rate}")

    return sketches.select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys], *[limit(r, m) for r, (_, m) in RATES.items()])


def adaptive_limits(measured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Limits of every rate per language and source, and per language from the merged sketches."""
    rated = measured.select("lang", "source", *[F.expr(e).alias(r) for r, (e, _) in RATES.items()])
    by_source = rated.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(r).alias(r) for r in RATES])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(r) for r in RATES])
    return _limits(by_source, ["lang", "source"], "own"), _limits(by_lang, ["lang"], "all")


def with_quality_verdict(measured: DataFrame) -> DataFrame:
    """Judge documents that have the columns of ``with_measures``, ``lang`` and ``source``: add
    ``base_failed`` (too few words, or over half of them in repeated windows) and ``kept``.

    ``kept`` is false for documents that fail the base rules and for those with a rate above both
    adaptive limits. The limits come from all documents that pass the base rules. NULL languages
    and sources are groups of their own; repeated rows each count. The frame is read twice, so
    callers store the measures first.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    based = measured.withColumn("base_failed", failed)
    own, every = adaptive_limits(based.where("NOT base_failed"))
    unusual = " OR ".join(f"{e} > greatest(own_{r}, all_{r})" for r, (e, _) in RATES.items())
    judged = based.join(own, F.expr("lang <=> own_lang AND source <=> own_source"), "left").join(
        every, F.expr("lang <=> all_lang"), "left")
    return judged.select(*[based[c] for c in based.columns],
                         F.expr(f"NOT base_failed AND NOT coalesce({unusual}, false)").alias("kept"))
