"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before it
kept. ``run`` writes every result to the shared folder and reads it again for the next stage.

Stages return the columns of their documents unchanged, also those named like a score or verdict.
NULL and empty texts have too few words, so the quality rules drop them at the latest. Repeated rows
are judged alike, and one of them stays when near-duplicates go. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.llm.decontamination import decontaminate
from wattbook.llm.jobs import GOOD_QUALITY, fold, table, tokenizer_file
from wattbook.llm.near_duplicates import one_per_group
from wattbook.llm.packing import packed_documents
from wattbook.llm.quality_model import train, with_quality_score
from wattbook.llm.quality_rules import with_measures, with_quality_verdict
from wattbook.session import stored


def keep(docs: DataFrame, used: list[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` keeps. It sees the ``used`` columns; the others travel in one
    column, so that no name clashes with those that an operator adds."""
    others = [c for c in docs.columns if c not in used]
    chosen = choose(docs.select(*used, F.struct(*others).alias("others")))
    return chosen.select([F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality model rejects."""
    model = train(docs, table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return keep(docs, ["text"], lambda d: with_quality_score(d, model).where(f"score >= {GOOD_QUALITY}"))


def keep_regular_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their source and language."""
    return keep(docs, ["text", "lang", "source"], lambda d: with_quality_verdict(stored(with_measures(d))).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_regular_texts),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
