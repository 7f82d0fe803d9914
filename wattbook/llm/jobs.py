"""The corpus operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.llm.centroid_clusters import centroid_clusters
from wattbook.llm.collocations import top_collocations
from wattbook.llm.decontamination import with_benchmark_hits
from wattbook.llm.jaccard_join import jaccard_groups
from wattbook.llm.language_model import with_language_scores
from wattbook.llm.link_trust import with_url_verdict
from wattbook.llm.main_text import with_main_text
from wattbook.llm.near_duplicates import near_duplicate_groups
from wattbook.llm.packing import packed_documents
from wattbook.llm.quality_model import train, with_quality_score
from wattbook.llm.quality_rules import MEASURES, with_measures, with_quality_verdict
from wattbook.llm.token_counts import with_token_counts
from wattbook.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and the verdict of base rules and learned limits."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return with_quality_verdict(stored(with_measures(docs).drop("text"))).select("doc_id", *MEASURES, "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark windows, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", F.col("overlap.n_words"), hit.alias("n_hit"), F.col("overlap.items").alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences: checksum, sequence and place of each piece."""
    return packed_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return with_url_verdict(pages).select("page_id", "host", "path", "rule", "verdict")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return with_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


#: Scores from here on count as good quality.
GOOD_QUALITY = 0.3


def fold(id_column: str, folds: int) -> Column:
    """Fold number of an id: the CRC-32 of its decimal text modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document, from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return with_quality_score(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by the language model and by the word model, both
    learned from the documents outside the held-out tenth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    scored = with_language_scores(docs.withColumn("held_out", held_out), docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles of every document and the component that its links to similar ones lead to."""
    return jaccard_groups(table(spark, folder, "documents").select("doc_id", "text"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language with their counts and scores."""
    return top_collocations(table(spark, folder, "documents").select("lang", "text"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia of cluster and whole."""
    return centroid_clusters(table(spark, folder, "embeddings").select("vec_id", "embedding"))
