"""Benchmark decontamination: find windows of benchmark words in training documents.

Benchmark texts are cut into windows of ten normalised words (a shorter text is one window).
Their hashes are broadcast, every document's word windows are looked up, and hits are verified
word by word. Callers can then drop the documents or only the overlapping spans.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import struct_array, utf8
from wattbook.session import stored

WINDOW = 10
#: Benchmark text held in one broadcast index; a larger benchmark is scanned in several blocks.
BLOCK_BYTES = 32 << 20
#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
NORMALISE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>>"


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISE).split()


def window_hashes(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the ``width`` word ids from each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(width):
        out = out * MIX + ids[starts + k]
    return out


class WindowIndex:
    """Hash set of benchmark windows with the items that hold them."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in normalised_words(text)]
            size = min(width, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                self.windows[tuple(ids[i:i + size])].add(item)
        by_width = defaultdict(list)
        for window in self.windows:
            by_width[len(window)].append(window)
        self.hashes = {size: np.unique(window_hashes(np.array(found, np.uint64).ravel(), np.arange(len(found)) * size, size))
                       for size, found in by_width.items()}

    def scan(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words inside benchmark windows in ``hit`` and return the items found."""
        known = self.ids.get
        ids = np.array([known(w, 0) for w in words], np.uint64)
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        items: set[str] = set()
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else ids[:0]
            if len(starts):
                values = window_hashes(ids, starts, size)
                at = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
                for start in starts[hashes[at] == values].tolist():
                    if owners := self.windows.get(tuple(ids[start:start + size].tolist())):
                        hit[start:start + size] = True
                        items |= owners
        return items


def hit_spans(hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of marked words as ``start`` and ``stop`` word positions."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()
    return [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])]


def _scanner(index: Broadcast):
    """The Arrow function that adds one block's hits to those of earlier blocks."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        for texts, earlier in batches:
            found = {"n_words": [], "spans": [], "items": []}
            for body, before in zip(utf8(texts), earlier.to_pylist()):
                words = normalised_words(body)
                hit, names = np.zeros(len(words), bool), set(before["items"] if before else ())
                for old in before["spans"] if before else ():
                    hit[old["start"]:old["stop"]] = True
                names |= index.value.scan(words, hit)
                found["n_words"].append(len(words))
                found["spans"].append(hit_spans(hit) if names else [])
                found["items"].append(sorted(names))
            yield struct_array(found, [("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    return scan


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``overlap``: the document's ``n_words``, the ``spans`` of words that lie in a benchmark
    window, and the ``items`` these windows come from (sorted as text).

    ``benchmark`` has ``item_id`` and ``text``. Benchmarks above ``block_bytes`` are scanned block
    by block. NULL and wordless texts have no words on either side and never match; repeated rows
    are each judged; an ``overlap`` column that the input already has is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("body"))
    items = items.where("item IS NOT NULL AND body IS NOT NULL")
    total = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    out = docs.withColumn("overlap", F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r.item, bytes(r.body)) for r in part.collect()], width))
        out = out.withColumn("overlap", F.arrow_udf(_scanner(index), FOUND)(text, "overlap"))
        if block + 1 < blocks:
            out = stored(out)
    return out


def cut_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """The text without the characters from the first to the last word of each span."""
    if not spans:
        return text
    words, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text",
                  width: int = WINDOW) -> DataFrame:
    """Remove benchmark material: whole ``documents`` with a hit, or only the overlapping ``spans``.

    Returns the columns of ``docs``. Documents without a hit are returned unchanged.
    """
    found = with_benchmark_hits(docs, benchmark, text, width)
    if remove == "documents":
        kept = found.where(F.size("overlap.items") == 0)
    else:
        def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
            return pa.array([cut_spans(t, s).decode() for t, s in zip(utf8(texts), spans.to_pylist())], pa.string())

        kept = found.withColumn(text, F.when(F.size("overlap.items") == 0, F.col(text)).otherwise(
            F.arrow_udf(cut, "string")(text, "overlap.spans")))
    return kept.select([kept[c] for c in docs.columns])
