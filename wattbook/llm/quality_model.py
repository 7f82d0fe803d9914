"""Learned text quality: random-indexing word vectors, pooled per document, in a small network.

Every word has a fixed sparse random vector made from its spelling, plus what random indexing
gathered for it: the sum of the vectors of the words around it in the training texts. A document
is the average of its word vectors, the average of the products of neighbouring vectors (high when
words repeat) and its length. A two-layer network maps this to a quality, and a temperature fitted
on texts it has not seen makes the result a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import slices, split_words

#: Most labelled texts that a model is fitted on.
MAX_TRAINING_TEXTS = 3_000
WIDTH = 32
HIDDEN = 32
#: Words seen at least this often in the training texts get a context vector.
MIN_SEEN = 5
#: Words whose vectors are pooled at a time.
CHUNK_WORDS = 1 << 17
#: Bytes of text that are scored at a time; this takes some thirty times as much memory.
SCORED_BYTES = 1 << 20
SEED = 7


def index_table(buckets: int = 1 << 12, width: int = WIDTH) -> np.ndarray:
    """Sparse random vectors: four entries of +1 and four of -1 in each row."""
    rng = np.random.default_rng(SEED)
    table = np.zeros((buckets, width), np.float32)
    for row in table:
        row[rng.permutation(width)[:8]] = [1, 1, 1, 1, -1, -1, -1, -1]
    return table / np.sqrt(8)


INDEX = index_table()


def spelling_buckets(words: pa.Array) -> np.ndarray:
    """Rows of the index table for each word: its first and last three bytes, its last byte, and
    its length with the case of its first two letters. Words are not empty."""
    if not len(words):
        return np.zeros((0, 4), np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)
    start, stop = ends[:-1], ends[1:] - 1
    size = stop - start + 1
    first = [np.where(size > k, data[np.minimum(start + k, stop)], 0).astype(np.uint64) for k in range(3)]
    last = [np.where(size > k, data[np.maximum(stop - k, start)], 0).astype(np.uint64) for k in range(3)]
    upper = [(65 <= letter) & (letter <= 90) for letter in first[:2]]
    parts = [first[0] << 16 | first[1] << 8 | first[2], last[0] << 16 | last[1] << 8 | last[2], last[0],
             np.minimum(size, 20).astype(np.uint64) // 4 << 2 | upper[0].astype(np.uint64) << 1 | upper[1]]
    keys = np.stack([p << np.uint64(2) | np.uint64(k) for k, p in enumerate(parts)], 1) + np.uint64(1)
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)


def spelling_vectors(words: pa.Array) -> np.ndarray:
    vectors = np.zeros((len(words), WIDTH), np.float32)
    for bucket in spelling_buckets(words).T:
        vectors += INDEX[bucket]
    return vectors


@dataclass
class WordVectors:
    """Context vectors of frequent training words; spelling vectors for all words."""

    frequent: pa.Array
    context: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        rows = pc.fill_null(pc.index_in(words, value_set=self.frequent), len(self.frequent)).to_numpy()
        vectors = self.context[rows] + spelling_vectors(words)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def learn_word_vectors(texts: pa.Array) -> WordVectors:
    """Random indexing: add up the spelling vectors of each frequent word's direct neighbours."""
    words, at, _ = split_words(texts)
    seen = np.bincount(at, minlength=len(words))
    frequent = np.flatnonzero(seen >= MIN_SEEN)
    place = np.full(len(words), len(frequent))  # the last row takes all other words and stays zero
    place[frequent] = np.arange(len(frequent))
    vectors = spelling_vectors(words)
    context = np.zeros((len(frequent) + 1, WIDTH), np.float32)
    for start in range(0, max(0, len(at) - 1), CHUNK_WORDS):
        left, right = at[start:start + CHUNK_WORDS], at[start + 1:start + CHUNK_WORDS + 1]
        left = left[:len(right)]
        for here, other in ((left, right), (right, left)):
            order = np.argsort(place[here], kind="stable")
            sorted_place = place[here][order]
            first = np.flatnonzero(np.diff(sorted_place, prepend=-1))
            context[sorted_place[first]] += np.add.reduceat(vectors[other[order]], first)
    context[-1] = 0
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    return WordVectors(words.take(pa.array(frequent)), context)


def pooled(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """One row per text: mean word vector, mean product of neighbours, and logarithm of length."""
    words, at, begins = split_words(texts)
    table = vectors.of(words)
    sums, counts = np.zeros((len(texts), 2 * WIDTH + 1), np.float32), np.diff(begins)
    for start in range(0, len(at), CHUNK_WORDS):
        stop = min(start + CHUNK_WORDS, len(at))
        here = table[at[start:stop]]
        products = here * table[at[np.maximum(np.arange(start, stop) - 1, 0)]]
        first, last = np.searchsorted(begins, [start, stop - 1], side="right") - 1
        inside = np.arange(first, last + 1)[counts[first:last + 1] > 0]
        cuts = np.maximum(begins[inside], start) - start
        products[begins[inside][begins[inside] >= start] - start] = 0  # a text's first word has no neighbour before it
        sums[inside, :WIDTH] += np.add.reduceat(here, cuts)
        sums[inside, WIDTH:-1] += np.add.reduceat(products, cuts)
    sums /= np.maximum(counts, 1)[:, None]
    sums[:, -1] = np.log1p(counts) / 5
    return sums


@dataclass
class QualityModel:
    """Word vectors, a two-layer network and its temperature."""

    vectors: WordVectors
    scale: tuple[np.ndarray, np.ndarray]
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum((features - self.scale[0]) / self.scale[1] @ w1 + b1, 0)
        return (hidden @ w2 + b2)[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of good quality. The memory needed follows from ``SCORED_BYTES``, not from the number of texts."""
        parts = [self.logits(pooled(part, self.vectors)) for part in slices(texts, SCORED_BYTES)]
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-np.concatenate(parts or [np.zeros(0)]).astype(np.float64) / self.temperature))


def fit(texts: pa.Array, labels: list[int], epochs: int = 60, rate: float = 3e-3) -> QualityModel:
    """Fit on four fifths of the texts and choose the temperature on the rest."""
    y = np.array(labels, np.float32)
    rng = np.random.default_rng(SEED)
    vectors = learn_word_vectors(texts)
    x = pooled(texts, vectors)
    scale = (x.mean(0), x.std(0) + 0.05)
    order = rng.permutation(len(y))
    check, train = order[:len(y) // 5], order[len(y) // 5:]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
               rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)).astype(np.float32), np.zeros(1, np.float32)]
    model = QualityModel(vectors, scale, weights)
    z = (x - scale[0]) / scale[1]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        rng.shuffle(train)
        for rows in np.array_split(train, max(1, len(train) // 64)):
            hidden = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            wrong = (1 / (1 + np.exp(-np.clip((hidden @ weights[2] + weights[3])[:, 0], -30, 30))) - y[rows])[:, None] / max(1, len(rows))
            back = (wrong @ weights[2].T) * (hidden > 0)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ wrong + 1e-4 * weights[2], wrong.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(check):
        logits = model.logits(x[check]).astype(np.float64)
        losses = {t: np.logaddexp(0, np.where(y[check] > 0.5, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
          max_texts: int = MAX_TRAINING_TEXTS) -> QualityModel:
    """Fit a model on at most ``max_texts`` labelled documents, chosen by a hash of their id.

    Labels without an id or a value are left out. If no document has a label, every score is 1/2.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(id_column, F.col(label).cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64(id_column), "y").limit(max_texts)
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column).orderBy(F.xxhash64(id_column), text, "y").limit(max_texts)
    found = rows.select(text, "y").toArrow()
    if not len(found):
        return QualityModel(WordVectors(pa.array([], pa.string()), np.zeros((1, WIDTH), np.float32)), (np.float32(0), np.float32(1)),
                            [np.zeros((2 * WIDTH + 1, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    return fit(found[text].combine_chunks(), found["y"].to_pylist())


def with_quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, to every row.

    Only the text matters; NULL and empty texts get the score of an empty text. Repeated rows are
    each scored; a ``score`` column that the input already has is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(shared.value.score(batch), pa.float64())
            pa.default_memory_pool().release_unused()

    return docs.withColumn("score", F.arrow_udf(score, "double")(text))
