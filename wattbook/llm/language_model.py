"""Language-model scores of whole texts, from self-attention and a smoothed word model.

The network is a causal self-attention model over subword ids. It predicts the class of the next
subword; how often a subword occurs within its class is counted on all training texts. So is the
table of classes that directly follow each subword, whose main directions are the subword's vector.
What attention adds to that table is fitted by gradients, once through every training text: texts
are learned from in parts of a fixed size, side by side, and the weights of all parts are averaged
after every round. Texts are scored in overlapping windows: every token is predicted once, from the
tokens before it in its window, and windows of many texts go through the network together. Each
word's probability is then mixed with its smoothed share in the corpus, which the network is too
small to remember.

The word model needs the count of every word of every text. Words that make up at least a fixed
share of the corpus are few by definition and are broadcast; the others are joined.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import join_ids, slices, split_words
from wattbook.session import stored

#: Rounds of fitting, after each of which weights are averaged. Every text takes part in one.
ROUNDS = 4
RATE = 1e-2
#: Windows per step of fitting.
STEP = 64
#: Tokens predicted per window, and tokens before them that it can also see.
NEW_TOKENS, CONTEXT = 24, 8
WIDTH, CLASSES, EMBEDDED = 16, 64, 4096
#: Windows that go through the network together.
BATCH = 256
#: Tokens whose windows are laid out, or learned from, at a time; a longer text is not divided.
BLOCK_TOKENS = 400_000
#: Words whose subword ids a task remembers.
KNOWN_WORDS = 200_000
#: Words with at least this share of all tokens are broadcast; there can be no more than its inverse.
FREQUENT_SHARE = 1 / 400_000
SMOOTHING = 0.1
#: Weight of the word model in the mixture.
WORD_WEIGHT = 0.4
#: Stands for the end of a text in the word counts; no word contains a space.
END = " "
SEED = 11
#: Weights that are fitted; the others are counted.
FITTED = ("match", "place", "context")


def blocks(ids: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``BLOCK_TOKENS`` tokens together, as ``(ids, begins)`` each."""
    number = begins[1:] // BLOCK_TOKENS
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield ids[begins[a]:begins[b]], begins[a:b + 1] - begins[a]


@dataclass
class AttentionModel:
    """Single-layer causal self-attention over embedded subword ids, with subword classes."""

    row: np.ndarray  # embedding row of every subword id; rare ids share one
    class_of: np.ndarray
    within: np.ndarray  # log10 share of every subword in its class
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def windows(self, ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input rows and target ids of all windows, and the text of each window.

        Every text is followed by ``end_id``, which is predicted too. Places before the start of a
        text hold the padding row, and targets after its end are -1."""
        sizes = np.diff(begins) + 1
        count = -(-sizes // NEW_TOKENS)
        text = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        target = (number * NEW_TOKENS)[:, None] + np.arange(NEW_TOKENS)
        source = (number * NEW_TOKENS)[:, None] + np.arange(-CONTEXT - 1, NEW_TOKENS - 1)
        size, begin = sizes[text][:, None], begins[:-1][text][:, None]
        padded = np.append(ids, end_id).astype(np.int64)
        targets = np.where(target < size - 1, padded[np.minimum(begin + target, len(ids))], np.where(target == size - 1, end_id, -1))
        inside = (source >= 0) & (source < size - 1)
        rows = np.where(inside, self.row[padded[np.clip(begin + source, 0, len(ids))]], EMBEDDED)
        rows[:, CONTEXT][number == 0] = EMBEDDED + 1  # start of a text
        return rows, targets, text

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Vectors of all tokens, matched vectors, attention, contexts, and a row of logits per target."""
        w = self.weights
        x = w["embedding"][rows]
        mixed = (x.reshape(-1, WIDTH) @ w["match"]).reshape(x.shape)[:, CONTEXT:]
        attention = mixed @ x.transpose(0, 2, 1)
        attention += w["place"]
        np.exp(np.minimum(attention, 50, out=attention), out=attention)
        attention *= MASK
        attention /= attention.sum(2, keepdims=True)
        context = attention @ x
        logits = w["direct"][rows[:, CONTEXT:].ravel()]
        logits += context.reshape(-1, WIDTH) @ w["context"]
        return x, mixed, attention, context, np.minimum(logits, 80, out=logits)

    def token_scores(self, ids: np.ndarray, begins: np.ndarray, end_id: int) -> np.ndarray:
        """Log10 probability of every token in order, with the end of each text after its tokens."""
        return np.concatenate([self._block_scores(*block, end_id) for block in blocks(ids, begins)] or [np.zeros(0, np.float32)])

    def _block_scores(self, ids: np.ndarray, begins: np.ndarray, end_id: int) -> np.ndarray:
        rows, targets, _ = self.windows(ids, begins, end_id)
        scores = np.empty(targets.shape, np.float32)
        for at in range(0, len(rows), BATCH):
            logits, known = self.forward(rows[at:at + BATCH])[-1], np.maximum(targets[at:at + BATCH], 0)
            chosen = logits[np.arange(len(logits)), self.class_of[known].ravel()]
            np.exp(logits, out=logits)
            scores[at:at + BATCH] = ((chosen - np.log(logits @ np.ones(CLASSES, np.float32))) / np.log(10)).reshape(known.shape) + self.within[known]
        return scores[targets >= 0]


def word_scores(tokens: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all words (``sizes`` tokens each) and of the ends of the texts."""
    ends = begins[1:] + np.arange(len(begins) - 1)
    units = np.ones(len(sizes) + len(ends), np.int64)
    is_word = np.ones(len(units), bool)
    is_word[ends] = False
    units[is_word] = sizes
    total = np.add.reduceat(tokens, np.cumsum(units) - units, dtype=np.float64) if len(units) else np.zeros(0)
    return total[is_word], total[ends]


#: A token sees itself and what comes before it in the window.
MASK = (np.arange(CONTEXT + NEW_TOKENS) <= np.arange(NEW_TOKENS)[:, None] + CONTEXT).astype(np.float32)


#: Frequent subwords that are told apart as predecessors when subwords are grouped.
COMMON = 256


def subword_classes(table: np.ndarray) -> np.ndarray:
    """Group embedding rows that follow similar subwords: k-means on their predecessors' frequencies.

    ``table`` counts the predecessors (``COMMON`` and all others) of every row. Rare subwords share
    the last row and form a class with those that never occur."""
    rng = np.random.default_rng(SEED)
    weight = table.sum(1)
    points = np.sqrt(table / np.maximum(weight, 1)[:, None]).astype(np.float32)
    centres = points[:CLASSES - 1].copy()
    for _ in range(12):
        near = np.argmax(points @ centres.T - (centres ** 2).sum(1) / 2, 1)
        for c in range(len(centres)):
            members = near == c
            if weight[members].sum():
                centres[c] = np.average(points[members], axis=0, weights=weight[members])
            else:
                centres[c] = points[rng.integers(len(points))]
    near[(weight == 0) | (np.arange(len(near)) == EMBEDDED - 1)] = CLASSES - 1
    return near


def embedding_rows(counts: np.ndarray) -> np.ndarray:
    """Embedding row of every subword id: one each for the most frequent, the last for all others."""
    row = np.full(len(counts), EMBEDDED - 1)
    row[np.argsort(-counts, kind="stable")[:EMBEDDED - 1]] = np.arange(min(len(counts), EMBEDDED - 1))
    return row


def followers(row: np.ndarray, ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of embedding rows that follow each other in the texts, and their numbers.

    The start of a text comes before its first subword, and its end after the last one."""
    number = np.arange(len(begins) - 1)
    after = np.full(len(ids) + len(number), row[end_id])
    is_id = np.ones(len(after), bool)
    is_id[begins[1:] + number] = False
    after[is_id] = row[ids]
    before = np.roll(after, 1)
    before[begins[:-1] + number] = EMBEDDED + 1
    pairs, n = np.unique(before * EMBEDDED + after, return_counts=True)
    return pairs // EMBEDDED, pairs % EMBEDDED, n


def subword_vectors(logarithms: np.ndarray, prior: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A vector for every embedding row: the main directions in which the classes that follow it
    differ from the ``prior``, each scaled alike. ``seen`` is how often each row occurs."""
    differ, weight = logarithms - np.log(prior), np.sqrt(seen / max(1, seen.sum()))[:, None]
    _, axes = np.linalg.eigh((differ * weight).T @ (differ * weight))
    vectors = differ @ axes[:, :-WIDTH - 1:-1]
    return vectors / (2 * np.sqrt(((vectors * weight) ** 2).sum(0)) + 1e-6)


def new_model(counts: np.ndarray, row: np.ndarray, class_of_row: np.ndarray, direct: np.ndarray) -> AttentionModel:
    """A network whose attention is to be fitted. ``counts`` are those of all subwords, and
    ``direct`` counts the classes that follow each embedding row."""
    rng = np.random.default_rng(SEED)
    class_of, smooth = class_of_row[row], counts + SMOOTHING
    in_class = np.bincount(class_of, smooth, CLASSES)
    small = lambda *shape: rng.normal(0, 0.075, shape).astype(np.float32)
    prior = (in_class + SMOOTHING) / (in_class + SMOOTHING).sum()
    logarithms = np.log((direct + 5 * prior) / (direct.sum(1, keepdims=True) + 5))
    return AttentionModel(row, class_of, np.log10(smooth / in_class[class_of]), {
        "embedding": subword_vectors(logarithms, prior, direct.sum(1)).astype(np.float32), "direct": logarithms.astype(np.float32),
        "match": small(WIDTH, WIDTH), "place": np.zeros(MASK.shape, np.float32), "context": small(WIDTH, CLASSES)})


def learned(model: AttentionModel, ids: np.ndarray, begins: np.ndarray, end_id: int, rate: float) -> AttentionModel:
    """Go once through all windows of the texts in random order, with Adam."""
    rows, targets, _ = model.windows(ids, begins, end_id)
    model = replace(model, weights=dict(model.weights))
    first, second = ({k: np.zeros_like(model.weights[k]) for k in FITTED} for _ in range(2))
    order = np.random.default_rng(SEED).permutation(len(rows))
    for step, at in enumerate(range(0, len(order), STEP), 1):
        batch = order[at:at + STEP]
        for k, g in gradient(model, rows[batch], targets[batch]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            pace = rate / (1 - 0.9 ** step)
            model.weights[k] = model.weights[k] - pace * first[k] / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def falling(rate: float, number: int, rounds: int) -> float:
    """The learning rate of a round; the last one has a tenth of the first."""
    return rate * (1 - 0.9 * number / max(1, rounds - 1))


def table_of(row: np.ndarray, column: np.ndarray, n: np.ndarray, rows: int, columns: int) -> np.ndarray:
    return np.bincount(row * columns + column, n, rows * columns).reshape(rows, columns)


def gradient(model: AttentionModel, rows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean cross-entropy of the next subword's class, for the fitted weights."""
    x, mixed, attention, context, wrong = model.forward(rows)
    known = targets.ravel() >= 0
    share = (known / max(1, known.sum())).astype(wrong.dtype)
    np.exp(wrong, out=wrong)
    wrong *= (share / (wrong @ np.ones(CLASSES, wrong.dtype)))[:, None]
    wrong[np.arange(len(wrong)), model.class_of[np.maximum(targets.ravel(), 0)]] -= share
    to_context = (wrong @ model.weights["context"].T).reshape(context.shape)
    to_score = to_context @ x.transpose(0, 2, 1)
    to_score -= (to_context * context).sum(2, keepdims=True)
    to_score *= attention
    return {"match": x[:, CONTEXT:].reshape(-1, WIDTH).T @ (to_score @ x).reshape(-1, WIDTH),
            "place": to_score.sum(0), "context": context.reshape(-1, WIDTH).T @ wrong}


class Subwords:
    """Subword ids of texts, word by word: the vocabulary has no piece that runs across a space."""

    def __init__(self, proto: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size, self.end_id = self.model.get_piece_size(), self.model.eos_id()
        self.known: dict[str, bytes] = {}

    def of_words(self, words: pa.Array) -> list[bytes]:
        texts = words.to_pylist()
        new = [w for w in texts if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, texts
        self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.model.encode(new, num_threads=1))))
        return [self.known[w] for w in texts]

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, at, begins = split_words(texts, lower=True)
        return join_ids(self.of_words(words), at, begins)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts, lower-cased, with the ends of texts as ``END``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch.column(0), 4 << 20):
                words, at, _ = split_words(part, lower=True)
                n = np.append(np.bincount(at, minlength=len(words)), len(part))
                found.append(pa.table([pa.concat_arrays([words, pa.array([END])]), pa.array(n, pa.int64())], ["word", "n"]))
            if found:
                merged = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
                yield from merged.rename_columns({"n_sum": "n"}).select(["word", "n"]).to_batches()
            pa.default_memory_pool().release_unused()

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def subword_counts(counts: DataFrame, proto: bytes) -> np.ndarray:
    """Occurrences of every subword id in the corpus, from its word counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(proto)
        total = np.zeros(subwords.size, np.int64)
        for batch in batches:
            pieces = subwords.of_words(batch.column("word"))
            ids = np.frombuffer(b"".join(pieces), "<u4")
            total += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), [len(p) // 4 for p in pieces]), subwords.size).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    subwords = Subwords(proto)
    result = np.zeros(subwords.size)
    found = counts.where(F.col("word") != END).mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    result[found["id"].to_numpy()] = found["n"].to_numpy()
    result[subwords.end_id] = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    return result


def encoded(docs: DataFrame, proto: bytes, text: str = "text") -> DataFrame:
    """``ids, turn``: the subword ids of every text, 32 bits each, and the round that learns from it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(proto)
        for batch in batches:
            done = 0
            for part in slices(batch.column(0), 1 << 20):
                ids, begins = subwords.of_texts(part)
                offsets = pa.py_buffer((ids.itemsize * begins).astype(np.int32))
                yield pa.record_batch([pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, offsets, pa.py_buffer(ids)]),
                                       batch.column(1).slice(done, len(part))], ["ids", "turn"])
                done += len(part)

    numbered = docs.select(text, (F.monotonically_increasing_id() % ROUNDS).alias("turn"))
    return numbered.mapInArrow(encode, "ids binary, turn bigint")


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of ``encoded`` and where texts begin, without copying the ids."""
    begins = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 4
    return np.frombuffer(column.buffers()[2] or b"", "<u4", count=begins[-1]), begins  # the buffer may be longer


def followers_in_corpus(texts: DataFrame, row: np.ndarray, end_id: int) -> DataFrame:
    """``before, after, n``: how often embedding rows follow each other in all ``encoded`` texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(*joined(batch.column(0))):
                yield pa.record_batch([pa.array(c, pa.int64()) for c in followers(row, *block, end_id)], ["before", "after", "n"])

    return texts.select("ids").mapInArrow(count, "before bigint, after bigint, n bigint").groupBy("before", "after").agg(F.sum("n").alias("n"))


def collected_table(pairs: DataFrame, row: Column, column: Column, rows: int, columns: int) -> np.ndarray:
    """The sums of ``n`` by two numbers as a table of fixed size."""
    found = pairs.groupBy(row.alias("row"), column.alias("column")).agg(F.sum("n").alias("n")).toArrow()
    return table_of(*(found[c].to_numpy() for c in ("row", "column", "n")), rows, columns)


def learned_together(texts: DataFrame, model: AttentionModel, rate: float, end_id: int) -> AttentionModel:
    """One round: every part of the ``encoded`` texts changes the same weights for itself, and the
    results are averaged by the parts' numbers of tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.zeros(sum(model.weights[k].size for k in FITTED)), 0
        for batch in batches:
            for ids, begins in blocks(*joined(batch.column(0))):
                n = len(ids) + len(begins) - 1
                fitted = learned(shared.value, ids, begins, end_id, rate).weights
                total += n * np.concatenate([fitted[k].ravel() for k in FITTED])
                tokens += n
        if tokens:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), tokens))], ["place", "total", "tokens"])

    sums = texts.select("ids").mapInArrow(learn, "place bigint, total double, tokens bigint").groupBy("place").agg(
        (F.sum("total") / F.sum("tokens")).alias("mean")).toArrow().sort_by("place")
    shared.unpersist()
    if not len(sums):
        return model
    ends = np.cumsum([model.weights[k].size for k in FITTED])[:-1]
    means = np.split(sums["mean"].to_numpy().astype(np.float32), ends)
    return replace(model, weights=model.weights | {k: v.reshape(model.weights[k].shape) for k, v in zip(FITTED, means)})


def train_attention(docs: DataFrame, counts: DataFrame, proto: bytes, text: str = "text") -> AttentionModel:
    """Fit the network on all texts; ``counts`` are their word counts."""
    spark, subword_n, end_id = docs.sparkSession, subword_counts(counts, proto), Subwords(proto).end_id
    row, texts = embedding_rows(subword_n), stored(encoded(docs, proto, text))
    pairs = stored(followers_in_corpus(texts, row, end_id))
    before = F.least("before", F.lit(COMMON))
    class_of_row = subword_classes(collected_table(pairs, F.col("after"), before, EMBEDDED, COMMON + 1))
    classes = spark.createDataFrame(pa.table({"after": np.arange(EMBEDDED), "class": class_of_row}))
    direct = collected_table(pairs.join(F.broadcast(classes), "after"), F.col("before"), F.col("class"), EMBEDDED + 2, CLASSES)
    model = new_model(subword_n, row, class_of_row, direct)
    for number in range(ROUNDS):
        model = learned_together(texts.where(F.col("turn") == number), model, falling(RATE, number, ROUNDS), end_id)
    return model


SCORED = "struct<n_tokens:bigint,n_known:bigint,base:double,score:double,rare:array<struct<word:string,network:double>>>"


@dataclass
class TextScorer:
    """What a task needs to score texts: the network and the logarithmic shares of frequent words."""

    network: AttentionModel
    words: pa.Array
    shares: np.ndarray  # one per frequent word, then 0
    end_share: float

    def score(self, texts: pa.Array, subwords: Subwords) -> pa.Array:
        """The ``SCORED`` values of texts without NULLs. Words that are not frequent are left out of
        the sums and listed with the network's score, to be joined with their counts."""
        words, at, begins = split_words(texts, lower=True)
        pieces = subwords.of_words(words)
        ids, starts = join_ids(pieces, at, begins)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))[at] // 4
        network, ends = word_scores(self.network.token_scores(ids, starts, subwords.end_id), sizes, begins)
        place = pc.fill_null(pc.index_in(words, value_set=self.words), len(self.words)).to_numpy()[at]
        owner, rare = np.repeat(np.arange(len(texts)), np.diff(begins)), place == len(self.words)
        share = self.shares[place]
        per_text = lambda values: np.bincount(owner, np.where(rare, 0, values), len(texts))
        listed = pa.StructArray.from_arrays([words.take(pa.array(at[rare])), pa.array(network[rare])], ["word", "network"])
        offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, rare, len(texts))))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(begins) + 1), pa.array(per_text(np.ones(len(at))).astype(np.int64)), pa.array(per_text(share) + self.end_share),
             pa.array(per_text(mixed(share, network)) + mixed(self.end_share, ends)), pa.ListArray.from_arrays(pa.array(offsets), listed)],
            ["n_tokens", "n_known", "base", "score", "rare"])


def mixed(word_model: np.ndarray, network: np.ndarray) -> np.ndarray:
    """Log10 of the weighted mean of two probabilities given as log10."""
    return np.log10(WORD_WEIGHT * 10.0 ** word_model + (1 - WORD_WEIGHT) * 10.0 ** network)


def with_language_scores(docs: DataFrame, training: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row.

    ``base_score`` is the log10 probability of the lower-cased words of the text and its end by the
    smoothed word model, ``score`` the one by the mixture of attention and word model. NULL and
    empty texts consist of their end. Repeated rows are each scored; columns of these names that
    the input already has are replaced. Both models learn from all rows of ``training``.
    """
    with open(model_file, "rb") as f:
        proto = f.read()
    counts = stored(word_counts(training, text))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    unit = float(np.log10(total + SMOOTHING * (distinct + 1)))
    frequent = counts.where((F.col("n") >= max(1.0, total * FREQUENT_SHARE)) & (F.col("word") != END)).toArrow()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shares = np.append(np.log10(frequent["n"].to_numpy() + SMOOTHING) - unit, 0.0)
    scorer = TextScorer(train_attention(training, counts, proto, text), frequent["word"].combine_chunks(), shares, float(np.log10(ends + SMOOTHING)) - unit)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        subwords = Subwords(proto)
        for batch in batches:
            yield pa.concat_arrays([shared.value.score(part, subwords) for part in slices(batch, 2 << 20)])

    scored = stored(docs.withColumn("scored", F.arrow_udf(score, SCORED)(text)).withColumn("row", F.monotonically_increasing_id()))
    share = (F.coalesce("n", F.lit(0)) + SMOOTHING) / 10.0 ** unit
    rare = scored.select("row", F.inline("scored.rare")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(share)).alias("rare_base"), F.count("n").alias("rare_known"),
        F.sum(F.log10(WORD_WEIGHT * share + (1 - WORD_WEIGHT) * F.pow(F.lit(10.0), F.col("network")))).alias("rare_score"))
    zero = F.lit(0.0)
    return scored.join(rare, "row", "left").withColumns({
        "n_tokens": F.col("scored.n_tokens"),
        "n_known": F.col("scored.n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0)),
        "train_tokens": F.lit(total).cast("bigint"),
        "base_score": F.col("scored.base") + F.coalesce("rare_base", zero),
        "score": F.col("scored.score") + F.coalesce("rare_score", zero),
    }).drop("scored", "row", "rare_base", "rare_known", "rare_score")
