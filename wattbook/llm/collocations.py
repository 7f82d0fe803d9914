"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are found length by length. A phrase can only be frequent if the phrases it starts and ends
with are, so texts are searched for such candidates alone; a fixed-size bit table of everything
frequent so far tells the tasks which these are. The texts are then read once more, part by part: the
frequent phrases that a part holds go into a double-array trie, numpy moves the states of all text
positions through it together, level by level, and counts the accepting states they reach. The sums over
all parts are the phrase counts.

A double array holds a trie in two number arrays: the child of state ``s`` for symbol ``c`` is place
``base[s] + c`` if ``check`` names ``s`` as that place's parent. A word is a few symbols long, so that no
state has more children than there are symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.bit_table import bit_table, in_table
from wattbook.llm.words import PLACE_BYTES, WordPlaces, slices, stirred, word_places
from wattbook.session import stored

SEPARATORS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is left out if a longer one makes up this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
#: Phrases in one trie.
TRIE_PHRASES = 1 << 20
SYMBOL_BITS = 8
#: Parts in which a language's candidates are first ranked.
SHARES = 64


def language_slices(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language at a time, in parts of limited size."""
    languages = pc.fill_null(batch.column(0), UNKNOWN_LANGUAGE)
    for language in pc.unique(languages).to_pylist():
        for part in slices(batch.column(1).filter(pc.equal(languages, language)), PLACE_BYTES):
            yield language, part


def language_seed(language: str) -> np.uint64:
    from xxhash import xxh3_64_intdigest

    return np.uint64(xxh3_64_intdigest(language.encode()))


def _rows(language: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(language, len(phrases)), phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])


COUNTS = "lang string, phrase string, n bigint"


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of every single word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, part in language_slices(batch):
                found = pc.value_counts(word_places(part, SEPARATORS, SPACES).words)
                yield _rows(language, found.field("values"), found.field("counts").to_numpy())

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def chained(found: WordPlaces, seed: np.uint64, words: int) -> np.ndarray:
    """Hashes of the phrases of ``words`` words from every place that has enough words after it."""
    count = max(0, len(found.hashes) - words + 1)
    value = np.full(count, seed)
    for k in range(words):
        value = stirred(value) + found.hashes[k:k + count]
    return stirred(value)


def phrase_table(frequent: DataFrame) -> np.ndarray:
    """The bit table of frequent phrases."""

    def place(languages: pa.Array, phrases: pa.Array) -> pa.Array:
        found, result = word_places(phrases, b"", SPACES), np.zeros(len(phrases), np.uint64)
        sizes, seeds = np.diff(found.begins), np.array([language_seed(x) for x in languages.to_pylist()], np.uint64)
        for words in np.unique(sizes):
            rows = np.flatnonzero(sizes == words)
            value = seeds[rows]
            for k in range(words):
                value = stirred(value) + found.hashes[found.begins[rows] + k]
            result[rows] = stirred(value)
        return pa.array(result.view(np.int64))

    return bit_table(frequent.select(F.arrow_udf(place, "bigint")("lang", "phrase")))


def candidate_places(found: WordPlaces, seed: np.uint64, words: int, table: np.ndarray) -> np.ndarray:
    """Places of phrases within one piece whose shorter phrases are all frequent."""
    fits = in_table(table, chained(found, seed, 1))
    for k in range(2, words + 1):
        fits = fits[:-1] & fits[1:]
        if k == 2:
            fits &= found.piece[1:] == found.piece[:-1]
        if k < words:
            fits[fits] = in_table(table, chained(found, seed, k)[fits])
    return np.flatnonzero(fits)


def phrase_texts(words: pa.Array, places: np.ndarray, size: int) -> pa.Array:
    return pc.binary_join_element_wise(*[words.take(pa.array(places + k)) for k in range(size)], " ")


def candidates(docs: DataFrame, words: int, table: np.ndarray, min_count: int) -> DataFrame:
    """``lang, phrase`` of all phrases of ``words`` words that occur often enough.

    Only phrases with frequent parts are looked at, and each task's share is added up to the least
    count at most: enough to tell which phrases are worth counting."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, part in language_slices(batch):
                found, seed = word_places(part, SEPARATORS, SPACES), language_seed(language)
                places = candidate_places(found, seed, words, shared.value)
                _, first, n = np.unique(chained(found, seed, words)[places], return_index=True, return_counts=True)
                yield _rows(language, phrase_texts(found.words, places[first], words), np.minimum(n, min_count))

    seen = docs.mapInArrow(propose, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return seen.where(F.col("n") >= min_count).select("lang", "phrase")


class PhraseTrie:
    """A double-array trie over phrases; ``vocabulary`` numbers their words."""

    def __init__(self, phrases: pa.Array):
        found = word_places(phrases, b"", SPACES)
        self.phrases, coded = phrases, found.words.dictionary_encode()
        self.vocabulary, numbers = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.digits = max(1, math.ceil(max(1, len(self.vocabulary) - 1).bit_length() / SYMBOL_BITS))
        sizes = np.diff(found.begins)
        self.levels = int(sizes.max(initial=0))
        # Number the tree's nodes level by level; node 0 is the root.
        node, nodes, parents, symbols = np.zeros(len(phrases), np.int64), 1, [], []
        for word in range(self.levels):
            rows = np.flatnonzero(sizes > word)
            for digit in range(self.digits):
                symbol = self.symbols(numbers[found.begins[rows] + word], digit)
                edges, at = np.unique(node[rows] << SYMBOL_BITS | symbol, return_inverse=True)
                parents.append(edges >> SYMBOL_BITS)
                symbols.append(edges & (1 << SYMBOL_BITS) - 1)
                node[rows] = nodes + at
                nodes += len(edges)
        place = self._arrange(np.concatenate(parents or [node]), np.concatenate(symbols or [node]), nodes)
        self.accepts = np.full(len(self.check), -1, np.int32)
        self.accepts[place[node]] = np.arange(len(phrases))

    def symbols(self, numbers: np.ndarray, digit: int) -> np.ndarray:
        return numbers >> SYMBOL_BITS * digit & (1 << SYMBOL_BITS) - 1

    def _arrange(self, parents: np.ndarray, symbols: np.ndarray, nodes: int) -> np.ndarray:
        """Fill ``base`` and ``check`` and return every node's place.

        Nodes with many children choose first. All that still have no room try a random base at once;
        those whose children's places are free and wanted by no other keep it."""
        rng, space = np.random.default_rng(5), 1 << SYMBOL_BITS
        room = 6 * nodes + space
        owner, bases = np.full(room + space, -1, np.int64), np.full(nodes, -1, np.int64)
        owner[0] = nodes  # the root's own place
        count = np.bincount(parents, minlength=nodes)
        for low in (65, 17, 5, 1):  # least number of children
            left = np.flatnonzero((count >= low) & (bases < 0))
            edges = np.flatnonzero(np.isin(parents, left))
            tries = 0
            while len(left):
                tries += 1
                if tries % 50 == 0:  # too full: go on in fresh room
                    owner, room = np.append(owner, np.full(len(owner), -1)), room + len(owner)
                bases[left] = rng.integers(0, room, len(left))
                wanted = bases[parents[edges]] + symbols[edges]
                free = owner[wanted] < 0
                owner[wanted[free]] = parents[edges][free]
                lost = np.unique(parents[edges][~free | (owner[wanted] != parents[edges])])
                gone = np.isin(parents[edges], lost)
                mine = wanted[gone & free]
                owner[mine[np.isin(owner[mine], lost)]] = -1
                left, edges = lost, edges[gone]
        place = np.zeros(nodes, np.int64)
        place[1:] = bases[parents] + symbols  # edges are in the order of their lower nodes
        self.check = np.full(len(owner), -1, np.int32)
        self.check[place[1:]] = place[parents]
        self.base = np.zeros(len(owner), np.int32)
        self.base[place] = np.maximum(bases, 0)
        return place

    def count(self, found: WordPlaces) -> np.ndarray:
        """Occurrences of every phrase within pieces."""
        coded = found.words.dictionary_encode()
        known = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.vocabulary), -1).to_numpy()
        numbers = known[coded.indices.to_numpy()].astype(np.int64) if len(known) else np.zeros(0, np.int64)
        total = np.zeros(len(self.phrases), np.int64)
        at, state = np.arange(len(numbers)), np.zeros(len(numbers), np.int64)
        for word in range(self.levels):
            inside = at + word < len(numbers)
            at, state = at[inside], state[inside]
            fits = (numbers[at + word] >= 0) & (found.piece[at + word] == found.piece[at])
            at, state = at[fits], state[fits]
            for digit in range(self.digits):
                after = self.base[state] + self.symbols(numbers[at + word], digit)
                fits = self.check[after] == state
                at, state = at[fits], after[fits]
            reached = self.accepts[state]
            total += np.bincount(reached[reached >= 0], minlength=len(total))
        return total


def held_phrases(found: WordPlaces, seed: np.uint64, table: np.ndarray) -> pa.Array:
    """The distinct phrases of two or more words in a part of the texts that ``table`` finds frequent."""
    held, hashes = [], chained(found, seed, 1)
    frequent = in_table(table, hashes)
    for words in range(2, MAX_WORDS + 1):
        # A phrase's hash goes on from that of the phrase without its last word.
        hashes = stirred(hashes[:-1] + found.hashes[words - 1:])
        frequent = frequent[:-1] & frequent[1:]
        if words == 2:
            frequent &= found.piece[1:] == found.piece[:-1]
        frequent[frequent] = in_table(table, hashes[frequent])
        places = np.flatnonzero(frequent)
        _, first = np.unique(hashes[places], return_index=True)
        held.append(phrase_texts(found.words, places[first], words))
    return pa.concat_arrays(held)


def phrase_counts(docs: DataFrame, phrases: DataFrame, table: np.ndarray, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, phrase, n`` of all ``lang, phrase``, which ``table`` must find.

    The texts are read once, however many phrases there are: every part of them is searched with tries
    of the phrases it holds, at most ``trie_phrases`` in each."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, part in language_slices(batch):
                found = word_places(part, SEPARATORS, SPACES)
                held = held_phrases(found, language_seed(language), shared.value)
                for start in range(0, len(held), trie_phrases):
                    trie = PhraseTrie(held.slice(start, trie_phrases))
                    yield _rows(language, trie.phrases, trie.count(found))

    counted = docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.join(phrases, ["lang", "phrase"], "left_semi")


def part(first: str, size: str) -> F.Column:
    """Some words of ``words`` as a phrase."""
    return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")


def scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the least score over all cuts of a phrase in two, with the counts ``l`` and ``r`` of that cut."""
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).withColumns(
        {"left_part": part("1", "k"), "right_part": part("k + 1", "size(words) - k")})
    for side, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} DIV (CAST(l AS DECIMAL(20,0)) + r)")
    least = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, top: int = TOP,
                     trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of two to four words.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language. Phrases that mostly occur inside a longer one are left out. Texts are lower-cased (A-Z)
    and phrases do not cross punctuation or line ends. NULL texts are empty and NULL languages count as
    ``und``; repeated rows count each time; extra columns are ignored.
    """
    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    words = stored(word_counts(texts))
    longer, frequent = [], words.where(F.col("n") >= min_count)
    table = phrase_table(frequent)
    for size in range(2, MAX_WORDS + 1):
        longer.append(stored(candidates(texts, size, table, min_count)))
        table = table | phrase_table(longer[-1])
    counted = stored(phrase_counts(texts, reduce(DataFrame.unionByName, longer), table, trie_phrases).withColumn("words", F.split("phrase", " ")))
    best = scored(counted.withColumnRenamed("n", "a"), frequent.unionByName(counted.drop("words")))

    inner = counted.where("size(words) > 2").withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)"))).withColumn(
        "first", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    cover = inner.groupBy("lang", part("first", "size").alias("phrase")).agg(F.max("n").alias("longer"))
    kept = best.join(cover, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * a").drop("longer")
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = "ORDER BY score DESC, a DESC, phrase"
    shares = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    near = shares.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, share {order})")).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})").cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
