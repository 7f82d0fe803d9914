"""Packing of tokenised documents into fixed-length training sequences.

Documents become pieces of at most one sequence. How pieces combine depends on their lengths
alone, so the plan is made from the number of pieces of each length, a table no longer than a
sequence. An index holds the sums of single lengths, pairs and triples. The plan starts each group of
equal sequences with the longest piece left and looks up one, two or three lengths that exactly fill
the gap and are still available; it takes as many
copies of this combination as the counts allow. Where nothing fills the gap exactly, the longest
piece that fits goes in and the search goes on for what remains. Pieces are then numbered within
their length and join their place in the plan.
"""

from __future__ import annotations

import re
import zlib
from codecs import charmap_decode
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.llm.words import join_ids, slices, split_words
from wattbook.session import stored

SEQUENCE = 2048
#: Words whose token ids a task remembers; the memory starts afresh when it is full.
REMEMBERED_WORDS = 800_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
#: Pieces of one length are numbered in this many independent shares.
SHARES = 64


#: Words of plain Latin letters, upper and lower case one to one, with marks that follow a word.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PROBE = "It's ÀÉ, Été... 'tis\tx1,2;\n don't!? <|endoftext|> Größe a_b  e\u0301t — ok."


class WordIds:
    """Token ids of whole texts through a memory of words.

    For vocabularies that drop white space and case, a text has the ids of its words, one after
    the other, and marks after a word are pieces of their own. Whether that holds is tried out on
    a probe text; for other vocabularies whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        table = [chr(b) for b in range(256)]
        for letter in map(chr, range(0xC0, 0x100)):
            for byte, shown in zip(letter.encode(), to_bytes.pre_tokenize_str(letter)[0][0]):
                table[byte] = shown
        self.shown = "".join(table)
        self.by_word = b"".join(map(self._word, PROBE.split())) == self._whole(PROBE)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(
                part if part.isascii() else charmap_decode(part.encode(), "strict", self.shown)[0])])
            self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            return self._part(plain[1].lower()) + self._part(plain[2])
        return self._whole(word)

    def _vocabulary(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.parts = {}, {"": b""}
        found = [self.known.get(w) for w in words]
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self.known[words[i]] = self._word(words[i])
        return found

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of an Arrow array without NULLs, in order."""
        if not self.by_word:
            for text in texts.to_pylist():
                yield np.frombuffer(self._whole(text), "<u4")
            return
        # Special tokens are told apart by case; without any, words are lower-cased first.
        lower = not pc.any(pc.match_substring(texts, "<|")).as_py()
        words, at, begins = split_words(texts, lower)
        ids, stops = join_ids(self._vocabulary(words.to_pylist()), at, begins)
        for start, stop in zip(stops[:-1].tolist(), stops[1:].tolist()):
            yield ids[start:stop]


def cut(ids: bytes, size: int = SEQUENCE) -> list[dict[str, int]]:
    """Pieces of at most ``size`` ids with their start, length and checksum."""
    return [{"piece": n, "start": n * size, "length": len(part := ids[at:at + 4 * size]) // 4, "ids_crc32": zlib.crc32(part)}
            for n, at in enumerate(range(0, len(ids), 4 * size))]


def document_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                    end_id: int = 0, size: int = SEQUENCE) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` of every document: its ids, then ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, end = WordIds(tokenizer_json), end_id.to_bytes(4, "little")
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for texts in batches:
            yield pa.array([cut(found.tobytes() + end, size) for part in slices(texts) for found in ids.encode(part)], pa.list_(kind))

    # Without this mark, the filter that Spark derives from inline() would encode every text again.
    encoded = F.arrow_udf(pieces, PIECES).asNondeterministic()
    return docs.select(id_column, encoded(text).alias("pieces")).select(id_column, F.inline("pieces"))


class LengthSums:
    """Single, pair and triple sums of the lengths at hand, to find what exactly fills a gap.

    ``count`` holds the number of pieces left of each length and may only fall. A combination that
    has run out never comes back, so each sum remembers how far its combinations are used up.
    """

    def __init__(self, count: list[int]):
        self.count = count
        self.lengths = np.flatnonzero(count)[::-1].tolist()
        present, size = np.array(self.lengths, np.int64), len(count) - 1
        high, low = (a.ravel() for a in np.meshgrid(present, present, indexing="ij"))
        fits = (high >= low) & (high + low <= size)
        high, total = high[fits], (high + low)[fits]
        order = np.argsort(total, kind="stable")  # the larger part of each sum's pairs stays in falling order
        self.high = high[order].tolist()
        self.next_pair = np.searchsorted(total[order], np.arange(size + 2)).tolist()
        self.end_pair = self.next_pair[1:]
        self.next_triple = np.searchsorted(-present, 2 - np.arange(size + 1)).tolist()  # the first part leaves room for two

    def _available(self, *parts: int) -> bool:
        count = self.count
        return all([count[p] for p in parts]) and (len(set(parts)) == len(parts) or all(count[p] >= parts.count(p) for p in parts))

    def _pair(self, total: int) -> tuple[int, int] | None:
        while self.next_pair[total] < self.end_pair[total]:
            high = self.high[self.next_pair[total]]
            if self._available(high, total - high):
                return high, total - high
            self.next_pair[total] += 1
        return None

    def _triple(self, total: int) -> tuple[int, int, int] | None:
        for place in range(self.next_triple[total], len(self.lengths)):
            self.next_triple[total], first = place, self.lengths[place]
            rest = total - first
            if self.count[first] and self._pair(rest):
                for at in range(self.next_pair[rest], self.end_pair[rest]):
                    if self._available(first, high := self.high[at], rest - high):
                        return first, high, rest - high
        self.next_triple[total] = len(self.lengths)
        return None

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap``."""
        return (gap,) if self.count[gap] else self._pair(gap) or self._triple(gap)


def packing_plan(lengths: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Groups of equal sequences as ``(copies, lengths in order)`` that use every piece once."""
    count = [lengths.get(length, 0) for length in range(size + 1)]
    plan, sums = [], LengthSums(count)

    def longest(room: int) -> int:
        while room and not count[room]:
            room -= 1
        return room

    top = size
    while top := longest(top):
        chosen = [top]
        count[top] -= 1
        while gap := size - sum(chosen):
            fill = sums.fill(gap) or ((fits,) if (fits := longest(gap)) else ())
            if not fill:
                break
            for length in fill:
                count[length] -= 1
            chosen.extend(fill)
        needed = Counter(chosen)
        more = min(count[length] // n for length, n in needed.items())
        for length, n in needed.items():
            count[length] -= more * n
        plan.append((1 + more, tuple(chosen)))
    return plan


def plan_places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first, stop, first_sequence, offset)``: pieces number ``first`` up to ``stop`` of a
    length go to consecutive sequences at one offset."""
    used, places, sequence = {}, [], 0
    for copies, lengths in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            places.append((length, first, first + copies, sequence, offset))
            used[length] = first + copies
            offset += length
        sequence += copies
    return places


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``size``.

    Every row is placed exactly once, repeated rows included; sequences are filled from offset 0
    without gaps. The frame is read more than once, so callers store it first. Only counts per
    length reach the driver, and the plan it returns has a few places per length. Pieces as long as
    a sequence need no plan: each is a sequence of its own, with a negative number.
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    spread = pieces.where(F.col("length") < size).withColumn("share", F.pmod(F.xxhash64(*pieces.columns), F.lit(SHARES)).cast("int"))
    counts = spread.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")).orderBy("length", "share").collect()
    totals, before = {}, []
    for length, share, n in counts:
        before.append((length, share, totals.get(length, 0)))
        totals[length] = totals.get(length, 0) + n
    places = plan_places(packing_plan(totals, size))
    numbered = spread.withColumn("n", F.row_number().over(Window.partitionBy("length", "share").orderBy(*pieces.columns)))
    shares = spark.createDataFrame(before, "length bigint, share int, before bigint")
    runs = spark.createDataFrame(places, "length bigint, first bigint, stop bigint, first_sequence bigint, place bigint")
    # One row per length with its runs in order keeps the join an equality on the length.
    runs = runs.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "stop", "first_sequence", "place"))).alias("runs"))
    at = numbered.join(F.broadcast(shares), ["length", "share"]).join(F.broadcast(runs), "length").withColumn(
        "number", F.col("before") + F.col("n") - 1)
    run = at.withColumn("run", F.expr("filter(runs, r -> r.first <= number AND number < r.stop)[0]"))
    return run.select(*pieces.columns, (F.col("run.first_sequence") + F.col("number") - F.col("run.first")).alias("sequence_id"),
                      F.col("run.place").alias("offset")).unionByName(full)


def packed_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                     end_id: int = 0, size: int = SEQUENCE) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its sequence and offset.

    A NULL or empty text is a piece of one id, the end id. Documents longer than a sequence are
    cut into full pieces and a rest; repeated rows are packed as often as they occur.
    """
    return pack(stored(document_pieces(docs, tokenizer_file, id_column, text, end_id, size)), size)
