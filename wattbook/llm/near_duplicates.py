"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint from its word shingles; fingerprints that differ in few bits
link their documents, and connected documents form a group. Only distinct fingerprints are
compared. Each is cut into segments, more of them than bits may differ, so that two linked
fingerprints share some whole ones and meet under a key of these. More segments give longer keys,
under which fewer unrelated fingerprints meet, but more keys for each fingerprint; the result is the
same. Candidates are then pruned by
the pigeonring principle: going round the ring of segments, some start has every run of
consecutive segments within its proportional share of the bit budget.

Groups of many close copies are not compared pair by pair. All fingerprints under a key are first
compared with the key's lowest and highest one; what these links connect is one cluster, and only
members of different clusters under the same key are compared afterwards.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import utf8
from wattbook.operators.graph import connected_components
from wattbook.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: With seven segments, linked fingerprints share three: 35 keys of 27 bits or more. Ten segments give
#: 210 keys of 36 bits or more, for corpora of billions of fingerprints.
SEGMENTS = 7
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles: a bit is set if over half the hashes set it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths + 1) - 1
    starts, stops = (stops - lengths)[:len(words) - size + 1].tolist(), stops[size - 1:].tolist()
    bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the signed 64-bit ``simhash`` of each text; texts without words and NULLs have 0."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return docs.withColumn("simhash", F.arrow_udf(hashed, "bigint")(text))


def segment_bounds(count: int) -> list[tuple[int, int]]:
    """First bit and width of ``count`` segments of nearly equal width."""
    return [(64 * i // count, 64 * (i + 1) // count - 64 * i // count) for i in range(count)]


def _segment(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def within_ring_budget(a: Column, b: Column, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> Column:
    """Whether some start on the ring has each run of k following segments differ in at most
    k * max_bits / segments bits. True for every pair within ``max_bits``."""
    differ = [F.bit_count(_segment(a.bitwiseXOR(b), *bounds)) for bounds in segment_bounds(segments)]
    chains = []
    for start in range(segments):
        sums = [reduce(lambda x, y: x + y, [differ[(start + j) % segments] for j in range(k)]) for k in range(1, segments + 1)]
        chains.append(reduce(lambda x, y: x & y, [s <= k * max_bits // segments for k, s in enumerate(sums, 1)]))
    return reduce(lambda x, y: x | y, chains)


def close(a: str, b: str, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> Column:
    """Ring filter first, then the full count of differing bits."""
    x, y = F.col(a), F.col(b)
    return within_ring_budget(x, y, max_bits, segments) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)


def segment_keys(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """One row per fingerprint and choice of segments that linked fingerprints may share."""
    shared, bounds = segments - max_bits, segment_bounds(segments)
    choices = list(combinations(bounds, max(0, shared)))
    room = max(width for _, width in bounds)
    if shared < 1 or room * shared + len(choices).bit_length() > 64:
        raise ValueError(f"{segments} segments can't find fingerprints that differ in {max_bits} bits")
    keys = []
    for n, chosen in enumerate(choices):
        parts = [F.shiftleft(_segment(F.col("simhash"), *one), room * k) for k, one in enumerate(chosen)]
        packed = reduce(lambda x, y: x.bitwiseOR(y), parts)
        # The number of the choice goes above the segments.
        keys.append(packed.bitwiseOR(F.shiftleft(F.lit(n).cast("bigint"), room * shared)))
    return prints.withColumn("key", F.explode(F.array(*keys)))


def linked_groups(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Connected groups of distinct ``simhash`` values.

    Returns ``node, component``, both fingerprints, for those that are linked to another one.
    """
    keys = stored(segment_keys(prints.select("simhash"), max_bits, segments))
    ends = keys.groupBy("key").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high")).where("low <> high")
    met = keys.join(ends, "key")
    stars = [met.where((F.col("simhash") != F.col(end)) & close("simhash", end, max_bits, segments)).select(
        F.col("simhash").alias("a"), F.col(end).alias("b")) for end in ("low", "high")]
    first = stored(stars[0].unionByName(stars[1]).distinct())
    cluster = stored(connected_components(first)).withColumnRenamed("node", "simhash")

    placed = keys.join(cluster, "simhash", "left").select("key", "simhash", F.coalesce("component", "simhash").alias("cluster"))
    mixed = placed.groupBy("key").agg(F.min("cluster").alias("main"), F.max("cluster").alias("last")).where("main <> last")
    rest = placed.join(mixed.select("key", "main"), "key")
    strays = rest.where("cluster <> main").select("key", F.col("simhash").alias("other"), F.col("cluster").alias("other_cluster"))
    second = rest.join(strays, "key").where(
        (F.col("cluster") != F.col("other_cluster")) & ((F.col("cluster") == F.col("main")) | (F.col("simhash") < F.col("other")))
        & close("simhash", "other", max_bits, segments)).select(F.col("simhash").alias("a"), F.col("other").alias("b"))
    return connected_components(first.unionByName(second))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``id, simhash, component_id`` of every row: the group's smallest document id.

    Documents without words share fingerprint 0 and are linked like any others. Repeated rows are
    returned as often as they occur; rows without an id link others like any row, and their group
    has a NULL component if no member has an id.
    """
    printed = stored(with_fingerprint(docs.select(id_column, text), text, shingle).select(id_column, "simhash"))
    prints = stored(printed.groupBy("simhash").agg(F.min(id_column).alias("first")))
    groups = linked_groups(prints, max_bits, segments).withColumnRenamed("node", "simhash")
    grouped = stored(prints.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = grouped.join(smallest, "component").select("simhash", "component_id")
    return printed.join(labelled, "simhash").select(id_column, "simhash", "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Rows that repeat this id are reduced to one as well. Rows without an id are kept, since no
    group can name them. Returns the columns of ``docs``.
    """
    groups = near_duplicate_groups(docs, id_column, text, **how)
    chosen = groups.where(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    kept = docs.join(chosen, id_column, "left_semi").dropDuplicates([id_column])
    return kept.unionByName(docs.where(F.col(id_column).isNull())).select(docs.columns)
