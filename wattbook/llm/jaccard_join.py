"""Documents that share most of their word shingles, by an exact join in the Jaccard metric space.

A text's set holds its distinct word shingles. Two sets are linked when their Jaccard distance is at
most a radius; linked documents form components. Equal sets are joined once, under one digest.

The join divides the space into regions around pivots, over and over, and puts a document also into
the regions beyond its own whose members could lie within the radius:

* The first pivots are the shingles themselves, taken as sets of one. A document is equally near to
  all of its shingles; the rarest counts as the nearest. A linked document can lack only so many of
  them, so both meet in a region if each goes to its rarest shingles up to that number.
* Every region that still holds unlinked groups then gets documents as pivots. A document belongs to
  the region of the nearest one, and by the triangle inequality no linked document is missed if it
  also joins the regions of pivots that are at most two radii further away.
* What pivots link is one group from then on, and regions within one group are done. When few pairs
  of different groups are left, these are compared directly.

Distances in the second step are those between bags of shingle classes: the Jaccard distance of these
bags is a metric too and never exceeds that of the sets, so it can rule pairs out. Every link is
confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.bit_table import possibly_in
from wattbook.llm.words import PLACE_BYTES, slices, stirred, word_places
from wattbook.operators.graph import connected_components
from wattbook.session import stored

SHINGLE_WORDS = 4
#: Least share of common shingles among all shingles of two linked documents, in percent.
MIN_PERCENT = 85
#: Classes of shingles by hash whose sizes tell rare shingles from frequent ones.
RARITY_CLASSES = 1 << 18
#: Classes of shingles that make up a document's bag.
BAG_CLASSES = 1 << 10
#: Document pivots of a region in each round.
PIVOTS = 4
#: Regions are compared directly once they hold at most this many pairs for each of their rows.
PAIRS_PER_ROW = 4
SLACK = 1e-9


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of every text, one text after the other, and where
    texts begin. A text with fewer words has one shingle of all of them."""
    found = word_places(texts)
    chains = [found.hashes]  # hashes of one, two, ... words from every place
    for n in range(1, size):
        longer = chains[-1].copy()
        longer[:len(longer) - n] = stirred(longer[:len(longer) - n]) + found.hashes[n:]
        chains.append(longer)
    values, begins = [], [0]
    for start, stop in zip(found.begins[:-1].tolist(), found.begins[1:].tolist()):
        words = min(stop - start, size)
        own = np.sort(stirred(chains[words - 1][start:stop - words + 1] + np.uint64(words))) if words else found.hashes[:0]
        own = own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own
        values.append(own)
        begins.append(begins[-1] + len(own))
    return np.concatenate(values) if values else np.zeros(0, np.uint64), np.array(begins)


def rarity(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Number of shingles in each class, over all documents: an order, rare ones first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CLASSES, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), PLACE_BYTES):
                total += np.bincount((shingle_sets(part, size)[0] % RARITY_CLASSES).astype(np.int64), minlength=RARITY_CLASSES)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["class", "n"])

    found = docs.select(text).mapInArrow(count, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(RARITY_CLASSES, np.int64)
    result[found["class"].to_numpy()] = found["n"].to_numpy()
    return result


def digest(values: np.ndarray) -> int:
    """A signed 64-bit digest of a sorted set."""
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(values.tobytes())).view(np.int64))


def with_set(docs: DataFrame, order: np.ndarray, text: str, size: int, min_percent: int) -> DataFrame:
    """Add ``sets``: digest ``node``, number of shingles ``n`` and the rarest shingles as ``keys``."""
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nodes, sizes, keys, ends = [], [], [], [0]
            for part in slices(batch, PLACE_BYTES):
                values, begins = shingle_sets(part, size)
                rank = shared.value[(values % RARITY_CLASSES).astype(np.int64)]
                for start, stop in zip(begins[:-1].tolist(), begins[1:].tolist()):
                    own, n = values[start:stop], stop - start
                    lacking = n - -(-min_percent * n // 100)  # shingles that a linked document may lack
                    keys.append(own[np.argsort(rank[start:stop], kind="stable")[:lacking + 1]])
                    nodes.append(digest(own))
                    sizes.append(n)
                    ends.append(ends[-1] + len(keys[-1]))
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), listed], ["node", "n", "keys"])

    return docs.withColumn("sets", F.arrow_udf(describe, "struct<node:bigint,n:bigint,keys:array<bigint>>")(text))


def with_bag(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Add ``whole``: digest ``node``, size ``n``, all ``shingles`` and the ``bag`` of their classes."""

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in slices(batch, PLACE_BYTES):
                values, begins = shingle_sets(part, size)
                for start, stop in zip(begins[:-1], begins[1:]):
                    own = values[start:stop]
                    bag = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=BAG_CLASSES)
                    rows.append((digest(own), len(own), own.tobytes(), np.minimum(bag, 255).astype(np.uint8).tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                             ["node", "n", "shingles", "bag"])

    return docs.withColumn("whole", F.arrow_udf(describe, "struct<node:bigint,n:bigint,shingles:binary,bag:binary>").asNondeterministic()(text))


def bag_distances(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    """Jaccard distances of bags. What a class holds beyond 255 shingles is counted together."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, BAG_CLASSES).astype(np.int16) for v in (a, b))
    n, m = size_a.to_numpy(), size_b.to_numpy()
    differ = np.abs(x - y).sum(1, dtype=np.int64) + np.abs((n - x.sum(1, dtype=np.int64)) - (m - y.sum(1, dtype=np.int64)))
    return pa.array(2 * differ / np.maximum(n + m + differ, 1))


def common_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Sizes of the intersections of sorted sets."""
    found = []
    for x, y in zip(a, b):
        both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)]))
        found.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(found, pa.int64())


class JaccardSpace:
    """The sets that take part in the join, and the distances between them."""

    def __init__(self, sets: DataFrame, min_percent: int):
        self.sets, self.min_percent, self.radius = sets, min_percent, 1 - min_percent / 100

    def _both(self, pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def distances(self, pairs: DataFrame) -> DataFrame:
        """``a, b, distance`` between the bags of distinct pairs."""
        measure = F.arrow_udf(bag_distances, "double")
        return self._both(pairs, self.sets, "bag").select("a", "b", measure("bag_a", "bag_b", "n_a", "n_b").alias("distance"))

    def links(self, measured: DataFrame) -> DataFrame:
        """``a, b`` of the measured pairs whose sets lie within the radius."""
        near = stored(measured.where(F.col("distance") <= self.radius + SLACK).select("a", "b"))
        # Whole sets are large, so only those of the pairs are shuffled.
        met = self.sets.where(possibly_in(near.select(F.explode(F.array("a", "b"))), "node"))
        common = F.arrow_udf(common_shingles, "bigint").asNondeterministic()  # counted once for each pair
        counted = self._both(near, met, "shingles").select("a", "b", "n_a", "n_b", common("shingles_a", "shingles_b").alias("both"))
        return counted.where(F.expr(f"100 * both >= {self.min_percent} * (n_a + n_b - both)")).select("a", "b")


def open_regions(regions: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``region, node, grp, at`` of the regions with more than one group. Regions with the same
    members become one, in which a member has its least place ``at``."""
    members = regions.withColumn("grp", F.col("node")) if groups is None else regions.join(
        groups.select("node", F.col("component").alias("grp")), "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    marks = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"mark{i}") for i in range(2)]
    known = members.groupBy("region").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), *marks).where("low <> high")
    same = known.select("region", F.xxhash64("mark0", "mark1").alias("same"))
    return stored(members.join(same, "region").groupBy(F.col("same").alias("region"), "node", "grp").agg(F.min("at").alias("at")))


def pairs_left(members: DataFrame) -> tuple[int, int]:
    """Rows in open regions, and pairs of different groups within them."""
    sizes = members.groupBy("region", "grp").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("region").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    rows, pairs = sizes.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
    return int(rows or 0), int(pairs or 0)


def divided(members: DataFrame, space: JaccardSpace, number: int) -> tuple[DataFrame, DataFrame]:
    """One round of document pivots: new links, and the regions around the pivots.

    A region whose parts would overlap so much that they held over half its pairs stays whole."""
    # The same order in all regions, so that regions with common members have common pivots.
    chosen = [F.min_by("node", F.xxhash64("node", F.lit(PIVOTS * number + i))) for i in range(PIVOTS)]
    pivots = members.groupBy("region").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
    reach = stored(members.join(pivots, "region").select("region", "node", "at", F.explode("pivots").alias("pivot")))
    pairs = reach.where("node <> pivot").select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
    measured = stored(space.distances(pairs))
    both = measured.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "distance").unionByName(
        measured.select(F.col("b").alias("node"), F.col("a").alias("pivot"), "distance"))
    far = reach.join(both, ["node", "pivot"], "left").fillna(0.0, ["distance"])
    nearest = far.groupBy("region", "node").agg(F.min("distance").alias("nearest"))
    inside = stored(far.join(nearest, ["region", "node"]).where(F.col("distance") <= F.col("nearest") + 2 * space.radius + SLACK).select(
        "region", "pivot", "node", "at"))
    square = F.count(F.lit(1)).cast("double") * F.count(F.lit(1))
    parts = inside.groupBy("region", "pivot").agg(square.alias("pairs")).groupBy("region").agg(F.sum("pairs").alias("pairs"))
    whole = members.groupBy("region").agg(square.alias("before"))
    split = parts.join(whole, "region").select("region", F.expr("2 * pairs <= before").alias("split"))
    return space.links(measured), inside.join(split, "region").groupBy(
        F.when(F.col("split"), F.xxhash64("region", "pivot")).otherwise(F.col("region")).alias("region"), "node").agg(F.min("at").alias("at"))


def direct_pairs(members: DataFrame, space: JaccardSpace) -> DataFrame:
    """Distinct pairs ``a, b`` of different groups within regions that could lie within the radius.

    Of two linked sets, each lacks the shingles before the first common one in the other's order."""
    sized = members.join(space.sets.select("node", "n"), "node")
    placed = sized.join(members.groupBy("region").agg(F.min("grp").alias("main")), "region")
    strays = placed.where("grp <> main").select("region", *[F.col(c).alias(f"other_{c}") for c in ("node", "grp", "at", "n")])
    common = "least(n - at, other_n - other_at)"
    met = placed.join(strays, "region").where(
        f"grp <> other_grp AND (grp = main OR node < other_node) AND 100 * {common} >= {space.min_percent} * greatest("
        f"{common} + at + other_at, n + other_n - {common})")
    return met.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()


def linked_sets(regions: DataFrame, space: JaccardSpace) -> DataFrame:
    """``node, component`` of all sets that are linked to another one in the same region."""
    links, groups, number, before = [], None, 0, 0
    while True:
        members = open_regions(regions, groups)
        rows, pairs = pairs_left(members)
        if number and (pairs <= PAIRS_PER_ROW * rows or 4 * pairs > 3 * before):
            links.append(space.links(stored(space.distances(direct_pairs(members, space)))))
            return connected_components(reduce(DataFrame.unionByName, links))
        found, regions = divided(members, space, number)
        links.append(stored(found))
        groups = stored(connected_components(reduce(DataFrame.unionByName, links)))
        number, before = number + 1, pairs


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                   min_percent: int = MIN_PERCENT) -> DataFrame:
    """``id, n_shingles, component_id`` of every row: the size of its set of lower-cased word
    shingles and the smallest id that links lead to.

    Documents are linked when the shingles they have in common are at least ``min_percent`` of those
    that either has. NULL texts and texts without words have an empty set and are linked with
    nothing. Repeated rows are returned as often as they occur; rows without an id link others but
    have a NULL component if no member has one. Extra columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    # Texts are found again by their hash, since ids may be missing or repeated.
    keyed = with_set(texts, rarity(texts, "body", shingle), "body", shingle, min_percent).select(
        "id", F.xxhash64("body").alias("body_key"), "sets.*")
    sets = stored(keyed)
    distinct = stored(sets.where("n > 0").select("node", "keys", "body_key").dropDuplicates(["node"]))
    keys = distinct.select("node", F.posexplode("keys").alias("at", "region"))
    shared = stored(keys.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("region"))
    met = stored(keys.where(possibly_in(shared, "region")).join(shared, "region"))
    wanted = stored(distinct.select("node", "body_key").join(met.select("node").distinct(), "node"))
    bodies = texts.withColumn("body_key", F.xxhash64("body")).select("body_key", "body").where(
        possibly_in(wanted.select("body_key"), "body_key")).dropDuplicates(["body_key"]).join(wanted, "body_key")
    whole = stored(with_bag(bodies, "body", shingle).where("whole.node = node").select("whole.*"))
    found = linked_sets(met.select("region", "node", "at"), JaccardSpace(whole, min_percent))
    grouped = sets.join(found, "node", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))
