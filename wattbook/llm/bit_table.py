"""A table of bits for a set of hashes, small enough to broadcast however large the set is.

It finds every member of the set. It also lets others pass that share a member's bit, so it saves work
before an exact step and does not replace it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table for a frame of one column of 64-bit hashes."""
    bit = hashes.select((F.pmod(hashes[0], F.lit(BITS)) + 1).alias("bit"))  # Spark numbers bits from 1
    parts = bit.groupBy(F.expr("bitmap_bucket_number(bit)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():  # at most BITS bits in all
        table[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash has its bit set."""
    bits = hashes % BITS
    return table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 > 0


def possibly_in(hashes: DataFrame, column: Column | str) -> Column:
    """A filter that holds for every value of ``column`` in ``hashes`` and for few others."""
    shared = hashes.sparkSession.sparkContext.broadcast(bit_table(hashes))

    def look_up(values: pa.Array) -> pa.Array:
        return pa.array(in_table(shared.value, values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    return F.arrow_udf(look_up, "boolean")(column)
