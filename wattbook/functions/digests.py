"""Salted, iterated SHA-256 digests as native column expressions.

H(v, s) = hex(SHA256^512(v || s)) || s, where every round after the first hashes the previous
round's lower-case hex text (UTF-8). This is a compatibility format for stored values, not a
recommended way to store new passwords.
"""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ROUNDS = 512
SALT_LENGTH = 8
SALT_ALPHABET = string.ascii_letters + string.digits  # the 62 ASCII letters and digits


def salted_digest(value: Column, salt: Column, rounds: int = ROUNDS) -> Column:
    """H(value, salt); NULL when either is NULL. Runs in the JVM as a fold over a sequence."""
    first = F.sha2(F.concat(value, salt), 256)
    folded = F.aggregate(F.sequence(F.lit(2), F.lit(rounds)), first, lambda acc, _: F.sha2(acc, 256))
    return F.concat(folded, salt)


def spread(df: DataFrame) -> DataFrame:
    """The same rows dealt out to all cores, since a digest costs far more than its row's size tells."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism)


def key_salt(key: Column, width: int = SALT_LENGTH) -> Column:
    """A deterministic salt: the key in decimal, left-padded with zeros to ``width`` characters."""
    text = key.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def stored_salt(digest: Column, width: int = SALT_LENGTH) -> Column:
    """The salt kept at the end of a stored digest."""
    return F.substring(digest, -width, width)


def _draw_salts(batches):
    import pyarrow as pa

    rng = secrets.SystemRandom()
    for batch in batches:
        n = batch.num_rows
        salts = ["".join(rng.choice(SALT_ALPHABET) for _ in range(SALT_LENGTH)) for _ in range(n)]
        yield batch.append_column("salt", pa.array(salts, type=pa.string()))


def with_fresh_salts(df: DataFrame) -> DataFrame:
    """Adds a ``salt`` column of 8 characters from a cryptographically secure source.

    The draw runs per Arrow batch inside the executors. Recomputing it gives new salts, so
    callers must store the result before reusing it.
    """
    schema = StructType(list(df.schema.fields) + [StructField("salt", StringType(), True)])
    return df.mapInArrow(_draw_salts, schema)
