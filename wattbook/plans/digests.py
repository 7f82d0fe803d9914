"""Masking and reconciling a sensitive column with salted digests across whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.digests import key_salt, salted_digest, spread, stored_salt, with_fresh_salts


def digest_column(tables, table: str = "customer", key: str = "c_custkey", column: str = "c_name") -> DataFrame:
    """Each row's key and the digest of ``column`` salted with the zero-padded key."""
    df = spread(tables[table].select(key, column))
    return df.select(key, salted_digest(F.col(column), key_salt(F.col(key))).alias("digest"))


def digest_with_fresh_salts(tables, store, table: str = "customer", key: str = "c_custkey",
                            column: str = "c_name") -> DataFrame:
    """Each row's key, a fresh random salt and the salted digest, stored once and read back.

    ``store`` persists a DataFrame and returns a frame over the stored copy (for example
    :func:`wattbook.sources.zones.store_parquet` bound to a path, or ``DataFrame.checkpoint``),
    so that later readers never draw new salts.
    """
    salted = with_fresh_salts(spread(tables[table].select(key, column)))
    digested = salted.select(key, "salt", salted_digest(F.col(column), F.col("salt")).alias("digest"))
    return store(digested)


def reconcile_digests(values: DataFrame, stored: DataFrame, key: str = "c_custkey", column: str = "c_name",
                      digest: str = "stored") -> DataFrame:
    """Whether each stored digest still matches the current value, re-hashed with its own salt.

    Keys present on both sides pair every row with every row of the same key.
    """
    pairs = spread(values.select(key, column).join(stored.select(key, digest), key))
    again = salted_digest(F.col(column), stored_salt(F.col(digest)))
    return pairs.select(key, (again == F.col(digest)).alias("matches"))


DIGEST_COLUMN_SQL = """
SELECT c_custkey,
  list_reduce(list_prepend(sha256(c_name || lpad(CAST(c_custkey AS VARCHAR), 8, '0')), range(511)::VARCHAR[]),
              lambda h, x: sha256(h)) || lpad(CAST(c_custkey AS VARCHAR), 8, '0') AS digest
FROM customer
"""
