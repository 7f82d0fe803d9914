"""Loading raw extracts with malformed rows set aside instead of turned into NULLs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.schemas import FLAT_TABLES, input_schema
from wattbook.session import stored
from wattbook.sources.delimited import has_other_width, read_with_malformed
from wattbook.sources.zones import TableStore

QUARANTINE = "quarantined_rows"
BAD_VALUE, BAD_WIDTH = "value", "width"


def load_with_quarantine(spark: SparkSession, sources: dict[str, str], store: TableStore, run_id: str) -> DataFrame:
    """Replace each curated table in ``sources`` (table name to raw files) by the well-formed rows of
    its extract, and the quarantine table by all others.

    A quarantined row keeps its ``dataset``, its ``raw`` text and the ``reason``: ``width`` for more or
    fewer fields than the header, else ``value`` for one that cannot be read as its column's type.
    A load that is complete under ``run_id`` is not repeated; one that stopped is done again. Returns
    :func:`load_report`.
    """
    if not store.is_committed(QUARANTINE, run_id):
        bad = []
        for name, files in sources.items():
            schema = input_schema(name)
            # Parsed once and with all columns, since values that nobody asks for are not checked.
            rows = stored(read_with_malformed(spark, files, schema, "_raw"))
            store.write(name, rows.where("_raw IS NULL").drop("_raw"), run_id)
            reason = F.when(has_other_width(F.col("_raw"), schema.names), BAD_WIDTH).otherwise(BAD_VALUE)
            bad.append(rows.where("_raw IS NOT NULL").select(F.lit(name).alias("dataset"), F.col("_raw").alias("raw"), reason.alias("reason")))
        # Written last, so that it marks the whole load as done.
        store.write(QUARANTINE, reduce(DataFrame.unionByName, bad), run_id)
    return load_report(store, run_id, sources)


def load_report(store: TableStore, run_id: str, names: Iterable[str] = tuple(FLAT_TABLES)) -> DataFrame:
    """``destination, loaded_rows, bad_values, bad_widths`` of one load, counted in the stored tables."""
    good = [store.read(n, run_id).select(F.lit(n).alias("destination"), F.lit("").alias("reason")) for n in names]
    rows = reduce(DataFrame.unionByName, [*good, store.read(QUARANTINE, run_id).select(F.col("dataset").alias("destination"), "reason")])
    return rows.groupBy("destination").agg(*[F.count_if(F.col("reason") == reason).alias(column) for reason, column in (
        ("", "loaded_rows"), (BAD_VALUE, "bad_values"), (BAD_WIDTH, "bad_widths"))])
