"""Dated history of a table that arrives as whole deliveries, each replacing the one before.

A version is an unbroken run of deliveries that hold a row with the same values in every column. A
merge writes one folder per delivery: the versions still valid after it, and those that it ended. It
reads only what the delivery before it left valid, so its cost follows the size of a delivery and not
the length of the history. Spark's job commit completes the folder in one step; what a stopped merge
has written is never read and is replaced when the delivery is merged again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.sources.zones import TableStore


class DeliveryHistory:
    """The history ``name`` in a table store."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def deliveries(self) -> list[str]:
        """Dates of the merged deliveries, oldest first."""
        return sorted(self.store.committed_versions(self.name))

    def merge(self, delivery: DataFrame, day: _dt.date) -> None:
        """Add the delivery of ``day``. One that is merged already changes nothing.

        Rows are compared as a whole, NULL equal to NULL and text exact; rows repeated within the
        delivery count once. Deliveries arrive in the order of their dates: one from before the last
        merged day is an error, since it would change versions that have been reported.
        """
        done, stamp = self.deliveries(), day.isoformat()
        if stamp in done:
            return
        if done and stamp < done[-1]:
            raise ValueError(f"{self.name}: the delivery of {stamp} comes after that of {done[-1]} was merged")
        columns, now = delivery.columns, F.lit(day)
        rows = delivery.withColumns({"valid_from": now, "held": F.lit(True)})
        if done:
            valid = self.store.read(self.name, done[-1]).where("NOT ended").drop("ended", "valid_to")
            rows = rows.unionByName(valid.withColumn("held", F.lit(False)))
        # One aggregation tells apart what goes on, what begins and what ends.
        versions = rows.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("held").alias("held"))
        ended = ~F.col("held")
        self.store.write(self.name, versions.select(
            *columns, "valid_from", F.when(ended, now).alias("valid_to"), ended.alias("ended")), stamp, partition_by=["ended"])

    def versions(self) -> DataFrame:
        """All versions with ``valid_from`` and ``valid_to``, the day of the first delivery without
        them; it is NULL for those that the last delivery holds."""
        done = self.deliveries()
        if not done:
            raise FileNotFoundError(f"{self.name} has no merged delivery")
        folders = [self.store.version_path(self.name, stamp) for stamp in done]
        ended = self.store.spark.read.option("basePath", f"{self.store.root}/{self.name}").parquet(*folders)
        return ended.where(F.col("ended") | (F.col("run") == done[-1])).drop("ended", "run")
