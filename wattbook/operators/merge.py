"""Incremental, replay-safe merging of reading batches into the staged readings table.

The staged table is Parquet partitioned by ``source``, ``batch`` and ``starttimemonthly`` and keeps each
distinct raw reading (all four columns) once, in the first batch that delivered it. A merge
compares a batch only with the months it touches (partition pruning) and writes with dynamic
partition overwrite of its own ``source`` and ``batch`` partitions, so re-running a batch after a failure
replaces any partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattbook.functions import reading_day
from wattbook.operators.meters import READING_COLUMNS, STAGED_COLUMNS, task_count, with_calendar

TABLE_DDL = (
    "cdscode string, streetaddress string, intervalreading_starttime string, "
    "intervalreadingenergydelivered decimal(18,3), starttimedaily date, source string, batch bigint, starttimemonthly date"
)


def _task_numbers(sizes: dict) -> tuple[int, Column]:
    """How many tasks a merge takes, and each reading's own; ``sizes`` has the readings of each month.

    Every task gets one month or, if that is large, a share of it.
    """
    spans, tasks = {}, 0
    for month, size in sizes.items():
        spans[month] = (tasks, task_count(size))
        tasks += task_count(size)

    def of_month(part: int) -> Column:
        known = [F.lit(x) for month, span in spans.items() if month is not None for x in (month, span[part])]
        undated = F.lit(spans.get(None, (0, 1))[part])
        return F.coalesce(F.create_map(*known)[F.col("starttimemonthly")], undated) if known else undated

    share = F.pmod(F.xxhash64(*READING_COLUMNS), of_month(1))
    return tasks, (of_month(0) + share).cast("int")


class StagedReadings:
    """The staged readings table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        Path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = Path(self.root)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def rows(self) -> DataFrame:
        """All stored rows, with their raw time text, batch and month."""
        schema = StructType.fromDDL(TABLE_DDL)
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def staged(self) -> DataFrame:
        """The table in the staged readings shape."""
        return self.rows().select(*STAGED_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: int, source: str = "batch") -> list:
        """Add the readings of ``batch`` that no other batch holds; returns the months touched.

        A delivery is known by its ``source`` (a stream or loader that numbers its own batches) and
        ``batch_id``; merging it again gives the same table. Batch and stored rows are shuffled once, by
        month and share of the month: that brings equal readings together, and new rows arrive as they
        are written. The more readings a month has, the more shares, so that no task outgrows its memory.
        """
        fresh = with_calendar(batch.select(*READING_COLUMNS)).drop("starttimedaily")
        sizes = dict(fresh.groupBy("starttimemonthly").count().collect())
        months = list(sizes)
        if not months:
            return []
        known = [m for m in months if m is not None]
        in_months = F.col("starttimemonthly").isin(known) if known else F.lit(False)
        if None in months:
            in_months = in_months | F.col("starttimemonthly").isNull()
        others = self.rows().where(in_months & ((F.col("source") != source) | (F.col("batch") != F.lit(batch_id))))
        rows = fresh.withColumn("stored", F.lit(False)).unionByName(
            others.select(*READING_COLUMNS, "starttimemonthly", F.lit(True).alias("stored")))
        for month, stored in others.groupBy("starttimemonthly").count().collect():
            sizes[month] += stored
        tasks, task = _task_numbers(sizes)
        new = rows.withColumn("task", task).repartitionById(tasks, F.col("task")).groupBy(
            *READING_COLUMNS, "starttimemonthly", "task").agg(F.max("stored").alias("stored")).where(~F.col("stored"))
        new = new.withColumns({"starttimedaily": reading_day("intervalreading_starttime"), "source": F.lit(source),
                               "batch": F.lit(batch_id).cast("bigint")})
        (new.select(*[f.name for f in StructType.fromDDL(TABLE_DDL).fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "batch", "starttimemonthly").parquet(self.root))
        return months
