"""Streaming versions of the reading jobs.

Files of readings arrive in a landing folder in any order and any number of batches. Each
micro-batch is merged into the staged readings table (exact repeats across all batches count
once), and the result tables are recomputed only for the months the batch touched, then
written with dynamic partition overwrite. The stream's checkpoint records source progress;
the merge and the month rewrites are idempotent per batch, so a restarted query neither loses
nor double-counts readings. No streaming state grows with the data: the staged table itself
is the state, and late readings simply update their month.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattbook.functions import interval_start
from wattbook.operators.meters import usage_by_meter
from wattbook.operators.merge import StagedReadings
from wattbook.plans import readings as reading_jobs
from wattbook.schemas import input_schema

LATE_DELAY_HOURS = 24


def reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files in ``landing``, read with the declared schema."""
    reader = spark.readStream.schema(input_schema("meter_readings"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _months_filter(months: list) -> F.Column:
    known = [m for m in months if m is not None]
    cond = F.col("starttimemonthly").isin(known) if known else F.lit(False)
    if None in months:
        cond = cond | F.col("starttimemonthly").isNull()
    return cond


def _source(checkpoint: str) -> str:
    """Name of a stream's deliveries: batch numbers are only unique within one checkpoint folder."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _rewrite_months(df: DataFrame, path: str, months: list) -> None:
    """Replace the given month partitions. Each also gets a row without values, so that a month
    whose last result row is gone is replaced too; ``read_result`` leaves these rows out."""
    marks = df.sparkSession.createDataFrame([(m,) for m in months], "starttimemonthly date")
    df.unionByName(marks, allowMissingColumns=True).hint("rebalance", "starttimemonthly").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "starttimemonthly").parquet(path)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_stream(stream: DataFrame, staged_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Continuously stage arriving readings into ``staged_root``."""
    spark = stream.sparkSession
    table = StagedReadings(spark, staged_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, _source(checkpoint))

    return _start(stream, handle, checkpoint, **kw)


def usage_stream(stream: DataFrame, staged_root: str, result_root: str, checkpoint: str, bucket: str, **kw):
    """Keep daily (``bucket='day'``) or monthly (``'month'``) usage per meter current."""
    spark = stream.sparkSession
    table = StagedReadings(spark, staged_root)
    column = {"day": "starttimedaily", "month": "starttimemonthly"}[bucket]

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = table.merge(batch, batch_id, _source(checkpoint))
        if not months:
            return
        touched = table.staged().where(_months_filter(months))
        result = usage_by_meter(touched, column, bucket)
        if bucket == "day":
            result = result.withColumn("starttimemonthly", F.trunc(bucket, "month"))
        else:
            result = result.withColumn("starttimemonthly", F.col(bucket))
        _rewrite_months(result, result_root, months)

    return _start(stream, handle, checkpoint, **kw)


def high_usage_stream(stream: DataFrame, staged_root: str, alert_root: str, checkpoint: str,
                      threshold=reading_jobs.HIGH_USAGE_KWH, **kw) -> StreamingQuery:
    """One alert row per meter hour above ``threshold``, its total kept current."""
    spark = stream.sparkSession
    table = StagedReadings(spark, staged_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = table.merge(batch, batch_id, _source(checkpoint))
        if not months:
            return
        rows = table.rows().where(_months_filter(months)).drop("source", "batch")
        alerts = reading_jobs.high_usage_hours_from(rows, threshold).withColumn(
            "starttimemonthly", F.trunc(F.to_date("hour_start"), "month"))
        _rewrite_months(alerts, alert_root, months)

    return _start(stream, handle, checkpoint, **kw)


def late_reading_stream(stream: DataFrame, staged_root: str, report_root: str, checkpoint: str,
                        delay_hours: int = LATE_DELAY_HOURS, **kw) -> StreamingQuery:
    """Record readings that arrive behind the event-time watermark.

    The watermark of a batch is the latest interval start seen in all earlier batches minus
    ``delay_hours``; a reading of the batch that starts before it is late. Late rows are
    written under their stream and batch id (replacing any partial attempt), together with the
    watermark they missed. A stream with a new checkpoint adds to what earlier ones have recorded.
    """
    spark = stream.sparkSession
    table = StagedReadings(spark, staged_root)
    late_root = f"{report_root.rstrip('/')}/late"
    schema = StructType.fromDDL("batch bigint, max_start timestamp_ntz")
    source = _source(checkpoint)
    marks_root = f"{report_root.rstrip('/')}/marks/{source}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        Path = spark._jvm.org.apache.hadoop.fs.Path
        fs = Path(marks_root).getFileSystem(spark._jsc.hadoopConfiguration())
        marks = (spark.read.schema(schema).parquet(marks_root) if fs.exists(Path(marks_root))
                 else spark.createDataFrame([], schema))
        earlier = marks.where(F.col("batch") < batch_id).agg(F.max("max_start").alias("m")).collect()[0]["m"]
        events = batch.withColumn("event_start", interval_start("intervalreading_starttime"))
        seen = events.agg(F.max("event_start").alias("m")).collect()[0]["m"]
        top = max([t for t in (earlier, seen) if t is not None], default=None)
        spark.createDataFrame([(batch_id, top)], schema).write.mode("overwrite").parquet(
            f"{marks_root}/batch={batch_id}")
        if earlier is not None:
            seen_until = F.lit(earlier.isoformat(sep=" ")).cast("timestamp_ntz")
            watermark = seen_until - F.expr(f"INTERVAL {delay_hours} HOURS")
            late = events.where(F.col("event_start") < watermark).select(
                "cdscode", "streetaddress", "intervalreading_starttime", "intervalreadingenergydelivered",
                "event_start", watermark.alias("watermark"), F.lit(source).alias("source"), F.lit(batch_id).cast("bigint").alias("batch"))
            late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "source", "batch").parquet(late_root)
        table.merge(batch, batch_id, source)

    return _start(stream, handle, checkpoint, **kw)


def late_reading_report(spark: SparkSession, report_root: str) -> DataFrame:
    """Per site code: late readings so far, the largest lateness in hours and the batches affected."""
    late_root = f"{report_root.rstrip('/')}/late"
    schema = StructType.fromDDL(
        "cdscode string, streetaddress string, intervalreading_starttime string, "
        "intervalreadingenergydelivered decimal(18,3), event_start timestamp_ntz, watermark timestamp_ntz, source string, batch bigint")
    Path = spark._jvm.org.apache.hadoop.fs.Path
    fs = Path(late_root).getFileSystem(spark._jsc.hadoopConfiguration())
    late = spark.read.schema(schema).parquet(late_root) if fs.exists(Path(late_root)) else spark.createDataFrame(
        [], schema)
    lateness = (F.unix_micros(F.col("watermark").cast("timestamp")) - F.unix_micros(
        F.col("event_start").cast("timestamp"))) / 3.6e9
    return late.groupBy("cdscode").agg(
        F.count(F.lit(1)).alias("late_readings"), F.max(lateness).alias("max_hours_behind_watermark"),
        F.count_distinct("source", "batch").alias("batches"))


def read_result(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """A result table written by the streams (the month partition column dropped)."""
    return spark.read.schema(StructType.fromDDL(ddl + ", starttimemonthly date")).parquet(root).drop(
        "starttimemonthly").dropna("all")
