"""Loading the programme tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattbook.schemas import INPUT_DDL


class Tables(dict):
    """Name -> DataFrame mapping, loaded lazily from ``<folder>/<name>.parquet``.

    Nothing is read until a job asks for a table, and each table is scanned through the
    Parquet reader so that column pruning and filter push-down reach the files.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        super().__init__(overrides or {})
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        self[name] = df
        return df

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by other frames."""
        copy = Tables(self.spark, self.folder, dict(self))
        copy.update(frames)
        return copy


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Programme extracts are read with their declared column types."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    ddl = INPUT_DDL.get(name)
    if ddl is not None:
        declared = StructType.fromDDL(ddl)
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def load_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> Tables:
    """A lazily filled table mapping; ``names`` are read eagerly (only their schemas)."""
    tables = Tables(spark, folder)
    for name in names or []:
        tables[name]
    return tables
