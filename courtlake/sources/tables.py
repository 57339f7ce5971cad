"""Reading the raw source tables of a landing folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlake import schemas


class SourceTables:
    """The landed source tables under one folder, one Parquet dataset per table.

    ``SourceTables(spark, root).stats`` reads ``<root>/stats.parquet`` with the
    declared schema; reads are lazy, so only the columns a job uses are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Path pattern for streaming reads: matches the table whether it is one
        file or a folder of files (a streaming file source needs a pattern or a folder)."""
        return f"{self.root}/{name}.parquet*"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.SOURCES[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES:
            return self.read(name)
        raise AttributeError(name)
