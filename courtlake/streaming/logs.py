"""The application log as a stream: hourly counts and the hourly table.

Counts are a stateful windowed aggregation on event time.  It has no watermark,
so no row is too late to count; the state is one small row per hour and level.
Every micro-batch emits the groups it updated, stored per batch so a replayed batch overwrites its own output, and
the table is read as the latest count of each group.  The hourly table is a
file sink, whose commit log gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlake import schemas
from courtlake.sources import logs as log_table
from courtlake.sources import storage

HOURLY_COUNTS = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def hourly_counts_stream(logs: DataFrame) -> DataFrame:
    """Running counts per UTC hour (a one-hour event-time window) and level."""
    return (logs.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", "1 hour"), "level")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("hour"), "level", "events"))


def run_log_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes everything landed under ``source``; returns the current counts."""
    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    query = (hourly_counts_stream(_log_stream(spark, source, max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_log_counts(spark, output)


def read_log_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted count of each (hour, level)."""
    updates = spark.read.schema(HOURLY_COUNTS).parquet(output)
    latest = updates.groupBy("hour", "level").agg(F.max_by("events", "batch_id").alias("events"))
    return latest.select("hour", "level", F.col("events").cast("bigint"))


def run_hourly_log_table_stream(spark: SparkSession, source: str, table: str, work: str,
                                max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Writes accepted rows into the hourly table and rejected rows into its
    quarantine, both as exactly-once file sinks; returns both tables."""
    logs = _log_stream(spark, source, max_files_per_trigger)
    accepted = (log_table.as_stored(log_table.accepted_log_rows(logs)).writeStream.format("parquet")
                .partitionBy(*log_table.PARTITIONS).option("checkpointLocation", f"{work}/accepted")
                .trigger(availableNow=True).start(table))
    quarantine_path = f"{table}_quarantine"
    rejected = (log_table.rejected_log_rows(logs).writeStream.format("parquet")
                .option("checkpointLocation", f"{work}/rejected")
                .trigger(availableNow=True).start(quarantine_path))
    accepted.awaitTermination()
    rejected.awaitTermination()
    return (log_table.read_stored(spark, table),
            storage.read_table(spark, quarantine_path, schemas.LOGS))
