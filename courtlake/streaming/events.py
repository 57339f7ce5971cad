"""Removing repeated deliveries of user events from a stream.

The stream is deduplicated on all five columns (NULLs equal) with the
repeats' keys held in checkpointed state, so a copy arriving in a later
micro-batch, or after a restart, is still recognised.  The events carry no
event time, so the state keeps every distinct event; at scale it belongs in
the RocksDB state store.  Output goes to a file sink, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlake import schemas
from courtlake.sources import storage


def run_distinct_user_events_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.USER_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).dropDuplicates()
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(output))
    query.awaitTermination()
    return storage.read_table(spark, output, schemas.USER_EVENTS)
