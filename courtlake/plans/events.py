"""Queries over the application log and the dashboard user events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.functions.dates import utc_hour
from courtlake.sources import storage


def log_counts_by_hour(logs: DataFrame) -> DataFrame:
    """Events per UTC hour and level (level text as given; NULL is its own level)."""
    return (logs.where(F.col("event_time").isNotNull())
            .groupBy(utc_hour("event_time").alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("events")))


def user_command_counts(user_events: DataFrame) -> DataFrame:
    """Rows, distinct event ids and distinct users per command and API version."""
    return user_events.groupBy("command", "api_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events"),
        F.count_distinct("userid").alias("users"))


def distinct_user_events(user_events: DataFrame) -> DataFrame:
    """One copy of each repeated delivery (all five columns equal, NULLs equal)."""
    return user_events.dropDuplicates()


def approx_users_per_command(user_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per command with a HyperLogLog++ sketch.

    With a relative standard deviation of 1%, a 5% error is five deviations
    away; sketches merge across tasks, so a hot command costs one sketch.
    """
    return user_events.groupBy("command").agg(
        F.approx_count_distinct("userid", rsd).cast("bigint").alias("users_approx"))


def append_user_events(events: DataFrame, path: str) -> DataFrame:
    """Appends a batch of user events to the table at ``path``, creating it with
    the declared schema (all columns optional) when it is missing; what the
    table holds is kept, so the same batch appended twice is held twice."""
    spark = events.sparkSession
    if not storage.path_exists(spark, path):
        storage.append_rows(spark.createDataFrame([], schemas.USER_EVENTS), path)
    storage.append_rows(events.select(*schemas.USER_EVENTS.fieldNames()), path)
    return storage.read_table(spark, path, schemas.USER_EVENTS)
