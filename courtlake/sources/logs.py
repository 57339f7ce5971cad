"""The application log as a typed table partitioned by event hour and level.

Required fields (level, event_time, message) are checked before writing:
rows missing one go to a quarantine table instead.  ``event_hour`` is the
event time truncated to the hour in UTC and, with ``level``, is the
partitioning, so reads by level and time range prune whole folders.  Folders
are named by whole UTC hours since 1970 and by the level behind a dash: such
names mean the same in every time zone, and an empty level stays apart from NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlake.functions.dates import utc_hour
from courtlake.sources import storage

REQUIRED = ("level", "event_time", "message")

HOURLY_LOG = T.StructType([
    T.StructField("level", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("message", T.StringType(), False),
    T.StructField("call_stack", T.ArrayType(T.StringType()), True),
    T.StructField("event_hour", T.TimestampType(), False),
])
PARTITIONS = ["utc_hour", "level_folder"]
STORED = T.StructType([
    *(HOURLY_LOG[c] for c in ("event_time", "message", "call_stack")),
    T.StructField("utc_hour", T.LongType()),
    T.StructField("level_folder", T.StringType()),
])


def has_required(logs: DataFrame) -> Column:
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def accepted_log_rows(logs: DataFrame) -> DataFrame:
    """Rows with every required field, with their event hour."""
    return logs.where(has_required(logs)).select(
        "level", "event_time", "message", "call_stack", utc_hour("event_time").alias("event_hour"))


def rejected_log_rows(logs: DataFrame) -> DataFrame:
    """Rows missing a required field, as they arrived."""
    return logs.where(~has_required(logs)).select("level", "event_time", "message", "call_stack")


def as_stored(accepted: DataFrame) -> DataFrame:
    return accepted.select("event_time", "message", "call_stack",
                           F.floor(F.unix_seconds("event_time") / 3600).alias("utc_hour"),
                           F.concat(F.lit("-"), "level").alias("level_folder"))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; conditions on event_hour and level reach the folder names."""
    return storage.read_table(spark, path, STORED).select(
        F.expr("substring(level_folder, 2)").alias("level"), "event_time", "message", "call_stack",
        F.timestamp_seconds(F.col("utc_hour") * 3600).alias("event_hour"))


class HourlyLogTable:
    """A log table folder and its quarantine folder.

    ``write`` appends accepted rows (partitioned by hour and level) and
    rejected rows; ``drop`` removes the folders, but only those this object
    created itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.quarantine_path = f"{self.path}_quarantine"
        self._created = False

    def create(self) -> "HourlyLogTable":
        """Creates the empty table with its declared schema if it does not exist."""
        if not storage.path_exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], HOURLY_LOG)
            storage.append_rows(as_stored(empty), self.path, PARTITIONS)
            self._created = True
        return self

    def write(self, logs: DataFrame) -> None:
        """Appends accepted rows (clustered by hour and level, see
        ``storage.clustered``) and rejected rows."""
        self.create()
        storage.append_rows(as_stored(accepted_log_rows(logs)), self.path, PARTITIONS)
        storage.append_rows(rejected_log_rows(logs), self.quarantine_path)

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path)

    def read_quarantine(self) -> DataFrame:
        from courtlake.schemas import LOGS
        return storage.read_table(self.spark, self.quarantine_path, LOGS)

    def drop(self) -> None:
        if not self._created:
            raise PermissionError("only a table created by this object can be dropped")
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in (self.path, self.quarantine_path):
            p = jvm.org.apache.hadoop.fs.Path(folder)
            p.getFileSystem(conf).delete(p, True)
        self._created = False


def messages_by_level(table: DataFrame, level: str = "info", lo=None, hi=None) -> DataFrame:
    """Messages of one level (exact text), optionally with lo <= event_time < hi.

    The level and hour predicates are on partition columns, so only matching
    folders are listed and read; without a range only ``message`` is scanned.
    """
    cond = F.col("level") == F.lit(level)
    if lo is not None:
        lo_ts = F.lit(lo).cast("timestamp")
        cond = cond & (F.col("event_hour") >= utc_hour(lo_ts)) & (F.col("event_time") >= lo_ts)
    if hi is not None:
        hi_ts = F.lit(hi).cast("timestamp")
        cond = cond & (F.col("event_hour") < hi_ts) & (F.col("event_time") < hi_ts)
    return table.where(cond).select("message")


def scan_files(table: DataFrame, level: str | None = None, lo=None, hi=None) -> DataFrame:
    """The data files a filtered scan reads, with the rows each contributes.

    Computed by the scan itself (``_metadata.file_path``), so it reflects the
    partition pruning Spark actually applies.
    """
    rows = table
    if level is not None:
        rows = rows.where(F.col("level") == F.lit(level))
    if lo is not None:
        rows = rows.where(F.col("event_hour") >= utc_hour(F.lit(lo).cast("timestamp")))
    if hi is not None:
        rows = rows.where(F.col("event_hour") < F.lit(hi).cast("timestamp"))
    return (rows.select(F.col("_metadata.file_path").alias("file_path"), "event_hour", "level")
            .groupBy("file_path", "event_hour", "level").agg(F.count(F.lit(1)).alias("rows")))
