"""Shared steps of the corpus operators: stored intermediate tables and text blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from courtlake.sources import storage

BLOCK_BYTES = 8_000_000
# Spark then deletes a query's shuffle files as soon as it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``stored`` wrote


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet below the cluster's shared folder and returns the
    written copy.  This cuts lineage, survives lost executors, and gives the
    planner the table's true size, so that only small tables are broadcast.  The
    shuffle files behind it are deleted, as the copy takes their place."""
    path = storage.fresh_folder(df.sparkSession, purpose)
    with storage.setting(df.sparkSession, CLEANUP, "true"):
        storage.replace_table(df, path)
    table = storage.read_table(df.sparkSession, path, df.schema)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` wrote, once nothing will read them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows with about ``limit`` bytes of text at
    most; a longer text is a run of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for row, more in enumerate(sizes):
            if size and size + more > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += more
        if start < len(batch):
            yield batch.slice(start)


def texts_of(rows: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts as Python strings, a null as an empty one."""
    return pc.fill_null(rows.column(column), "").to_pylist()


def dealt(listed: DataFrame, *by: str, each: int = 1) -> DataFrame:
    """Deals a stored list of files or blocks out to tasks, ``each`` rows to a task.  Without
    a number of tasks, adaptive execution would put so small a table into a single one."""
    return listed.repartitionByRange(max(1, -(-listed.count() // each)), *by)
