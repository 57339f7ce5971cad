"""Where tables live and how they are written.

Tables are Parquet datasets under a root folder, one folder per layer and
table (``<root>/<layer>/<table>``).  Writes go through the four helpers here so
the sink can be swapped for a table format later:

* ``replace_table``: the table holds exactly the new rows afterwards;
* ``overwrite_partitions``: only the partition values present in the batch are
  replaced (dynamic partition overwrite), all others stay as they were;
* ``guarded_load``: writes the batch aside, counts it there and publishes it
  unless it is empty, so a failed scrape never wipes what is stored;
* ``append_rows``: adds rows, keeping what the table holds.

Parquet folders give no atomic snapshot, so a job assumes it is the only
writer of its tables.  Completed writes leave Spark's ``_SUCCESS`` marker,
which the lakehouse refresh uses to tell finished tables from interrupted ones.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from courtlake.functions.text import packed_texts, with_unpacked_texts


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without it
    gets a fresh temporary folder (and the setting), as tests and single-machine
    runs need; a cluster session without it is an error, because a machine-local
    folder is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="courtlake-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, named for its purpose."""
    return f"{shared_folder(spark)}/courtlake/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has this setting inside, and afterwards what it had before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def open_files(spark: SparkSession, files: int = 200):
    """Inside, a writing task keeps a file open for each of up to ``files`` partitions, so
    that its rows needn't be sorted by partition first."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(files))


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Groups rows by output partition before a partitioned write, with the
    ``rebalance`` hint: adaptive execution then sizes the write tasks, merging
    small partitions and splitting a hot one (say a season holding a third of
    all rows) over several tasks, so files are neither tiny nor huge.  A row's
    texts travel as one, which takes less room."""
    if not partition_by:
        return df
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in partition_by]
    if len(texts) < 2:
        return df.hint("rebalance", *partition_by)
    others = [c for c in df.columns if c not in texts]
    moved = df.select(*others, packed_texts(*texts).alias("_texts")).hint("rebalance", *partition_by)
    return with_unpacked_texts(moved, "_texts", *texts).select(*df.columns)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster: bool = True) -> None:
    """Without ``cluster`` each task writes its own rows of every partition.  This saves a shuffle
    of the whole table and suits tables with tens of partitions, not thousands."""
    writer = (clustered(df, partition_by) if cluster else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replaces the table and returns the rows written, counted during the write."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation("rows_written")
    replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def replace_table_as(spark: SparkSession, sql: str, path: str, partition_by: list[str] | None = None) -> int:
    """Materialises a SQL query (CTEs welcome) over the session's views as the
    table at ``path``, replacing what it held; returns the rows written."""
    return replace_table_counted(spark.sql(sql), path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = True) -> None:
    """Creates the table on first load; later replaces only the partitions in ``df``."""
    ((clustered(df, partition_by) if cluster else df).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = clustered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def guarded_load(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Writes the batch aside, then overwrites its partitions with that copy, unless it is empty.

    The source (often a page parse) runs once, nothing is cached, and a batch
    that fails halfway leaves the table as it was.  The count comes from the
    copy's file footers.  Returns the number of rows loaded.
    """
    aside = fresh_folder(df.sparkSession, "staged")
    replace_table(df, aside)
    batch = read_table(df.sparkSession, aside, df.schema)
    rows = batch.count()
    if rows:
        overwrite_partitions(batch, path, partition_by, cluster=False)
    return rows


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stored table with its declared schema (partition values stay text)."""
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (on whatever file system the path names)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_completed(spark: SparkSession, path: str) -> bool:
    """Whether a full (non-partitioned-overwrite) write of ``path`` finished:
    Spark leaves its ``_SUCCESS`` marker only when the whole job committed."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns a frame over
    the written copy, cutting lineage.  Used where a costly step (a page
    parse) feeds several branches of a plan and must run only once; the copy
    survives the loss of the executors that computed it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text marker atomically (a temporary file, then a rename),
    so a reader sees either no marker or the whole text."""
    p, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(p.getParent())
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish marker {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
