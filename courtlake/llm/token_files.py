"""Token counts of documents from flat token files that have no index.

A token file is nothing but ids, each document followed by the end-of-document
id.  Blocks of a file are searched for that id independently; a prefix scan over
the blocks' separator counts and last separators then tells each block how many
documents came before it and where its first one began.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm import files
from courtlake.llm.blocks import dealt, stored, text_blocks
from courtlake.llm.encoder import encoder
from courtlake.sources import storage

BLOCK_TOKENS = 1 << 21
TASK_BLOCKS = 8


def write_token_files(docs: DataFrame, path: str, end_id: int, folder: str) -> DataFrame:
    """Writes one token file per task below ``folder``, ids as ``id_type`` says.

    Returns the documents' order: file, ordinal, doc_id.  A retried task writes
    under a new name, and only files of finished tasks are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, name, ordinal = encoder(path, special=False), f"{folder}/{uuid.uuid4().hex}.ids", 0
        with files.create(name) as out:
            for rows in text_blocks(batches):
                ids, starts = table.encode(rows.column("text"))
                out.write(np.insert(ids, starts[1:], end_id).astype(id_type(end_id)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), pa.array(np.arange(ordinal, ordinal + len(rows))),
                     rows.column("doc_id")], ["file", "ordinal", "doc_id"])
                ordinal += len(rows)

    listed = docs.select(F.col("doc_id").cast("bigint"), "text")
    return stored(listed.mapInArrow(run, "file string, ordinal bigint, doc_id bigint"), "token-file-order")


def id_type(largest: int) -> str:
    """Two bytes an id where the vocabulary allows it; its end-of-document id is the largest."""
    return "<u2" if largest < 1 << 16 else "<u4"


def count_tokens(paths: DataFrame, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents in token files (column ``file``, no file twice): file, ordinal, start, n_tokens.

    ``start`` is the place of the document's first id.  An end id that follows
    another one ends an empty document; ids after the last one belong to none.
    """
    kind = np.dtype(id_type(end_id))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name in rows.column("file").to_pylist():
                with files.read(name) as source:
                    count = -(-source.size() // (kind.itemsize * block_tokens))
                yield pa.RecordBatch.from_arrays([pa.array([name] * count, pa.string()), pa.array(range(count), pa.int64())],
                                                 ["file", "block"])

    def separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, block in zip(*(c.to_pylist() for c in rows.columns)):
                with files.read(name) as source:
                    source.seek(block * block_tokens * kind.itemsize)
                    ids = np.frombuffer(source.read(block_tokens * kind.itemsize), kind)
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ends), pa.string()), pa.array([block] * len(ends), pa.int64()),
                     pa.array(range(len(ends)), pa.int64()), pa.array(ends),
                     pa.array([None, *(ends[:-1] + 1).tolist()][:len(ends)], pa.int64())],
                    ["file", "block", "nth", "end", "start"])

    listed = stored(dealt(paths.select("file"), "file").mapInArrow(blocks, "file string, block bigint"), "token-blocks")
    found = stored(dealt(listed, "file", "block", each=TASK_BLOCKS)
                   .mapInArrow(separators, "file string, block bigint, nth bigint, end bigint, start bigint"),
                   "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
               .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ordinals"),
                       F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begun")))
    start = F.coalesce("start", "begun")
    return found.join(carried, ["file", "block"]).select(
        "file", (F.col("ordinals") + F.col("nth")).alias("ordinal"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"))


def document_token_counts(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Writes ``docs`` (doc_id, text) to token files and counts each document's tokens from them.

    One row per row: doc_id, n_tokens, file, start.  A null or empty text has no
    tokens; separators spelled out in a text are ordinary text.
    """
    order = write_token_files(docs, path, end_id, storage.fresh_folder(docs.sparkSession, "token-files"))
    written = stored(order.select("file").distinct(), "token-files-written")
    return order.join(count_tokens(written, end_id), ["file", "ordinal"]).select(
        "doc_id", "n_tokens", "file", "start")
