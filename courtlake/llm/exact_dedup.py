"""Exact deduplication with a heavy-hitter split.

Every text is reduced to its SHA-256 digest.  A Misra-Gries pass (Spark's
``freqItems``) finds all digests that may hold more than ``HEAVY_SHARE`` of the
rows; an exact count verifies them, and their winners, at most 1 / HEAVY_SHARE
rows, are broadcast, so the rows of huge groups are settled where they are read.
All other digests have small groups and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored

HEAVY_SHARE = 0.001


def mark_copies(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Rows are copies when their texts are identical; a null text counts as empty.
    Of a group the row with the largest doc_id stays.  Repeated rows with one
    doc_id and text are the same document: all are counted and share one
    decision.  A null doc_id is kept only when its whole group has none.  An
    empty table gives an empty result; other columns are ignored.
    """
    keys = stored(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")), "digests")
    group = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    frequent = (keys.freqItems(["text_sha256"], heavy_share)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = stored(keys.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*group), "winners")
    heavy = keys.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    light = (keys.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
             .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count(F.lit(1)).over(same)}))
    return heavy.unionByName(light).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that ``mark_copies`` drops, all columns as they were.

    Rows are told apart by doc_id and a short hash of the text's digest: the list of what
    goes stays small, so the planner can send it to the texts for longer instead of
    shuffling them.
    """
    def short(digest: Column) -> Column:
        return F.xxhash64(digest)

    dropped = stored(mark_copies(docs).where("not kept").select("doc_id", short(F.col("text_sha256")).alias("digest"))
                     .distinct(), "dropped-copies")
    digest = short(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (digest == dropped["digest"]), "left_anti")
