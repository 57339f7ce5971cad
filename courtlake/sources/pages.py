"""Landed web page fetches: unwrapping the fetch envelope and picking the
current fetch of every url.

A fetch row holds the page inside a JSON envelope
``{"status", "message", "solution": {"url", "status", "response"}}``; a failed
fetch has status 'error' and no solution.  The current fetch of a url is its
latest successful one (ties: the larger page_id).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_IDS = Decimal(10 ** 19)  # more than there are page ids

ENVELOPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("solution", T.StructType([T.StructField("response", T.StringType())])),
])


def unwrap(pages: DataFrame) -> DataFrame:
    """Adds ``status`` and ``html`` (the response text) from the JSON body."""
    env = F.from_json(F.col("body"), ENVELOPE)
    return (pages.withColumn("_env", env)
            .withColumn("status", F.col("_env.status"))
            .withColumn("html", F.col("_env.solution.response"))
            .drop("_env"))


def current_fetches(pages: DataFrame, url_filter: Column | None = None, with_history: bool = False) -> DataFrame:
    """One row per url that has a successful fetch: page_id, url, label,
    fetched_at and html of its current fetch.

    The winner of each url is chosen in one pass over a narrow frame (url,
    page_id, fetched_at, status): a single number orders fetches by time, then
    page_id, so this is a plain hash aggregate.  Only the winning rows' bodies
    are then unwrapped, pulled in by page id through a shuffled hash join, so
    bodies are read twice and never sorted.  With ``with_history`` the number
    of fetches and of failed fetches per url are added.

    Without history ``pages`` may also be the stored result of an earlier
    call; then only the filter applies.
    """
    rows = pages if url_filter is None else pages.where(url_filter)
    if "html" in pages.columns and not with_history:
        return rows
    status = F.get_json_object(F.col("body"), "$.status")
    age = F.unix_micros("fetched_at").cast("decimal(19,0)") * F.lit(PAGE_IDS) + F.col("page_id")
    history = rows.select("url", "page_id", age.alias("age"), status.alias("status")).groupBy("url").agg(
        F.max_by("page_id", F.when(F.col("status") == F.lit("ok"), F.col("age"))).alias("page_id"),
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == F.lit("error"), 1)).alias("failures")).where("page_id is not null")
    counts = ["fetches", "failures"] if with_history else []
    chosen = rows.join(history.select("page_id", *counts).hint("shuffle_hash"), on="page_id", how="inner")
    return unwrap(chosen).select("page_id", "url", "label", "fetched_at", "html", *counts)


def current_page_fetches(pages: DataFrame) -> DataFrame:
    """Each url's current successful fetch with its html and fetch history counts."""
    return current_fetches(pages, with_history=True).select(
        "url", "page_id", "label", "fetched_at", "html",
        F.col("fetches").cast("bigint"), F.col("failures").cast("bigint"))
