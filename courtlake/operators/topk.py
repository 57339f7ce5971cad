"""Top-k selection over groups, with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_keys(df: DataFrame, key: str, score: Column, k: int) -> DataFrame:
    """The k values of ``key`` with the highest score (NULL scores last), equal
    scores broken by key ascending.  One row per key value, so the result is
    at most k rows whatever the input size."""
    scores = df.groupBy(key).agg(score.alias("_score"))
    return (scores.orderBy(F.col("_score").desc_nulls_last(), F.col(key).asc())
            .limit(k).select(key))


def rows_of_top_k(df: DataFrame, key: str, score: Column, k: int) -> DataFrame:
    """Every row of the k best groups, unchanged.  The k keys are broadcast
    (k rows, bounded by the parameter), so the detail rows are never shuffled."""
    keys = top_k_keys(df, key, score, k)
    return df.join(F.broadcast(keys), on=key, how="left_semi").select(*df.columns)


def rows_at_group_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest value of their group; ties all kept.

    The maxima are aggregated with map-side partial aggregation and joined
    back on (keys, value), so a hot group is never gathered into one task.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(maxima, on=[*keys, value], how="left_semi").select(*df.columns)
