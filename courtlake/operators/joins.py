"""Join operators: version lookups by range, gated joins and date-interval matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_years(start: Column, end: Column) -> Column:
    """Array of the calendar years a date span touches (empty for a reversed span)."""
    return F.when(start <= end, F.sequence(F.year(start), F.year(end))).otherwise(F.array().cast("array<int>"))


def points_in_spans(points: DataFrame, point: str, spans: DataFrame, start: str, end: str) -> DataFrame:
    """Pairs of a point row and a span row with start <= point <= end.

    Both sides are keyed by calendar year (a span by every year it touches),
    so the match is an equi-join on year plus a range check rather than a
    nested loop.  Points or spans with NULL dates match nothing.
    """
    span_years = (spans.where(F.col(start).isNotNull() & F.col(end).isNotNull())
                  .withColumn("_year", F.explode(calendar_years(F.col(start), F.col(end)))))
    point_years = points.where(F.col(point).isNotNull()).withColumn("_year", F.year(F.col(point)))
    return (point_years.join(span_years, on="_year", how="inner")
            .where(F.col(point).between(F.col(start), F.col(end)))
            .drop("_year"))


def spans_overlapping(items: DataFrame, item_start: str, item_end: str,
                      spans: DataFrame, start: str, end: str) -> DataFrame:
    """Pairs of an item span and a span sharing at least one day, both ends counting.

    Keyed by calendar year like ``points_in_spans``; a pair that shares several
    years appears once, because the join only keeps the first year they share.
    """
    span_years = (spans.where(F.col(start).isNotNull() & F.col(end).isNotNull())
                  .withColumn("_year", F.explode(calendar_years(F.col(start), F.col(end)))))
    item_years = (items.where(F.col(item_start).isNotNull())
                  .withColumn("_year", F.explode(calendar_years(F.col(item_start), F.col(item_end)))))
    first_shared = F.greatest(F.year(F.col(start)), F.year(F.col(item_start)))
    return (item_years.join(span_years, on="_year", how="inner")
            .where((F.col(item_start) <= F.col(end)) & (F.col(item_end) >= F.col(start))
                   & (F.col("_year") == first_shared))
            .drop("_year"))
