"""Checking the star schema's keys: each generated key is unique, and each key the fact refers to exists."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERATED = {"dim_teams": "SK", "dim_seasons": "SK", "dim_awards": "SK", "dim_injuries": "SK", "dim_salary": "SK",
             "fact_stats": "SKStats"}
REFERENCES = {"SKTeam": "dim_teams", "SKSeason": "dim_seasons", "SKSalary": "dim_salary", "SKAwards": "dim_awards",
              "SKInjuries": "dim_injuries"}


class BrokenKeys(RuntimeError):
    """Raised when generated keys repeat or the fact refers to missing ones."""


def occurrences(table: DataFrame, column: str) -> DataFrame:
    """How often each key occurs, elements of arrays one by one: key, n."""
    key = F.explode(column) if isinstance(table.schema[column].dataType, T.ArrayType) else F.col(column)
    return table.select(key.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def summary(keys: DataFrame, table: str, column: str, faults) -> DataFrame:
    filled = F.when(F.col("key").isNotNull(), F.col("n"))
    return keys.agg(F.coalesce(F.sum(filled), F.lit(0)).alias("key_values"), F.count("key").alias("distinct_values"),
                    F.coalesce(F.sum(faults), F.lit(0)).alias("faults")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_values", "distinct_values", "faults")


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key column of the five dimensions and ``fact_stats``: key_values,
    distinct_values and faults, which a sound star schema doesn't have.

    A generated key is at fault where it is NULL or repeats another; a reference where no
    row of its dimension has the key.  A NULL reference is none.
    """
    repeated = F.when(F.col("key").isNull(), F.col("n")).otherwise(F.col("n") - 1)
    found = [summary(occurrences(tables[t], c), t, c, repeated) for t, c in GENERATED.items()]
    for column, dimension in REFERENCES.items():
        known = tables[dimension].select(F.col("SK").alias("key")).distinct().withColumn("known", F.lit(True))
        keys = occurrences(tables["fact_stats"], column).join(known, "key", "left")
        missing = F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n"))
        found.append(summary(keys, "fact_stats", column, missing))
    return reduce(DataFrame.unionByName, found)


def require_sound_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raises ``BrokenKeys`` naming the key columns at fault, if there are any."""
    if broken := audit_keys(tables).where("faults > 0").collect():
        raise BrokenKeys(", ".join(f"{r.table_name}.{r.column_name}: {r.faults} faults" for r in broken))


def profile_text_columns(table: DataFrame, name: str) -> DataFrame:
    """How complete, varied and repetitive each text column of a table is.

    One row per text column, also of an empty table: rows, NULLs, blank texts, distinct
    values, and the most frequent value (ties: the least) with its rows.  All columns are
    counted in one pass, by value first, so a value on most rows is summed up where it is read.
    """
    texts = [f.name for f in table.schema if f.dataType.simpleString() == "string"]
    cells = table.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])))
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blank_rows"), F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    columns = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, texts))).alias("column_name"))
    return columns.join(profile, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_rows", "blank_rows", "distinct_values")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"))
