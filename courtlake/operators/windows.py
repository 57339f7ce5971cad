"""Window operators: dense keys, fill-down, change flags and streaks.

Every window here except ``dense_key`` is partitioned, so the work spreads
over the cluster by entity (a season, a player).  ``dense_key`` numbers the
whole table in one task and is meant for small, bounded dimensions only.

An entity with very many lines would still end up in one task.  ``fill_down``
and ``numbered_streaks`` cut such entities into blocks of neighbouring lines,
work within each block, and carry what crosses a border over from a summary
with one row per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column

BLOCK_LINES = 1_000_000  # entities with more lines are cut into blocks of about as many


def dense_key(df: DataFrame, order_by: Sequence[ColumnLike], name: str = "SK") -> DataFrame:
    """Adds keys 1..n in the given order (ties broken by the later order columns)."""
    w = Window.orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def forward_fill(df: DataFrame, column: str, partition_by: Sequence[ColumnLike],
                 order_by: Sequence[ColumnLike], name: str) -> DataFrame:
    """``name`` = the column where it is not NULL, else its last non-NULL value above
    within the partition (NULL when there is none)."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.last(F.col(column), ignorenulls=True).over(w))


def change_flag(df: DataFrame, tracked: Sequence[str], partition_by: Sequence[ColumnLike],
                order_by: Sequence[ColumnLike], name: str) -> DataFrame:
    """1 when some tracked value differs from the previous row's in the partition,
    0 when all are equal, there is no previous row, or either side is NULL."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, _changed((F.lag(F.col(c)).over(w), F.col(c)) for c in tracked))


def _changed(values: Iterable[tuple[Column, Column]]) -> Column:
    """1 when the two sides of some pair are known and differ, else 0."""
    return F.when(reduce(Column.__or__, [F.coalesce(a != b, F.lit(False)) for a, b in values]), 1).otherwise(0)


def running_streak(df: DataFrame, flag: str, partition_by: Sequence[ColumnLike],
                   order_by: Sequence[ColumnLike], name: str) -> DataFrame:
    """Running sum of ``flag`` up to and including the row; rows tied in order
    share a value (the default RANGE frame)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.sum(F.col(flag)).over(w).cast("bigint"))


def copy_ordinal(df: DataFrame, identity: Sequence[str], name: str = "copy_no") -> DataFrame:
    """Numbers rows that are equal in ``identity`` 1, 2, ...; copies get distinct
    numbers, and since copies are equal the numbering is deterministic in value."""
    w = Window.partitionBy(*identity).orderBy(*identity)
    return df.withColumn(name, F.row_number().over(w))


def _in_blocks(df: DataFrame, entity: Sequence[str], order_by: Sequence[str], lines: int) -> DataFrame:
    """Adds ``_block``: NULL for entities of up to ``lines`` lines, else the line's place in
    the order with the last column, a line number, divided by ``lines``.

    The broadcast list of large entities has at most one row per ``lines`` lines of the table.
    """
    large = (df.groupBy(*[F.col(c).alias(f"_large_{c}") for c in entity]).agg(F.count(F.lit(1)).alias("_lines"))
             .where(F.col("_lines") > lines))
    *leading, position = order_by
    block = F.struct(*leading, F.floor(F.col(position) / lines).alias("part"))
    return (df.join(F.broadcast(large), _same(entity, "_large_"), "left")
            .withColumn("_block", F.when(F.col("_lines").isNotNull(), block))
            .drop("_lines", *[f"_large_{c}" for c in entity]))


def _same(columns: Sequence[str], prefix: str) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns])


def _with_borders(df: DataFrame, borders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins each line with the summary row of its block, if it is in one."""
    renamed = borders.withColumnsRenamed({c: f"_border_{c}" for c in (*keys, "_block")})
    return (df.join(renamed, _same(keys, "_border_") & (F.col("_block") == F.col("_border__block")), "left")
            .drop(*[f"_border_{c}" for c in (*keys, "_block")]))


def fill_down(df: DataFrame, column: str, entity: Sequence[str], order_by: Sequence[str], name: str,
              lines: int = BLOCK_LINES) -> DataFrame:
    """``forward_fill`` for entities of any size.  The last column of ``order_by`` is a
    line number; lines that share a place in the order should be copies."""
    blocks = forward_fill(_in_blocks(df, entity, order_by, lines), column, [*entity, "_block"], order_by, name)
    known = F.when(F.col(column).isNotNull(), F.struct(*order_by))
    ends = (blocks.where(F.col("_block").isNotNull()).groupBy(*entity, "_block")
            .agg(F.max_by(column, known).alias("_last")))
    earlier = Window.partitionBy(*entity).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    borders = ends.select(*entity, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_above"))
    return (_with_borders(blocks, borders, entity)
            .withColumn(name, F.coalesce(name, "_above")).drop("_above", "_block"))


def numbered_streaks(df: DataFrame, tracked: Sequence[str], entity: Sequence[str], compared_by: Sequence[str],
                     order_by: Sequence[str], flag: str, streak: str, lines: int = BLOCK_LINES) -> DataFrame:
    """``change_flag`` among the lines of an entity that agree in ``compared_by`` too, and
    its ``running_streak`` over all lines of the entity, for entities of any size.  The
    last column of ``order_by`` is a line number; lines that share a place in the order
    should be copies."""
    series = [*entity, *compared_by]
    blocks = _in_blocks(df, entity, order_by, lines).repartition(*entity, "_block")
    own = Window.partitionBy(*series, "_block").orderBy(*order_by)
    flagged = (change_flag(blocks, tracked, [*series, "_block"], order_by, flag)
               .withColumn("_opens", F.row_number().over(own) == 1))
    place = F.struct(*order_by)
    ends = (flagged.where(F.col("_block").isNotNull()).groupBy(*series, "_block")
            .agg(F.sum(flag).alias("_changes"),
                 F.min_by(F.struct(*tracked), place).alias("_first"), F.max_by(F.struct(*tracked), place).alias("_last")))
    before = F.lag("_last").over(Window.partitionBy(*series).orderBy("_block"))
    crossed = ends.withColumn("_crossing", _changed((before[c], F.col("_first")[c]) for c in tracked))
    changes = F.sum(F.col("_changes") + F.col("_crossing"))
    borders = crossed.select(
        *series, "_block", "_crossing",
        (changes.over(Window.partitionBy(*entity).orderBy("_block"))
         - changes.over(Window.partitionBy(*entity, "_block"))).alias("_so_far"))
    whole = (_with_borders(flagged, borders, series)
             .withColumn(flag, F.when(F.col("_opens"), F.coalesce("_crossing", F.lit(0))).otherwise(F.col(flag))))
    return (running_streak(whole, flag, [*entity, "_block"], order_by, streak)
            .withColumn(streak, F.col(streak) + F.coalesce("_so_far", F.lit(0)))
            .drop("_block", "_opens", "_crossing", "_so_far"))
