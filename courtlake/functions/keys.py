"""Deterministic surrogate keys.

A key is the 64-bit xxHash of the natural key columns plus a bit mask of
which of them are NULL (the hash alone skips NULLs, so ('a', NULL) and
(NULL, 'a') would collide).  Keys depend only on row values, never on
partitioning or run, so reruns and partial reloads give the same keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlake.functions.text import col_of


def stable_key(*cols: str | Column) -> Column:
    columns = [col_of(c) for c in cols]
    if len(columns) > 62:
        raise ValueError("stable_key takes at most 62 columns")
    mask = reduce(lambda a, b: a + b,
                  [F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
                   for i, c in enumerate(columns)])
    return F.xxhash64(*columns, mask)
