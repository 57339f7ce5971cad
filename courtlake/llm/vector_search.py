"""Exact top-k search by inner product over a pivot-distance index.

With one more component that brings every vector to the same length, the largest
inner products are the smallest distances.  Each vector is keyed by its nearest
pivot and its distance from it.  A query searches its own pivot's vectors first,
in annuli around its own distance; its k-th best hit then bounds, by the triangle
inequality, which annuli of the other pivots can still hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored

PIVOTS = 32
PIVOT_SAMPLE = 4096  # vectors from which the pivots are chosen; all vectors are indexed
BLOCK_ROWS = 8192  # vectors of one pivot searched by one task at a time
QUERY_ROWS = 4096  # queries that search a block together
ANNULUS = 1024
EXACT = 1 << 20  # sums of products of smaller numbers are exact in doubles up to 2^13 components
SLACK = 1e-6  # relative, for rounding in distances; scores are exact
INDEX = "vec_id bigint, vector array<bigint>, pivot int, distance double"
HITS = "query_id bigint, vec_id bigint, score bigint"


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """Lists of equal length as rows; whole numbers small enough for exact sums become doubles, for speed."""
    rows = np.array(list(column), np.int64).reshape(len(column), -1)
    return rows.astype(float) if np.abs(rows).max(initial=0) < EXACT else rows


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors that are null or hold a null or
    non-finite component are left out, as are those of another length than most."""
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    size = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (usable.where(F.size("x") == (size["n"] if size else 0))
            .select("vec_id", F.transform("x", lambda c: F.floor(c * scale)).cast("array<bigint>").alias("vector")))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_distances(x: np.ndarray, pivots: np.ndarray, reach: float, query: bool = False) -> np.ndarray:
    """Distances to all pivots after the extra component; a query's is 0, a vector's fills up to ``reach``."""
    norms = (x.astype(float) ** 2).sum(1)
    own = np.zeros(len(x)) if query else np.sqrt(np.maximum(reach - norms, 0))
    theirs = np.sqrt(np.maximum(reach - (pivots ** 2).sum(1), 0))
    squared = norms[:, None] + (pivots ** 2).sum(1) - 2 * x.astype(float) @ pivots.T + (own[:, None] - theirs) ** 2
    return np.sqrt(np.maximum(squared, 0))


def search_block(block: pd.DataFrame, queries: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
    """The hits of each query in one pivot's vectors that may be among its k best."""
    block = block.sort_values("distance", ignore_index=True)
    x, ids, ring = matrix(block["vector"]), block["vec_id"].to_numpy(), block["distance"].to_numpy()
    q = matrix(queries["vector"])
    if x.dtype != q.dtype:
        x, q = x.astype(np.int64), q.astype(np.int64)
    norms = (q.astype(float) ** 2).sum(1)
    found = []
    for i, (query, mine, away, floor) in enumerate(zip(queries["query_id"], queries["vec_id"], queries["away"],
                                                       queries["floor"])):
        least = None if pd.isna(floor) else floor
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        low = high = int(np.searchsorted(ring, away))
        while low > 0 or high < len(ring):
            inner = away - ring[low - 1] if low > 0 else np.inf
            outer = ring[high] - away if high < len(ring) else np.inf
            if least is not None:
                radius = np.sqrt(max(reach + norms[i] - 2 * least, 0))
                if min(inner, outer) > radius * (1 + SLACK) + SLACK * np.sqrt(reach + norms[i]):
                    break
            now = slice(max(0, low - ANNULUS), low) if inner <= outer else slice(high, high + ANNULUS)
            low, high = (now.start, high) if inner <= outer else (low, min(len(ring), now.stop))
            scores = (x[now] @ q[i]).astype(np.int64)
            kept = (ids[now] != mine) & (scores >= (least if least is not None else scores.min()))
            best_ids, best = np.concatenate([best_ids, ids[now][kept]]), np.concatenate([best, scores[kept]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                least = max(best[-1], best[-1] if least is None else least)
        found.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best}))
    return pd.concat(found)


def top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that meets the condition ``is_query``,
    the k other rows with the largest inner product of components floor(scale * x).

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Vectors that are null, hold a null or non-finite component, or have another
    length than most, take no part.  Fewer candidates give fewer hits, an empty
    table none; rows repeating a vec_id are one another's own rows; other columns
    are ignored.
    """
    spark = vectors.sparkSession
    usable = stored(quantised(vectors, scale), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    reach = usable.agg(F.max(norm)).first()[0] or 0.0
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]
    pivots = choose_pivots(np.array(list(sample), float).reshape(len(sample), -1), PIVOTS) if len(sample) else None

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = pivot_distances(matrix(rows["vector"]), pivots, reach)
            yield rows.assign(pivot=away.argmin(1), distance=away.min(1))

    def approach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = pivot_distances(matrix(rows["vector"]), pivots, reach, query=True)
            yield rows[["vec_id", "vector"]].assign(away=list(away))

    indexed = stored(usable.mapInPandas(index, INDEX), "pivot-index")
    sizes = indexed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
                                         F.min("distance").alias("near"), F.max("distance").alias("far"))
    sizes = stored(sizes, "pivot-sizes")  # at most PIVOTS rows
    blocks = indexed.join(F.broadcast(sizes.select("pivot", F.col("blocks").alias("parts"))), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "parts"))
    queries = stored(usable.where(is_query).mapInPandas(approach, "vec_id bigint, vector array<bigint>, away array<double>"),
                     "queries")
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    visits = (queries.select("vec_id", "vector", F.posexplode("away").alias("pivot", "away"))
              .join(F.broadcast(sizes), "pivot").withColumn("query_id", F.col("vec_id"))
              .withColumn("queries", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))))

    def search(visits: DataFrame) -> DataFrame:
        todo = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        spread = blocks.withColumn("queries", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
        keys = ["pivot", "block", "queries"]
        return spread.groupBy(*keys).cogroup(todo.groupBy(*keys)).applyInPandas(
            lambda block, some: search_block(block, some, k, reach) if len(block) and len(some)
            else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}), HITS)

    def best(hits: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = queries.select("vec_id", (F.array_position("away", F.array_min("away")) - 1).cast("int").alias("home"))
    visits = visits.join(nearest, "vec_id").withColumn("floor", F.lit(None).cast("double"))
    first = stored(best(search(visits.where("pivot = home"))), "home-hits")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    radius = F.sqrt(F.greatest(reach + norm - 2 * F.col("bound"), F.lit(0.0))) * (1 + SLACK) + SLACK * F.sqrt(reach + norm)
    others = (visits.where("pivot != home").join(floors, "vec_id", "left").withColumn("floor", F.col("bound").cast("double"))
              .where(F.col("bound").isNull() | ((F.col("away") - radius <= F.col("far"))
                                                & (F.col("away") + radius >= F.col("near")))))
    return best(first.select("query_id", "vec_id", "score").unionByName(search(others))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
