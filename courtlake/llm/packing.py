"""Packing documents into training sequences by fitting length patterns.

Whole documents of a few lengths that fill a sequence together form a pattern.
How often each pattern is used comes from a non-negative least-squares fit to the
corpus's length histogram.  The fitted counts are rounded down, and what is left
goes best-fit into the remaining gaps, longest first.  The plan is made from the
histogram alone, so its size depends on the sequence length, not on the corpus;
documents then find their places by their position in the order of length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored, text_blocks
from courtlake.llm.encoder import encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
LENGTH_CLASSES = 64
PATTERN_DOCUMENTS = 4
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
POSITION_BITS = 33  # of a row within its partition, in monotonically_increasing_id()


def patterns(total: int, parts: int, largest: int | None = None) -> Iterator[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of at most ``parts`` classes, largest first."""
    if total == 0:
        yield ()
    elif parts:
        for first in range(min(total, largest or total), 0, -1):
            for rest in patterns(total - first, parts - 1, first):
                yield (first, *rest)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimises |a x - b| over x >= 0, freeing one variable at a time (Lawson and Hanson)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gradient.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falling = free & (best <= 0)
            if not falling.any():
                break
            x += (best - x) * np.min(x[falling] / np.maximum(x[falling] - best[falling], 1e-300))
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


class Plan:
    """Where the documents of each length go.

    ``rows`` holds (position, first sequence, documents per sequence, length,
    offset): from that position on, in the order of length, documents fill the
    sequences one after another, side by side from the offset.
    """

    def __init__(self, histogram: dict[int, int], size: int):
        self.size, self.left, self.sequences = size, dict(histogram), 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        lengths = sorted(histogram)
        self.next = dict(zip(lengths, np.cumsum([0, *(histogram[n] for n in lengths)]).tolist()))
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, how many
        self.gaps: list[int] = []
        self._fill_patterns()
        self._fill_gaps()
        self.rows.sort()

    def _place(self, length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        self.rows.append((self.next[length], sequence, each, length, offset))
        self.next[length] += count
        self.left[length] -= count

    def _leave(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append((sequence, count))

    def _fill_patterns(self) -> None:
        """Fits whole patterns of length classes; a document fits wherever its class does."""
        width = -(-self.size // LENGTH_CLASSES)
        classes = self.size // width
        by_class: dict[int, list[int]] = defaultdict(list)
        for length in sorted(self.left):
            by_class[-(-length // width)].append(length)
        kinds = list(patterns(classes, PATTERN_DOCUMENTS))
        uses = np.zeros((classes + 1, len(kinds)))
        for k, kind in enumerate(kinds):
            np.add.at(uses[:, k], list(kind), 1)
        wanted = np.array([sum(self.left[n] for n in by_class[c]) for c in range(classes + 1)], float)
        repeats = non_negative_least_squares(uses, wanted).astype(int)
        for k in np.argsort(-repeats, kind="stable"):
            count = int(min([repeats[k], *(wanted[c] // uses[c, k] for c in set(kinds[k]))]))
            if not count:
                continue
            wanted -= count * uses[:, k]
            runs, self.sequences = [(self.sequences, count, 0)], self.sequences + count
            for c in kinds[k]:
                filled = []
                for sequence, many, offset in runs:
                    while many:
                        while not self.left[by_class[c][-1]]:
                            by_class[c].pop()
                        length = by_class[c][-1]
                        now = min(many, self.left[length])
                        self._place(length, now, sequence, offset)
                        filled.append((sequence, now, offset + length))
                        sequence, many = sequence + now, many - now
                runs = filled
            for sequence, many, offset in runs:
                self._leave(self.size - offset, sequence, many)

    def _fill_gaps(self) -> None:
        """Puts each remaining document, longest first, into the smallest gap that holds it."""
        for length in sorted(self.left, reverse=True):
            while count := self.left[length]:
                at = bisect_left(self.gaps, length)
                if at < len(self.gaps):
                    gap = self.gaps[at]
                    sequence, many = self.open[gap].pop()
                    if not self.open[gap]:
                        self.gaps.pop(at)
                    now = min(count, many)
                    self._place(length, now, sequence, self.size - gap)
                    self._leave(gap, sequence + now, many - now)
                    self._leave(gap - length, sequence, now)
                else:
                    each = min(count, self.size // length)
                    now = count // each
                    self._place(length, now * each, self.sequences, 0, each)
                    self._leave(self.size - each * length, self.sequences, now)
                    self.sequences += now


def token_pieces(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and one end id, cut only where longer than ``size``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(path)
        for rows in text_blocks(batches):
            ids, starts = table.encode(rows.column("text"))
            out = []
            for doc, (first, last) in zip(rows.column("doc_id").to_pylist(), pairwise(starts.tolist())):
                whole = ids[first:last].tobytes() + end
                for piece, start in enumerate(range(0, last - first + 1, size)):
                    part = whole[4 * start:4 * (start + size)]
                    out.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32, sequence_id, offset.  A null or empty text is its end id
    alone.  Rows that repeat a doc_id are packed each on its own; an empty table
    gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, path, size, end_id), "pieces")
    ordered = stored(pieces.repartitionByRange("length", "doc_id", "piece")
                     .sortWithinPartitions("length", "doc_id", "piece")
                     .withColumn("place", F.monotonically_increasing_id()), "pieces-by-length")
    plan = Plan({r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}, size)
    parts = ordered.groupBy(F.shiftright("place", POSITION_BITS).alias("part")).count().orderBy("part").collect()
    first = np.zeros(parts[-1]["part"] + 1 if parts else 1, np.int64)
    for (part, _), before in zip(parts, np.cumsum([0, *(r["count"] for r in parts)])):
        first[part] = before
    table = np.array(plan.rows, np.int64).reshape(-1, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            place = rows.column("place").to_numpy()
            position = first[place >> POSITION_BITS] + (place & ((1 << POSITION_BITS) - 1))
            start, sequence, each, length, offset = table[np.searchsorted(table[:, 0], position, "right") - 1].T
            beyond = position - start
            kept = [rows.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence + beyond // each), pa.array(offset + beyond % each * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ordered.mapInArrow(run, f"{PIECES}, sequence_id bigint, offset bigint")
