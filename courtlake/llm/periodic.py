"""Finding stretches of a text that repeat the same few words over and over.

Each text's suffixes are sorted by doubling the number of words they are compared by,
which also tells where equal blocks of 2, 4, 8, ... words lie in the order.  A wavelet
tree over the sorted suffixes answers, for every block that starts at a multiple of its
size, where it occurs next and where it did last.  An occurrence no further away than
the block is long starts a progression, and its distance is a candidate period.
Extending it both ways as far as it holds gives the run.

A run of four periods holds such a block of one to two periods' length, with another
occurrence one period further on or back, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.blocks import text_blocks

REPEATS = 4  # periods in a run; the search relies on at least four
SHORTEST = 6  # words
BLOCK_BYTES = 2_000_000
FOUND = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Blocks(NamedTuple):
    """Blocks that occur more than once in their text: where each starts, its size, and its range of suffixes."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Suffixes(NamedTuple):
    order: np.ndarray  # of those suffixes that share two words with another one
    classes: list[np.ndarray]  # by k: equal numbers for equal stretches of 2^k words
    blocks: Blocks


def first_of_each(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def sorted_suffixes(words: np.ndarray) -> Suffixes:
    """Sorts the suffixes of texts that each end in a word found nowhere else."""
    order, rank = np.argsort(words), np.empty(len(words), np.int32)
    slots, keys, size = np.arange(len(words)), words[order], 1
    classes, blocks, shared_slots = [], [], slots[:0]
    while len(slots):
        if size > 1:
            at = order[slots]
            keys = rank[at] * np.int64(len(words)) + rank[at + size // 2]
            by_key = np.argsort(keys)
            order[slots], keys = at[by_key], keys[by_key]
        starts = np.flatnonzero(first_of_each(keys))
        many = np.diff(starts, append=len(keys))
        low = np.repeat(slots[starts], many)
        rank[order[slots]] = low
        classes.append(rank.copy())
        shared = np.repeat(many > 1, many)
        slots, low, many = slots[shared], low[shared], np.repeat(many, many)[shared]
        if size == 2:
            shared_slots = slots
        if size > 1:
            at = order[slots]
            aligned = at % size == 0
            blocks.append((at[aligned], np.full(aligned.sum(), size), low[aligned], (low + many)[aligned]))
        size *= 2
    start, sizes, low, high = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*blocks)) if blocks else [slots] * 4
    low, length = np.searchsorted(shared_slots, low), high - low
    return Suffixes(order[shared_slots], classes, Blocks(start, sizes, low, low + length))


class WaveletTree:
    """Numbers in a given order, kept bit by bit, from the highest one down."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~one)]).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers of each range are smaller than the given one."""
        total = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one, left, right = (than >> bit) & 1 == 1, zeros[low], zeros[high]
            total += np.where(one, right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest number of each range, counted from 0."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = n >= right - left
            n = np.where(one, n - (right - left), n)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return value


def candidates(found: Suffixes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods: the words from each place on also stand one period further on."""
    start, size, low, high = found.blocks
    tree = WaveletTree(found.order, max(1, words.bit_length()))
    before = tree.smaller(low, high, start)
    after, earlier = before + 1 < high - low, before > 0
    onward = tree.nth(low[after], high[after], before[after] + 1) - start[after]
    back = start[earlier] - tree.nth(low[earlier], high[earlier], before[earlier] - 1)
    place, period = np.concatenate([start[after], start[earlier] - back]), np.concatenate([onward, back])
    size = np.concatenate([size[after], size[earlier]])
    fits = (period <= size) & ((2 * period > size) | (size == 2))  # smaller blocks give shorter periods
    return place[fits], period[fits]


def extended(classes: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the run around each candidate starts and ends."""
    end, start = place.copy(), place.copy()
    for k in reversed(range(len(classes))):
        end += (classes[k][end] == classes[k][end + period]).astype(np.int64) << k
        before = start - (1 << k)
        start = np.where((before >= 0) & (classes[k][before] == classes[k][before + period]), before, start)
    return start, end + period


def runs_of(words: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """The runs (start, length, period) of texts that each end in a word found nowhere else, by start and period.

    A run can't be extended and repeats its smallest period ``repeats`` times at least.
    """
    found = sorted_suffixes(words)
    place, period = candidates(found, len(words))
    start, end = extended(found.classes, place, period)
    length = end - start
    good = length >= np.maximum(shortest, repeats * period)
    runs = np.unique(np.stack([start[good], period[good], length[good]], axis=1), axis=0)
    return runs[:, [0, 2, 1]]


def find_runs(docs: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """Finds the runs of every whole text of ``docs`` (doc_id, text).

    One row per row: doc_id, runs (start, length and period in words, by start and period) and
    collapsed, the text's words joined by blanks, of each run only the first period.  ASCII white
    space tells words apart.  A null, empty or blank text has no runs and collapses to an empty
    one; repeated rows are treated alike and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, limit=BLOCK_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(rows.column("text"), "")))
            words, counts = split.flatten(), pc.list_value_length(split).to_numpy().astype(np.int64)
            coded, ends = words.dictionary_encode(), np.cumsum(counts)
            text = np.repeat(np.arange(len(rows)), counts)
            own = text * np.int64(len(coded.dictionary) + 1) + coded.indices.to_numpy()
            last = np.arange(1, len(rows) + 1) * np.int64(len(coded.dictionary) + 1) - 1
            runs = runs_of(np.insert(own, ends, last), repeats, shortest)
            begins = ends - counts + np.arange(len(rows))  # with one end before each later text
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            start, length, period = runs[:, 0] - owner, runs[:, 1], runs[:, 2]
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            keep = (np.cumsum(change)[:-1] == 0) & pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            left = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
            kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep)))
            own_start = start - (ends - counts)[owner]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (own_start, length, period)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(offsets, spans), pc.binary_join(kept, " ")],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, FOUND)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its number of runs, its longest run (the first of equally long
    ones; nulls without one), and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
