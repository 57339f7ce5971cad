"""Grouping spelling variants: words that differ in one character, led by the most frequent one.

A word is reduced to how often letters of each group occur in it.  The words form a trie
whose levels are those counts, one group after another.  A depth-first search takes
many words down the trie together; on its way each may have one letter too many and one
too few, which is all that one inserted, deleted or replaced character changes.  Words
that meet in a leaf are compared letter by letter.

Counts are packed into one number, so the order of the numbers is the order of the trie's
leaves, and a range of numbers is a part of the trie.  Each task searches one such part.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored, text_blocks

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 7
FEWEST = 2
TIMES_MORE = 10
GROUPS = 31  # letters whose code points are equal modulo GROUPS count as one
FREQUENT = "eainotrslhdcumfpgwybvkxjqz"  # common letters first, as they split the trie best
ORDER = list(dict.fromkeys([*(ord(letter) % GROUPS for letter in FREQUENT), *range(GROUPS)]))
TWO_BITS = np.int64(0x1555555555555555)  # the lower bit of each group
MOST_COUNTED = 3  # of a group; two bits
LEAF_WORDS = 32
PART_WORDS = 50_000
MOST_PARTS = 4096
COMPARED = 1 << 20  # pairs at a time


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each begins (and the last ends)."""
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], ends]).astype(np.int64)


def packed_counts(letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each word's letter-group counts as one number, the first group in its highest bits."""
    word = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    packed = np.zeros(len(begins) - 1, np.int64)
    for group in ORDER:
        counts = np.bincount(word[letters % GROUPS == group], minlength=len(packed))
        packed = packed * (MOST_COUNTED + 1) + np.minimum(counts, MOST_COUNTED)
    return packed


def meetings(index: np.ndarray, sought: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Searches the trie over the sorted numbers ``index`` for all ``sought`` ones at once.

    Gives each leaf, as a range of ``index``, with the places of the sought numbers that
    reach it with at most one letter too many and one too few.
    """
    every = np.arange(len(sought))
    nodes = [(0, 0, len(index), every, np.ones(len(every), bool), np.ones(len(every), bool))]
    while nodes:
        level, low, high, at, surplus, deficit = nodes.pop()
        if high - low <= LEAF_WORDS or level == GROUPS:
            yield low, high, at
            continue
        shift = 2 * (GROUPS - 1 - level)
        begin = index[low] >> (shift + 2) << (shift + 2)
        cuts = low + np.searchsorted(index[low:high], begin + (np.arange(MOST_COUNTED + 2) << shift))
        own = (sought[at] >> shift) & MOST_COUNTED
        for count in range(MOST_COUNTED + 1):
            if cuts[count] < cuts[count + 1]:
                more, less = own == count + 1, own == count - 1
                go = np.flatnonzero((own == count) | (more & surplus) | (less & deficit))
                if len(go):
                    nodes.append((level + 1, cuts[count], cuts[count + 1], at[go],
                                  surplus[go] & ~more[go], deficit[go] & ~less[go]))


def one_edit_apart(letters: np.ndarray, begins: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of pairs of different words (a, b), which become equal by one inserted, deleted or replaced
    letter: those whose common beginning and end leave out one letter of the longer word at most."""
    size = np.diff(begins)
    longer, shorter = np.maximum(size[a], size[b]), np.minimum(size[a], size[b])

    def common(first_a: np.ndarray, first_b: np.ndarray, step: int) -> np.ndarray:
        found, going = np.zeros(len(a), np.int64), np.flatnonzero(shorter > 0)
        while len(going):
            done = found[going]
            going = going[letters[first_a[going] + step * done] == letters[first_b[going] + step * done]]
            found[going] += 1
            going = going[found[going] < shorter[going]]
        return found

    ahead = common(begins[a], begins[b], 1)
    behind = common(begins[a + 1] - 1, begins[b + 1] - 1, -1)
    return (longer - shorter <= 1) & (ahead + behind >= longer - 1)


def near_pairs(words: pa.Array, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) in ``words`` of near words, for each b among the places ``index``."""
    letters, begins = letters_of(words)
    packed = packed_counts(letters, begins)
    index = index[np.argsort(packed[index], kind="stable")]
    size, numbers = np.diff(begins).astype(np.int32), packed[index]
    found, waiting, pairs = [(index[:0], index[:0])], [(index[:0], index[:0])], 0

    def compare() -> None:
        a, b = (np.concatenate(side) for side in zip(*waiting))
        likely = (a != b) & (np.abs(size[a] - size[b]) <= 1)
        a, b = a[likely], b[likely]
        near = one_edit_apart(letters, begins, a, b)
        found.append((a[near], b[near]))

    for low, high, at in meetings(numbers, packed):
        for some in np.array_split(at, len(at) * (high - low) // COMPARED + 1):
            apart = packed[some, None] ^ numbers[None, low:high]
            groups = np.bitwise_count((apart | apart >> 1) & TWO_BITS)  # whose counts differ: two, or one beside the size
            a, b = np.nonzero(groups + np.abs(size[some, None] - size[None, index[low:high]]) <= 2)
            waiting.append((some[a], index[low + b]))
            pairs += len(a)
            if pairs >= COMPARED:
                compare()
                waiting, pairs = waiting[:1], 0
    compare()
    return tuple(np.concatenate(side) for side in zip(*found))


def parts_reached(splits: np.ndarray, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which parts of the trie, cut at ``splits``, each number must be looked up in: places and parts."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    every = np.arange(len(packed))
    nodes = [(0, 0, every, np.ones(len(every), bool), np.ones(len(every), bool))]
    while nodes:
        level, begin, at, surplus, deficit = nodes.pop()
        first, last = np.searchsorted(splits, [begin, begin + (1 << 2 * (GROUPS - level)) - 1], "right")
        if first == last:
            found.append((at, np.full(len(at), first)))
            continue
        shift = 2 * (GROUPS - 1 - level)
        own = (packed[at] >> shift) & MOST_COUNTED
        for count in range(MOST_COUNTED + 1):
            more, less = own == count + 1, own == count - 1
            go = np.flatnonzero((own == count) | (more & surplus) | (less & deficit))
            if len(go):
                nodes.append((level + 1, begin + (count << shift), at[go], surplus[go] & ~more[go], deficit[go] & ~less[go]))
    pairs = np.unique(np.concatenate([(part << 40) + place for place, part in found]))
    return pairs & ((1 << 40) - 1), pairs >> 40


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """How often each word of ``docs`` (text) occurs, A-Z as lower case: word, n."""
    pattern = re.compile(f"{LETTERS}{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            counts = Counter()
            for text in pc.ascii_lower(rows.column("text")).to_pylist():
                counts.update(pattern.findall(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= fewest))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) that has near ones: word, n_near and best, the most frequent of
    them with its n (of equally frequent ones the first in code-point order)."""
    packed_type = "word string, n bigint, packed bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            packed = packed_counts(*letters_of(rows.column("word")))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed)], ["word", "n", "packed"])

    packed = stored(words.select("word", "n").mapInArrow(pack, packed_type), "packed-words")
    parts = min(MOST_PARTS, -(-packed.count() // PART_WORDS))
    shares = [i / parts for i in range(1, parts)]
    splits = np.unique(np.array(packed.approxQuantile("packed", shares, 0.1 / parts) if shares else [], np.int64))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            numbers = rows.column("packed").to_numpy()
            place, part = parts_reached(splits, numbers)
            own = np.searchsorted(splits, numbers, "right")[place] == part
            sent = rows.take(pa.array(place))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(own), sent.column("word"), sent.column("n")],
                                             ["part", "own", "word", "n"])

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("word")  # its order settles ties
        word, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
        if isinstance(word, pa.ChunkedArray):
            word = pa.concat_arrays(word.chunks)
        a, b = near_pairs(word, np.flatnonzero(rows["own"].to_numpy()))
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.table({"word": word.take(pa.array(a[first])), "n_near": np.diff(first, append=len(a)),
                         "near": word.take(pa.array(b[first])), "near_n": n[b[first]]})

    found = (packed.mapInArrow(route, "part bigint, own boolean, word string, n bigint").groupBy("part")
             .applyInArrow(search, "word string, n_near bigint, near string, near_n bigint"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"), F.col("near_n").alias("n")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def group_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """Groups ``words`` (word, n; no word twice) by spelling.

    One row per word: word, form (its most frequent near word, if that is ``times_more``
    times as frequent, else null), root (the last word that forms lead to; a word without
    a form is its own), n, n_near (how many words are near) and form_n.  An empty table
    gives an empty result; other columns are ignored.
    """
    words = stored(words.select("word", "n"), "words")
    is_form = F.col("best.n") >= times_more * F.col("n")
    grouped = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n")), "word-forms")
    steps = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    chain = max(1, math.ceil(math.log(most, times_more)))  # each step multiplies n, so no chain is longer
    for _ in range(math.ceil(math.log2(chain))):  # each round doubles how far the steps lead
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return grouped.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                      "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Groups the words of ``docs`` (text) that have SHORTEST letters and occur FEWEST times.  A null text has none."""
    return group_variants(word_counts(docs))
