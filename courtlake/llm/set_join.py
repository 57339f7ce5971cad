"""Exact similarity join of documents as sets of word n-grams.

The universe of n-grams is hashed into segments, as many as the size of a set
asks for.  Two similar sets of about the same size differ in few n-grams, so by the
pigeonhole principle some segment differs in none, or in one at most where
segments also index their one-deletion neighbourhoods.  How many segments are of
which kind is settled by cost for each band of sizes.  There are some to spare, so
each set leaves out those of its entries that most others share, such as parts of
widespread passages.  Every candidate pair is verified on the whole sets.

Groups of copies don't become pairs: equal sets are joined as one, and members of a
bucket are compared with the one that has most in common with others.  Only those still
in different components are compared with each other, if they share one of their rarest
n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.blocks import discard, stored, text_blocks

WORDS = 5
SIMILARITY = 80  # per cent
BAND = 1.4  # largest to smallest size of a band
PASSAGE = 60  # n-grams of a passage that unrelated documents may share
LARGE = 1000  # n-grams; segments of larger sets hardly ever lie within one shared passage
BAND_BITS = 6  # of an index entry, its lowest ones
PASSES = 2  # over the index entries, a power of two; only one pass's share is shuffled at a time
COLLISION = 20  # cost of a segment made of such n-grams only, in index entries
MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(0xFFFFFFFF)


class Scheme(NamedTuple):
    """Segments of a band of sizes: the first ``loose`` of them may differ in one n-gram."""

    band: int
    segments: int
    loose: int
    spare: int  # entries that each set may leave out


def band_start(band: int) -> int:
    return int(np.ceil(BAND ** band))


def band_of(size: int) -> int:
    band = int(np.log(size) / np.log(BAND))
    return band + (band_start(band + 1) <= size) - (band_start(band) > size)


@cache
def scheme(band: int, similarity: int) -> Scheme:
    """The cheapest split for pairs whose larger set lies in ``band``.

    Sets a and b are similar when 100 |a & b| >= similarity |a | b|; then they differ
    in 2 (100 - similarity) / (100 + similarity) times the larger size at most.
    """
    low, high = band_start(band), max(band_start(band + 1) - 1, band_start(band))
    differ = 2 * (100 - similarity) * high // (100 + similarity)
    shared = min(0.9, PASSAGE / low)
    best = None
    for loose in range((differ + 2) // 2 + 1 if low < LARGE else 1):
        segments = max(differ + 1 - loose, loose)
        weak = segments * (1 + low / segments) * np.exp(-low / segments)  # segments of one n-gram or none
        spare = 0 if segments == 1 else int(np.ceil(weak + np.sqrt(weak)))
        segments += 2 * spare  # either set may leave out as many
        size = low / segments
        cost = segments + loose * size + segments * COLLISION * shared ** size
        if best is None or cost < best[0]:
            best = cost, Scheme(band, segments, loose, spare)
    return best[1]


def schemes(size: int, similarity: int) -> list[Scheme]:
    """The set's own band, and the next ones if larger similar sets may lie there."""
    return [scheme(b, similarity) for b in range(band_of(size), band_of(100 * size // similarity) + 1)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def signatures(grams: np.ndarray, similarity: int) -> np.ndarray:
    """The index entries of a set of distinct n-gram hashes."""
    found = []
    for s in schemes(len(grams), similarity) if len(grams) else []:
        segment = (mixed(grams + np.uint64(s.band)) >> np.uint64(32)) * np.uint64(s.segments) >> np.uint64(32)
        segment = segment.astype(np.int64)
        tokens = mixed(grams ^ MIX)
        low, high = (np.bincount(segment, half, s.segments).astype(np.uint64)  # exact below 2^21 n-grams a segment
                     for half in (tokens & HALF, tokens >> np.uint64(32)))
        sums = low + (high << np.uint64(32))
        label = np.arange(s.segments, dtype=np.uint64) * MIX
        near = segment < s.loose
        entries = np.concatenate([mixed(sums + label), mixed(sums[segment[near]] - tokens[near] + label[segment[near]])])
        found.append((entries << np.uint64(BAND_BITS)) | np.uint64(s.band))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams of words as sorted 64-bit hashes; a text with fewer
    words is one n-gram, and one without words an empty set."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = split.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    word = hashes[coded.indices.to_numpy()]
    blank = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    rolled = word.copy()
    for n in range(1, words):
        rolled[:-n] = rolled[:-n] * MIX + word[n:]
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).tolist()
    for start, end in pairwise(ends):
        if end == start or blank[start]:
            yield np.empty(0, np.uint64)
        elif end - start >= words:
            yield np.unique(mixed(rolled[start:end - words + 1]))
        else:
            in_order = mixed(word[start:end] + np.arange(end - start, dtype=np.uint64))
            yield mixed(in_order.sum(keepdims=True) + np.uint64(end - start))


def index_entries(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Per row: its number, doc_id, n_shingles, a digest of its set, and its index entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for rows in text_blocks(batches):
            sizes, digests, entries = [], [], []
            for grams in gram_sets(rows.column("text"), words):
                sizes.append(len(grams))
                digests.append(hashlib.sha256(grams.tobytes()).digest()[:16] if len(grams) else None)
                entries.append(signatures(grams, similarity).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(rows))), rows.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(entries)))],
                ["row", "doc_id", "n_shingles", "set", "entries"])
            row += len(rows)

    return docs.mapInArrow(run, "row bigint, doc_id bigint, n_shingles bigint, set binary, entries array<bigint>")


def sets_of(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, the size of its set, the n-grams, and their distinct 16-bit marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            sets = [grams.view(np.int64) for grams in gram_sets(rows.column("text"), words)]
            marks = [np.unique(grams >> 48).astype(np.int16) for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), lists(sets), lists(marks)],
                ["doc_id", "size", "grams", "marks"])

    def lists(values: list[np.ndarray]) -> pa.ListArray:
        ends = np.concatenate([[0], np.cumsum([len(v) for v in values])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))

    return docs.mapInArrow(run, "doc_id bigint, size bigint, grams array<bigint>, marks array<smallint>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar.

    Sets of too different sizes aren't compared, nor are those whose marks rule it out: each mark
    that the other set lacks stands for an n-gram at least that it lacks too.  So whole sets
    travel for few pairs.
    """
    sizes = sets.select("doc_id", "size")
    comparable = stored(
        pairs.join(sizes.toDF("a", "left"), "a").join(sizes.toDF("b", "right"), "b")
        .where(100 * F.least("left", "right") >= similarity * F.greatest("left", "right")), "comparable")
    marks = sets.select("doc_id", "marks")
    common = F.size(F.array_intersect("left_marks", "right_marks"))
    most = F.least(F.col("left") - F.size("left_marks"), F.col("right") - F.size("right_marks")) + common
    close = stored(
        comparable.join(marks.toDF("b", "right_marks"), "b").join(marks.toDF("a", "left_marks"), "a")
        .where((100 + similarity) * most >= similarity * (F.col("left") + F.col("right"))).select("a", "b"), "close-pairs")
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    grams = sets.select("doc_id", "grams")
    return (close.join(grams.toDF("b", "right"), "b").join(grams.toDF("a", "left"), "a")
            .where(100 * both >= similarity * either).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    Each round links the neighbours of a node to the smallest of them, first the
    larger ones and then the smaller ones, until only stars are left.
    """
    def starred(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        moved = both.where("b > a") if larger else both.where("b < a").unionByName(
            least.select("a", F.col("a").alias("b")))
        return moved.join(least, "a").where("least != b").select(F.col("least").alias("a"), "b").distinct()

    edges, state = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), None
    while True:
        edges = stored(starred(starred(edges, True), False), "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))


def with_holders(rows: DataFrame, value: str, name: str) -> DataFrame:
    """The rows (doc_id and ``value``) whose value others have too, with the number of rows that have it."""
    dealt = rows.repartition(value)
    # Counting doc_id keeps both columns in both uses of the rows, so that one shuffle serves them.
    several = dealt.groupBy(value).agg(F.count("doc_id").alias(name)).where(F.col(name) > 1)
    return dealt.join(several.hint("shuffle_hash"), value)


def shared_buckets(index: DataFrame, first: DataFrame, similarity: int) -> DataFrame:
    """The index entries that several distinct sets share: entry, doc_id and hub, the member
    that has most in common with others.  Of entries with the same members one is enough."""
    copies = stored(index.select("row", "set").join(first.withColumnRenamed("row", "kept"), "set")
                    .where("row != kept").select("row"), "equal-sets")
    entries = index.join(copies, "row", "left_anti").select("doc_id", F.explode("entries").alias("entry"))
    turn = F.shiftright("entry", BAND_BITS).bitwiseAND(PASSES - 1)
    parts = [stored(with_holders(entries.where(turn == i), "entry", "crowd"), "shared-entries") for i in range(PASSES)]
    shared = reduce(DataFrame.unionByName, parts)
    band = F.col("entry").bitwiseAND((1 << BAND_BITS) - 1)
    spare = F.element_at(F.array(*(F.lit(scheme(b, similarity).spare) for b in range(1 << BAND_BITS))), band.cast("int") + 1)
    own = Window.partitionBy("doc_id", band)
    kept = stored(shared.withColumns({"rank": F.row_number().over(own.orderBy(F.desc("crowd"), "entry")),
                                      "company": F.sum("crowd").over(own)})
                  .where(F.col("rank") > spare).select("entry", "doc_id", "company"), "kept-entries")
    discard(*parts)
    members = kept.groupBy("entry").agg(
        F.max_by("doc_id", "company").alias("hub"), F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("digest"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("other_digest"))
    chosen = members.where("n > 1").groupBy("n", "digest", "other_digest").agg(
        F.min("entry").alias("entry"), F.min_by("hub", "entry").alias("hub")).select("entry", "hub")
    buckets = stored(kept.select("entry", "doc_id").join(chosen, "entry"), "buckets")
    discard(kept)
    return buckets


def likely_pairs(unsettled: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of ``unsettled`` documents (doc_id, component) that may link two components.

    Each document's n-grams are ordered by how few of the documents hold them.  What stands
    before the first n-gram that two similar documents share is missing in the other one, so that
    n-gram comes early in both.  Copies of one text that were changed in different places share
    most n-grams, but none so early.
    """
    grams = sets.join(unsettled, "doc_id", "left_semi").select("doc_id", F.explode("grams").alias("gram"))
    known = sets.select("doc_id", "size").join(unsettled, "doc_id").distinct()
    own = Window.partitionBy("doc_id")
    # N-grams that no other document holds come first, so they need only be counted.
    before = F.col("size") - F.count("gram").over(own) + F.row_number().over(own.orderBy("holders", "gram")) - 1
    first = stored(with_holders(grams, "gram", "holders").join(known, "doc_id").withColumn("before", before)
                   .where(100 * F.col("before") <= (100 - similarity) * F.col("size"))
                   .select("gram", "doc_id", "component", "size", (F.col("size") - F.col("before")).alias("left")), "early-grams")
    across = first.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    early = stored(first.join(across.select("gram"), "gram", "left_semi"), "rare-grams")
    discard(first)
    other = early.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "size", "left")))
    enough = ((100 + similarity) * F.least("left", "other_left") >= similarity * (F.col("size") + F.col("other_size")))
    return early.join(other, "gram").where((F.col("doc_id") < F.col("other_doc_id")) & enough
                                           & (F.col("component") != F.col("other_component"))).select(
        F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct()


def similar_groups(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by links between similar texts.

    One row per row: doc_id, n_shingles (the size of its set) and component_id, the
    smallest doc_id reachable by links.  Words are told apart by ASCII white space,
    letters A-Z count as lower case.  Texts that are null, empty or blank are linked
    with nothing.  Rows that repeat a doc_id share its smallest component; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    index = stored(index_entries(texts, words, similarity), "set-index")
    every = stored(index.select("doc_id", "n_shingles", "set"), "set-sizes")
    first = stored(index.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row")), "distinct-sets")
    buckets = shared_buckets(index, first, similarity)
    discard(index)
    sets = stored(sets_of(texts.join(stored(buckets.select("doc_id").distinct(), "near-documents"), "doc_id", "left_semi"),
                          words), "candidate-sets")
    tested = stored(buckets.where("hub != doc_id").select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
                    .distinct(), "hub-pairs")
    links = stored(similar_pairs(tested, sets, similarity), "hub-links")
    group = components(links)
    placed = stored(buckets.join(group, buckets["doc_id"] == group["node"], "left")
                    .select("entry", "doc_id", F.coalesce("component", "doc_id").alias("component")), "open-buckets")
    discard(buckets)
    open_entries = (placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low != high").select("entry"))
    rest = stored(placed.join(open_entries, "entry", "left_semi").select("doc_id", "component").distinct(), "unsettled")
    across = likely_pairs(rest, sets, similarity).join(tested, ["a", "b"], "left_anti")
    more = stored(similar_pairs(across, sets, similarity), "cross-links")
    discard(sets, placed, rest, tested)
    group = components(links.unionByName(more))
    return (every.join(first.drop("row"), "set", "left").join(group, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of similar texts, all columns as they were.

    Rows are told apart by doc_id and text together, so different texts with one doc_id are
    judged one by one, and rows that repeat both stay or go together.
    """
    def key(rows: DataFrame) -> Column:
        return F.xxhash64(rows["doc_id"], rows["text"])

    groups = similar_groups(docs.select(key(docs).alias("doc_id"), "text"), words, similarity)
    groups = stored(groups.select(F.col("doc_id").alias("key"), "component_id").distinct(), "text-groups")
    several = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = groups.join(several, "component_id").join(docs.select(key(docs).alias("key"), "doc_id").distinct(), "key")
    stays = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("stays"))
    dropped = stored(members.join(stays, "component_id").where("key != stays.key").select("key"), "dropped-near-copies")
    return docs.join(dropped, key(docs) == dropped["key"], "left_anti")
