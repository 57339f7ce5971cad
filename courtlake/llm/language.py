"""Language identification of whole, possibly mixed-language texts.

A word's script narrows the candidate languages, and its character n-grams score
them.  A Viterbi pass with a penalty for each switch then labels spans of words,
so a single foreign word stays within its surroundings while a quoted passage
gets a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored, text_blocks

UNKNOWN = "und"
NGRAMS = (1, 2, 3, 4)
SLOTS = 1 << 16
SWITCH_PENALTY = 12.0
EXCLUDED = -1000.0
LEAST_SCRIPT_SHARE = 0.01
BLOCK_BYTES = 16_000_000
PART_WORDS = 50_000  # distinct words whose n-grams are in memory at a time, some hundred bytes for each letter

# First and last code point of the blocks that scripts mainly use.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F),
    ("Greek", 0x0370, 0x03FF),
    ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF),
    ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x4E00, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
]
SCRIPT_STARTS = np.array([first for _, first, _ in SCRIPTS])
SCRIPT_ENDS = np.array([last for _, _, last in SCRIPTS])
OTHER = len(SCRIPTS)


class Words(NamedTuple):
    """The words of a block of texts: per text their number, per word its place among the distinct ones."""

    counts: np.ndarray
    places: np.ndarray
    distinct: pa.Array


class Model(NamedTuple):
    langs: list[str]
    ngrams: np.ndarray  # log probability by slot and language
    scripts: np.ndarray  # 0, or EXCLUDED, by script and language


def words_of(texts: pa.Array) -> Words:
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    return Words(pc.list_value_length(split).to_numpy(), coded.indices.to_numpy(), coded.dictionary)


def letters(words: pa.Array) -> np.ndarray:
    return pc.count_substring_regex(words, r"\pL").to_numpy()


def scripts(words: pa.Array) -> np.ndarray:
    """The script of each word's first letter, OTHER without one of the listed blocks."""
    first = pc.utf8_slice_codeunits(pc.replace_substring_regex(words, r"^\PL+", ""), 0, 1)
    points = np.array([ord(x or "\0") for x in first.to_pylist()], np.int64)
    at = np.searchsorted(SCRIPT_STARTS, points, "right") - 1
    return np.where((at >= 0) & (points <= SCRIPT_ENDS[at]), at, OTHER)


def parts(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cuts ``words`` into parts of at most PART_WORDS, each with the place where it starts."""
    for start in range(0, len(words), PART_WORDS):
        yield start, words.slice(start, PART_WORDS)


def ngram_slots(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the slots of all n-grams of bytes with the place of their word; blanks mark a word's ends."""
    padded = pc.binary_join_element_wise(" ", words, " ", "").cast(pa.large_binary())
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    place = np.repeat(np.arange(len(words)), np.diff(offsets))
    gram = np.zeros(len(data), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        size = len(data) - n + 1
        if size <= 0:
            return
        gram = gram[:size] * np.uint64(256) + data[n - 1:]
        if n in NGRAMS:
            within = place[:size] == place[n - 1:]
            mixed = (gram[within] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(48)).astype(np.int64), place[:size][within]


def learn(docs: DataFrame) -> Model:
    """Counts the n-grams and scripts of each language over all of ``docs`` (text, lang); rows
    without text or lang are passed over.  The model has SLOTS numbers for each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows in text_blocks(batches):
            for lang in pc.unique(rows.column("lang")).to_pylist():
                words = words_of(rows.filter(pc.equal(rows.column("lang"), lang)).column("text"))
                often = np.bincount(words.places, minlength=len(words.distinct)).astype(float)
                total = counts.setdefault(lang, np.zeros(SLOTS + OTHER + 1))
                for start, part in parts(words.distinct):
                    for slots, place in ngram_slots(part):
                        total[:SLOTS] += np.bincount(slots, often[start + place], SLOTS)
                total[SLOTS:] += np.bincount(scripts(words.distinct), often * letters(words.distinct), OTHER + 1)
        for lang, total in counts.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(total[slots])],
                                             ["lang", "slot", "n"])

    rows = (docs.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(run, "lang string, slot bigint, n double")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((SLOTS + OTHER + 1, len(langs)))
    counts[rows["slot"], np.searchsorted(langs, rows["lang"]) if langs else []] = rows["n"]
    ngrams = np.log(counts[:SLOTS] + 0.5)
    ngrams -= np.log(np.exp(ngrams).sum(0))
    shares = counts[SLOTS:] / np.maximum(counts[SLOTS:].sum(0), 1)
    usual = shares >= LEAST_SCRIPT_SHARE
    usual[OTHER] = True
    return Model(langs, ngrams.astype(np.float32),
                 np.where(usual | ~usual.any(1, keepdims=True), 0, EXCLUDED).astype(np.float32))


def word_scores(words: pa.Array, model: Model) -> np.ndarray:
    """Scores by word and language; words without a letter favour none."""
    scores = np.zeros((len(words), len(model.langs)), np.float32)
    for start, part in parts(words):
        total = scores[start:start + len(part)]
        for slots, place in ngram_slots(part):
            for lang in range(len(model.langs)):
                total[:, lang] += np.bincount(place, model.ngrams[slots, lang], len(part)) / len(NGRAMS)
        total += model.scripts[scripts(part)]
        total[letters(part) == 0] = 0
        total -= total.max(1, keepdims=True)
    return scores


def best_paths(counts: np.ndarray, places: np.ndarray, scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for all texts at once.

    Step t settles word t of each text that has one; texts are taken by falling
    length, so those still running are always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    longest = int(counts.max(initial=0))
    running = np.searchsorted(-counts[order], -np.arange(longest), "left")  # texts with more than t words
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    came_from = np.empty((len(places), scores.shape[1]), np.uint8 if scores.shape[1] < 256 else np.int32)
    own = np.arange(scores.shape[1], dtype=came_from.dtype)
    for t in range(longest):
        at, now = starts[:running[t]] + t, value[:running[t]]
        best = now.argmax(1)
        switched = (now[np.arange(len(now)), best] - penalty)[:, None]
        came_from[at] = np.where(now >= switched, own, best[:, None])
        np.maximum(now, switched, out=now)
        now += scores[places[at]]
    path, state = np.empty(len(places), came_from.dtype), value.argmax(1)
    for t in range(longest - 1, -1, -1):
        at = starts[:running[t]] + t
        path[at] = state[:running[t]]
        state[:running[t]] = came_from[at, state[:running[t]]]
    return path


def detect_block(rows: pa.RecordBatch, model: Model, penalty: float) -> pa.RecordBatch:
    """The result of ``detect`` for one block of texts; its arrays are freed before the next block."""
    names = pa.array([*model.langs, UNKNOWN])
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    words, n = words_of(rows.column("text")), len(model.langs)
    text = np.repeat(np.arange(len(rows)), words.counts)
    if n:
        path = best_paths(words.counts, words.places, word_scores(words.distinct, model), penalty).astype(int)
    else:
        path = np.zeros(len(text), int)
    size = letters(words.distinct)[words.places]
    by_lang = np.bincount(text * (n + 1) + path, size, len(rows) * (n + 1)).reshape(-1, n + 1)
    total = by_lang.sum(1)
    known = (total > 0) & (n > 0)
    begins = np.flatnonzero(np.diff(text * (n + 1) + path, prepend=-1))
    spans = pa.StructArray.from_arrays(
        [names.take(pa.array(path[begins])), pa.array(np.diff(begins, append=len(path)))], ["lang", "words"])
    ends = np.searchsorted(text[begins], np.arange(len(rows) + 1))
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), names.take(pa.array(np.where(known, by_lang.argmax(1), n))),
         pa.array(np.where(known, by_lang.max(1) / np.maximum(total, 1), 0.0)),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans).cast(spans_type)],
        ["doc_id", "lang_pred", "score", "lang_spans"])


def detect(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Adds lang_pred, score and lang_spans to the doc_id of each row of ``docs`` (doc_id, text).

    lang_pred is the language with most letters, score their share of all letters;
    lang_spans holds (lang, words) in text order.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, limit=BLOCK_BYTES):
            yield detect_block(rows, shared.value, penalty)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, lang_spans array<struct<lang string, words bigint>>")


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the texts that have no language (``und``), all columns as they were.
    When the model has no language, only texts that are null or have no letter go.  Rows that
    repeat a doc_id are judged one by one."""
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rejected = stored(detect(docs, model).where(F.col("lang_pred") == UNKNOWN).select("doc_id"), "no-language")
    letterless = ~F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]) & letterless, "left_anti")
