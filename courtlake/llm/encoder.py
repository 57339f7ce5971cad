"""Token ids of whole texts, each distinct word encoded once per process."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 3_000_000  # about 40 bytes each
LIBRARY_WORDS = 10_000  # encoded by one call; the library returns about a kilobyte for each


class WordTable:
    """Known words and their ids as flat arrays; ``encode_words`` gives the ids of new ones.

    For tokenizers that drop white space, so that a text's ids are those of its
    words in order.  A batch is split, and its distinct words are looked up, in
    Arrow; only new words become Python strings.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]], limit: int = CACHED_WORDS):
        self.encode_words, self.limit = encode_words, limit
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: pa.Array) -> None:
        ids, sizes = array("I"), array("q")
        for encoded in self.encode_words(words.to_pylist()):
            ids.extend(encoded)
            sizes.append(len(encoded))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.array(sizes, np.int64))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start in it (one more entry than texts)."""
        if len(self.words) > self.limit:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = split.flatten().dictionary_encode()
        found = pc.index_in(distinct.dictionary, value_set=self.words)
        place, new = pc.fill_null(found, 0).to_numpy().copy(), found.is_null()
        if found.null_count:
            place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(found.null_count)
            self.learn(distinct.dictionary.filter(new))
        word = place[distinct.indices.to_numpy()]
        sizes = np.diff(self.starts)[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]


def library_table(path: str, special: bool = True) -> WordTable:
    """A word table filled by the tokenizers library from a tokenizer file that drops white space.
    Without ``special``, special tokens spelled out in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for some in batched(words, LIBRARY_WORDS):
            for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
                yield encoding.ids

    whole, *parts = encode_words(["a b\n c", "a", "b", "c"])
    if whole != sum(parts, []):
        raise ValueError(f"{path}: white space takes part in this tokenizer's ids")
    return WordTable(encode_words)


_tables: dict[tuple[str, bool], WordTable] = {}


def encoder(path: str, special: bool = True) -> WordTable:
    """This process's table for a tokenizer file; it outlives a task."""
    if (path, special) not in _tables:
        _tables[path, special] = library_table(path, special)
    return _tables[path, special]
