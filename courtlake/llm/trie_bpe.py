"""Byte-pair encoding by depth-first traversal of a trie of distinct words.

The encoding of a prefix is settled by its last token alone: a token may follow
an encoding exactly when merging the two tokens' symbols gives the same two
tokens back.  So the words of a block are put into a trie, and a depth-first walk
extends the encoding of each prefix by one last token; prefixes that many words
share are encoded once.  The end of a word is part of its last symbol.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtlake.llm.blocks import text_blocks
from courtlake.llm.encoder import WordTable

CACHED_PAIRS = 1_000_000
TEXT_WORDS = 1000  # cut into pieces as one text
START = -1  # stands before the first token of a word
SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class TrieTokenizer:
    """Encodes and decodes as the tokenizers library does with a file whose model
    is BPE with a word-end suffix, whose pre-tokenizer drops white space and
    which names no decoder.  Special tokens in a text keep their ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.text = {i: t for t, i in (vocab | self.special).items()}
        self.inner = {t: i for t, i in vocab.items() if t == suffix or not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in vocab.items() if t not in self.inner}
        self.symbols = ({i: [*t] for t, i in self.inner.items()}
                        | {i: [*t[:-1], t[-1] + suffix] for t, i in self.final.items()})
        self.longest = max(map(len, self.symbols.values()))
        self.follows: dict[tuple[int, int], bool] = {}
        self.table = WordTable(self.encode_words)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens, lowest rank first, gives the two tokens back."""
        before = [] if left == START else [self.text[left]]
        symbols = (self.symbols[left] if before else []) + self.symbols[right]
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = symbols[:at] + [symbols[at] + symbols[at + 1]] + symbols[at + 2:]
        if len(self.follows) >= CACHED_PAIRS:
            self.follows.clear()
        self.follows[left, right] = fits = symbols == [*before, self.text[right]]
        return fits

    def extended(self, prefix: str, states: list[tuple[int, ...]], tokens: dict[str, int]) -> tuple[int, ...]:
        """The encoding of ``prefix``: that of a shorter prefix and one last token."""
        for start in range(len(prefix) - 1, max(len(prefix) - self.longest, 0) - 1, -1):
            last = tokens.get(prefix[start:])
            if last is not None:
                before = states[start]
                pair = (before[-1] if before else START, last)
                fits = self.follows.get(pair)
                if fits or (fits is None and self.may_follow(*pair)):
                    return (*before, last)
        raise ValueError(f"the vocabulary has no symbol for {prefix[-1]!r}")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each distinct piece (in the byte alphabet of the vocabulary).

        In sorted order, the pieces below a node of the trie follow each other, so
        the encodings of the last piece's prefixes are all that the walk has to keep."""
        found: dict[str, tuple[int, ...]] = {}
        states, last = [()], ""
        for piece in sorted(pieces):
            shared = min(len(piece), len(states)) - 1
            while not piece.startswith(last[:shared]):
                shared -= 1
            del states[shared + 1:]
            for end in range(shared + 1, len(piece)):
                states.append(self.extended(piece[:end], states, self.inner))
            found[piece] = self.extended(piece, states, self.final)
            last = piece
        return found

    def pieces(self, word: str) -> list[str | int]:
        """A word's pieces as the pre-tokenizer cuts it, special tokens as ids."""
        parts = self.specials.split(word) if self.specials else [word]
        return [x for part in parts if part for x in (
            [self.special[part]] if part in self.special else [p for p, _ in self.split(self.normalize(part))])]

    def pieces_of_all(self, words: Sequence[str]) -> list[list[str | int]]:
        """The pieces of each word, cut as one text where no word holds a special token or other white space."""
        whole = " ".join(words)
        text = self.normalize(whole)
        if (whole.split() != [*words] or text.count(" ") != len(words) - 1
                or (self.specials and self.specials.search(whole))):
            return [self.pieces(word) for word in words]
        cut: list[list[str | int]] = [[]]
        end = text.find(" ")
        for piece, (start, _) in self.split(text):
            while 0 <= end < start:
                cut.append([])
                end = text.find(" ", end + 1)
            cut[-1].append(piece)
        return cut + [[] for _ in range(len(words) - len(cut))]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        cut = [pieces for some in batched(words, TEXT_WORDS) for pieces in self.pieces_of_all(some)]
        encoded = self.encode_pieces({p for pieces in cut for p in pieces if isinstance(p, str)})
        for pieces in cut:
            yield [i for p in pieces for i in ([p] if isinstance(p, int) else encoded[p])]

    def encode(self, text: str) -> list[int]:
        return self.table.encode(pa.array([text]))[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts joined by blanks, as the library does without a decoder."""
        return " ".join(map(self.text.__getitem__, ids))


_tokenizers: dict[str, TrieTokenizer] = {}


def tokenizer(path: str) -> TrieTokenizer:
    """This process's tokenizer for a file; what it learnt outlives a task."""
    if path not in _tokenizers:
        _tokenizers[path] = TrieTokenizer(path)
    return _tokenizers[path]


def joined_digests(names: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Per text, the SHA-256 of its ids' names joined by one blank."""
    texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts), names.take(pa.array(ids))), " ")
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string())


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encodes and decodes each whole text of ``docs`` (doc_id, text).

    One row per row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    one blank) and decoded_sha256 (of the decoded text).  A null, empty or blank
    text has no tokens.  Other columns are ignored, repeated rows repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        text = pa.array(map(bpe.text.get, range(max(bpe.text) + 1)), pa.string())
        decimal = pa.array(map(str, range(len(text))))
        for rows in text_blocks(batches):
            ids, starts = bpe.table.encode(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(starts), pa.int64()),
                 joined_digests(decimal, ids, starts), joined_digests(text, ids, starts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
