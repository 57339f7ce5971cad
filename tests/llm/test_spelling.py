"""Spelling variants against a comparison of all pairs, on small made-up words."""

import random
import re
from collections import Counter

import pytest

from courtlake.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        found = [w for w in counts if near(w, word)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = n, len(found)
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        yield word, form, root, n, n_near, form and counts[form]


def misspelt(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "x", "é", word[at] * 2]) + word[at + 1:]


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    found = Counter()
    for _ in range(150):
        word = "".join(rng.choices("abcdeéñz", k=rng.randrange(7, 12)))
        found[word] += rng.choice([3, 3000, 40_000])
        for _ in range(rng.randrange(6)):
            word = misspelt(rng, word)  # a chain, so that forms have forms
            found[word] += rng.choice([2, 3, 30, 300])
    return found + Counter({"a" * 3000: 50, "a" * 3001: 5, "b" + "a" * 2999: 50})


@pytest.mark.parametrize("part_words", [40, 50_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, counts, part_words, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, form string")
    found = spelling.group_variants(words.repartition(3)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == sorted(expected(counts), key=lambda r: r[0])


def test_words_of_texts(spark):
    texts = [None, "", "12 !", "Spelling SPELLING spelling_É speling speling", "Éspelling Éspelling short short", "spelling-" * 20]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    words = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == sorted(expected(counts))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
