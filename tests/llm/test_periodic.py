"""Periodic runs against a search of every start and period, on small made-up texts."""

import random
import re

from courtlake.llm import periodic


def brute_force(words):
    """All (start, length, period) with the smallest period, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start, end - start) not in found:
                found[start, end - start] = period
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "b a a a a a a b", "A a A a A a A a", "x\x1cy " * 9]
    for _ in range(300):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words = rng.choices(letters, k=rng.randrange(30))
        for _ in range(rng.randrange(4)):
            part = rng.choices(letters, k=rng.randrange(1, 14))
            times = rng.randrange(2, 9)
            words += (part * times)[:len(part) * times - rng.randrange(len(part))] + rng.choices(letters, k=rng.randrange(4))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + texts[-3:] + ["one two three four five " * 3000, " ".join(map(str, range(20_000)))]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 300, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, runs string, row int").repartition(3)
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_runs(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words) if len(words) < 10_000 else [(0, 15_000, 5)] if words[0] == "one" else []
        expected.append((i % 300, runs, collapsed(words, runs)))
    assert found == sorted(expected)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, None)], "doc_id bigint, text string")
    first, second = sorted(periodic.run_report(docs).collect())
    assert first[1:6] == (2, 0, 6, 1, 6000)
    assert second[1:6] == (0, None, None, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 is not None
    assert periodic.run_report(docs.limit(0)).count() == 0
