"""All stages of the corpus pipeline on made-up rows with repeated ids, odd texts and clashing names."""

import random

import pytest

import corpus_pipeline
from courtlake.llm import sanitize

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, disclosing string, digest string, "
          "component_id string, key string, row string")


def made_up_rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    unique = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    near = [unique[0] + " once more", unique[1] + " once more"]
    texts = [*enumerate(unique), (100, near[0]), (101, near[1]), (102, unique[2]), (5, near[0]), (6, "12 34"), (103, None), (104, "")]
    return unique, [(i, t, None, "s", len(t or ""), "a", "b", "c", "d", "e") for i, t in texts + texts[-2:]]


@pytest.mark.parametrize("labelled", [False, True])
def test_stages_keep_every_unique_text(spark, scratch, labelled):
    unique, rows = made_up_rows()
    rows = [(i, t, "xx" if labelled else None, *rest) for i, t, _, *rest in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).select("*")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = docs.collect()
    assert sorted(r.text for r in kept if r.text in unique) == sorted(unique)
    assert len(kept) == len(unique)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept}


def test_stages_take_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_common_words_beside_a_value_stay(spark):
    # made up: one letter with an address, whose words also stand in a few other texts each
    texts = ["Mill boats wait for q@example.org"] + ["mill boats", "wait for", "boats for", "mill wait"] + ["other words"] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.spans for r in sanitize.find_personal_data(docs).collect()}
    assert found.pop(0) == "email:20:33" and not any(found.values())
