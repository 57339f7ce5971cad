"""Sanitising personal data in texts.

Addresses and numbers are found by their form.  Further terms can reveal the same
person: how strongly is measured by their co-occurrence in the corpus.  With the
pointwise mutual information of a term and a protected value, relative to the
information in the value itself, a term that says more than DISCLOSED of it is
generalised too, wherever the value occurs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.blocks import stored, text_blocks, texts_of

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
DISCLOSED = 0.8
LEAST_CERTAIN = 0.5  # how often, by estimate, a disclosing term means the value at least
SMOOTHING = 1.0  # observations at the value's usual rate, added to those of each term

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
# Every text with a value matches; the others need no join.
MAY_HOLD = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[\x20-]?[0-9]){11}"
MARKS = 1 << 23
COUNTED_BYTES = 2_000_000

FOUND = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
         "base_sha256 string, spans string")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Looks around each @ only, so long texts without white space take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield "email", start, domain.end()
        done = domain.end() if start < at and domain else at + 1
        at = text.find("@", done)


def addresses(text: str) -> Iterator[Span]:
    """Every four parts of a dotted run of numbers, if none is over 255."""
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(x := p.lstrip("0")) < 4 and int(x or 0) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def valid_card(digits: str) -> bool:
    """The Luhn sum: every second digit from the right counts twice, by its digit sum."""
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for run in CARD.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and valid_card(digits):
            yield "card", *run.span()


def phones(text: str) -> Iterator[Span]:
    for run in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, run[0])) <= 15:
            yield "phone", *run.span()


def in_order(spans: Iterable[Span]) -> list[Span]:
    kinds = (*KINDS, TERM)
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def base_spans(text: str) -> list[Span]:
    """Personal data recognised by its form, by start (code points, end exclusive)."""
    return in_order(chain(emails(text), addresses(text), cards(text), phones(text)))


def term_spans(text: str, terms: list[str] | None, base: list[Span]) -> list[Span]:
    """Whole-word occurrences of the terms outside the base spans."""
    if terms is None:
        return []
    wanted, covered, found, reach = set(terms), sorted((s, e) for _, s, e in base)[::-1], [], 0
    for m in WORD.finditer(text):
        if m[0].lower() in wanted:
            while covered and covered[-1][0] < m.end():
                reach = max(reach, covered.pop()[1])
            if reach <= m.start():
                found.append((TERM, *m.span()))
    return found


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def replaced(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by the name of its kind; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def digest(docs: DataFrame) -> Column:
    return F.md5(F.coalesce(docs["text"], F.lit("")))


def mentions(texts: DataFrame) -> DataFrame:
    """Each text with base spans: its digest, and its distinct values and words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            found = []
            for key, text in zip(rows.column("digest").to_pylist(), texts_of(rows)):
                if values := {f"{kind}:{text[start:end]}" for kind, start, end in base_spans(text)}:
                    found.append((key, list(values), list({w.lower() for w in WORD.findall(text)})))
            if found:
                kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                                 ["digest", "values", "terms"])

    return texts.mapInArrow(run, "digest string, values array<string>, terms array<string>")


def word_documents(texts: DataFrame) -> DataFrame:
    """In how many different ones of ``texts`` (text, digest) each word occurs: term, texts.

    A table of marks tells which texts may be repeated; only those are shuffled to keep one of
    each.  A mark shared by chance costs a needless shuffle of that text and changes no result.
    """
    texts = texts.select("text", "digest", F.pmod(F.xxhash64("digest"), F.lit(MARKS)).alias("mark"))
    repeated = texts.groupBy("digest", "mark").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = np.zeros(MARKS, bool)
    marked[repeated.select("mark").distinct().toPandas()["mark"].to_numpy(np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def having(batches: Iterable[pa.RecordBatch], repeats: bool) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = rows.column("mark").to_numpy()
            yield rows.filter(pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1) == repeats))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, limit=COUNTED_BYTES):
            clean = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(rows.column("text"), "")), r"[\PL]+", " ")
            split = pc.ascii_split_whitespace(clean)
            pairs = pa.table({"row": pc.list_parent_indices(split), "term": split.flatten().dictionary_encode()})
            once = pairs.group_by(["row", "term"]).aggregate([])
            for part in once.group_by("term").aggregate([([], "count_all")]).to_batches():
                yield pa.RecordBatch.from_arrays([part.column("term").cast(pa.string()), part.column("count_all")],
                                                 ["term", "n"])

    counted = "term string, n bigint"
    several = texts.mapInArrow(lambda batches: having(batches, True), texts.schema).dropDuplicates(["digest"])
    return (texts.mapInArrow(lambda batches: count(having(batches, False)), counted)
            .unionByName(several.mapInArrow(count, counted)).groupBy("term").agg(F.sum("n").alias("texts")))


def discloses(together: Column, total: int) -> Column:
    """Whether a term in ``texts`` texts, ``together`` of them with a value that ``holders`` texts
    hold, reveals that value.  How often the term means the value is an estimate smoothed towards
    the value's usual rate, so terms beside a value seen only once are judged too.  In a large corpus
    even a rare hint carries much information, so the term must also mean the value more often
    than not."""
    value_share = F.least(F.col("holders") / float(max(total, 1)), F.lit(0.5))
    given_term = F.least((together + SMOOTHING * value_share) / (F.col("texts") + SMOOTHING), F.lit(1.0))
    return (F.log(given_term / value_share) >= DISCLOSED * -F.log(value_share)) & (given_term >= LEAST_CERTAIN)


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """The terms to generalise in each text (text, digest) that has any: digest, disclosing.

    All counts are of distinct texts.
    Terms and values go together when one text holds both, however far apart.  Values
    held by the same texts are judged as one.  Terms too common to reveal a value even
    if they stood in all of its texts are left out before pairs are counted.
    """
    found = stored(mentions(texts).dropDuplicates(["digest"]), "personal-data")
    total = texts.select("digest").distinct().count()
    held = found.select("digest", F.explode("values").alias("value"))
    alike = held.groupBy("value").agg(F.count(F.lit(1)).alias("holders"), F.bit_xor(F.xxhash64("digest")).alias("held_by"))
    groups = held.join(alike, "value").select("digest", "holders", "held_by").distinct()
    spread = word_documents(texts)
    near = stored(found.select("digest", F.explode("terms").alias("term")).join(spread, "term").join(groups, "digest")
                  .where(discloses(F.least("holders", "texts"), total)), "terms-with-values")
    pair = ["holders", "held_by", "term", "texts"]
    revealing = near.groupBy(pair).agg(F.count(F.lit(1)).alias("together")).where(discloses(F.col("together"), total))
    return near.join(revealing, pair, "left_semi").groupBy("digest").agg(F.collect_set("term").alias("disclosing"))


def with_terms(docs: DataFrame, name: str = "disclosing") -> DataFrame:
    """``docs`` with the list ``name`` of the terms to generalise in each text (mostly null)."""
    terms = stored(disclosing_terms(docs.select("text", digest(docs).alias("digest"))), "disclosing-terms")
    terms = terms.withColumnRenamed("disclosing", name)
    likely = F.coalesce(docs["text"].rlike(MAY_HOLD), F.lit(False))
    holding = docs.where(likely).join(terms, digest(docs) == terms["digest"], "left").drop(terms["digest"])
    return docs.where(~likely).withColumn(name, F.lit(None).cast("array<string>")).unionByName(holding)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each whole text of ``docs`` (doc_id, text).

    One row per row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    spans found by form) and spans (all, with the disclosing terms), as
    kind:start:end joined by commas.  A null or empty text has none; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            out = []
            for doc, text, terms in zip(rows.column("doc_id").to_pylist(), texts_of(rows),
                                        rows.column("disclosing").to_pylist()):
                base = base_spans(text)
                kinds = [kind for kind, _, _ in base]
                out.append((doc, *map(kinds.count, KINDS), hashlib.sha256(joined(base).encode()).hexdigest(),
                            joined(in_order([*base, *term_spans(text, terms, base)]))))
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), types)],
                                             ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return with_terms(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).mapInArrow(run, FOUND)


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms in ``text`` replaced by the name of
    their kind; a null text stays null, repeated rows are treated alike and all other columns stay
    as they are, whatever their names."""
    @F.pandas_udf("string")
    def clean(texts, terms):
        return texts.combine(terms, lambda text, found: text and replaced(
            text, in_order([*(base := base_spans(text)), *term_spans(text, found, base)])))

    terms = "disclosing" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return with_terms(docs, terms).withColumn("text", clean("text", terms)).select(docs.columns)
