"""Judging web addresses by a list of rules and, where none fits, by a learnt classifier.

A rule covers a host with all its subdomains, and the paths that start with its own;
the longest one that fits decides.  All other addresses go to a logistic regression
on hashed character n-grams of host and path, which a small labelled table trains.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
NGRAMS = (3, 4)
SLOTS = 1 << 14
MOST_LABELLED = 20_000  # addresses that train the classifier
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class Model(NamedTuple):
    """The classifier, or the verdict for all addresses if the labels had no two kinds."""

    classifier: LogisticRegressionModel | None
    only: str


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` (url and others) with host, path, rule (its host and path as one text) and
    ruling, both null where no rule fits.  Of equally long rules the last by text decides."""
    fitting = [F.when((F.col("host").eqNullSafe(r.host) | F.col("host").endswith(f".{r.host}"))
                      & F.col("path").startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("ruling"))) for r in rules]
    best = F.array_max(F.array(*fitting, F.lit(None).cast("struct<size int, rule string, ruling string>")))
    placed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("best", best)
    return placed.withColumns({"rule": F.col("best.rule"), "ruling": F.col("best.ruling")}).drop("best")


def ngrams(text: Column, mark: str) -> Column:
    """The character n-grams of a text between two blanks, each with ``mark`` before it."""
    ended = F.concat(F.lit(" "), text, F.lit(" "))
    grams = F.concat(*(F.regexp_extract_all(ended, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in NGRAMS))
    return F.transform(grams, lambda gram: F.concat(F.lit(mark), gram))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds the hashed n-grams of host and path as ``features``."""
    grams = F.concat(ngrams(F.col("host"), "host "), ngrams(F.col("path"), "path "))
    hashing = HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(urls.withColumn("grams", grams)).drop("grams")


def learn(labelled: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Trains the classifier on ``labelled`` (url, verdict).

    Repeated rows count once.  At most ``most`` addresses are used, drawn by a hash of the
    address; rows whose url or verdict is null are passed over.
    """
    rows = (labelled.where("url is not null and verdict is not null")
            .select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict").distinct()
            .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most))
    rows = with_features(rows).select("features", (F.col("verdict") == BLOCK).cast("double").alias("label")).cache()
    kinds = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(kinds) == 2:
        model = Model(LogisticRegression(regParam=0.001, maxIter=50).fit(rows), ALLOW)
    else:
        model = Model(None, BLOCK if 1.0 in kinds else ALLOW)
    rows.unpersist()
    return model


def judge(pages: DataFrame, rules: Sequence[Rule], model: Model) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and
    block_probability, which the classifier gives every address.

    A null url, or one without ``://``, has an empty host and path, which no rule covers.
    Other columns are ignored; repeated rows are judged alike.
    """
    urls = with_rule(pages.select("page_id", "url"), rules)
    if model.classifier is None:
        judged = urls.withColumn("blocked", F.lit(float(model.only == BLOCK)))
    else:
        scored = model.classifier.transform(with_features(urls))
        judged = scored.withColumn("blocked", vector_to_array("probability")[1])
    verdict = F.coalesce("ruling", F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.col("blocked").alias("block_probability"))


def judge_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``judge`` with a classifier that learns from those pages which a rule covers."""
    covered = with_rule(pages.select("url"), rules).where("ruling is not null")
    return judge(pages, rules, learn(covered.select("url", F.col("ruling").alias("verdict"))))
