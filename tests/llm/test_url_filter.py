"""The address filter against plain Python, and its classifier on held-out made-up addresses."""

import random
import re

import pytest

from courtlake.llm import url_filter
from courtlake.llm.url_filter import Rule

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/")]
ODD = [None, "", "no address", "HTTPS://News.Example.NET/en/1?q=a://b", "http://example.net", "http://net/", "http://subnet/x",
       "http://a.example.com/de/#x", "ftp://x.org/fr/é\n/y", "a://b://c/d", "http://myexample.com/de/", "http://example.net?x/en/",
       "http://x.com/" + "long/" * 20_000, "http://ÄB.org/fr/"]


def expected(url):
    _, found, rest = (url or "").partition("://")
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if found else "").groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def made_up_addresses(rng, n):
    """Addresses of two kinds that share no word, only their style."""
    for _ in range(n):
        number = rng.randrange(10 ** 6)
        if rng.random() < 0.5:
            yield f"http://win-{rng.choice('abcdefgh')}{number}-casino.biz/bonus{number}", "block"
        else:
            yield f"https://{rng.choice('abcdefgh')}{number}.library.edu/catalogue/{number}", "allow"


@pytest.fixture(scope="module")
def model(spark):
    rows = list(made_up_addresses(random.Random(1), 400)) + [(None, "block"), ("http://x.edu/", None)]
    return url_filter.learn(spark.createDataFrame(rows, "url string, verdict string"))


def test_rules_decide_as_in_plain_python(spark, model):
    rows = [(i, url, "x", None) for i, url in enumerate(ODD)] + [(None, "http://a.net/", "x", None)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, features string")
    found = url_filter.judge(pages, RULES, model).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = expected("http://a.net/" if r.page_id is None else ODD[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.block_probability > 0.5 else "allow"))


def test_classifier_tells_new_addresses_apart(spark, model):
    rows = list(made_up_addresses(random.Random(2), 300))
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(rows)], "page_id bigint, url string")
    found = url_filter.judge(pages, [], model).collect()
    assert sum(r.verdict == rows[r.page_id][1] for r in found) >= 0.97 * len(rows)


def test_labels_of_one_kind_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.com/")], "page_id bigint, url string")
    assert {(r.page_id, r.verdict) for r in url_filter.judge_by_rules(pages, RULES).collect()} == {(1, "block"), (2, "block")}
    assert {r.verdict for r in url_filter.judge_by_rules(pages, []).collect()} == {"allow"}
    assert url_filter.judge_by_rules(pages.limit(0), RULES).count() == 0
