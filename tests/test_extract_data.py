"""Page extraction on the landed sample pages agrees with a plain-Python
extraction written independently with regular expressions."""

import json
import os
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from courtlake.sources import extract
from courtlake.sources.tables import SourceTables

TAG = re.compile(r"<[^>]+>")


def text(fragment):
    return unescape(TAG.sub("", fragment))


def current_pages(path):
    best = {}
    for r in pq.read_table(path).to_pylist():
        body = json.loads(r["body"])
        if body.get("status") != "ok":
            continue
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r, body["solution"]["response"])
    return {url: (r, html) for url, (_, r, html) in best.items()}


def number(lines_by_part):
    out = []
    for part, lines in lines_by_part.items():
        for i, line in enumerate(sorted(lines, key=lambda x: x[0])):
            out.append((*line[1], *part, i + 1))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def pages(data_root, scale):
    return current_pages(os.path.join(data_root, scale, "web_pages.parquet"))


@pytest.fixture(scope="module")
def web_pages(spark, data_root, scale):
    return SourceTables(spark, os.path.join(data_root, scale)).web_pages


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stat_lines(pages, web_pages):
    parts = {}
    for url, (r, html) in pages.items():
        if "/stats/player/" not in url:
            continue
        m = re.match(r"^(Postseason|Season_Regular)_(.+)$", r["label"])
        rows = [cells for cls, cells in re.findall(r'<tr class="([^"]*)">(.*?)</tr>', html)
                if {"Table__TR", "Table__TR--sm"} <= set(cls.split())]
        values = []
        for row in rows:
            vals = []
            for cell in re.findall(r"<td[^>]*>(.*?)</td>", row):
                span = re.search(r"<span[^>]*>(.*?)</span>", cell)
                link = re.search(r"<a[^>]*>(.*?)</a>", cell)
                vals.append(f"{text(link.group(1)) if link else ''} {text(span.group(1))}" if span else text(cell))
            values.append(vals)
        half = len(values) // 2
        lines = [values[k] + values[half + k] for k in range(half)]
        if not m or len(values) % 2 or any(len(v) != 22 for v in lines):
            continue
        key = (m.group(2), "Post" if m.group(1) == "Postseason" else "Regular")
        parts.setdefault(key, []).extend(((url, k), tuple(v)) for k, v in enumerate(lines))
    assert spark_rows(extract.extract_stat_rows(web_pages)) == number(parts)


def test_salary_lines(pages, web_pages):
    parts = {}
    for url, (r, html) in pages.items():
        if "/salaries/_/year/" not in url:
            continue
        cells = [text(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", html)]
        if len(cells) % 4:
            continue
        base = re.sub(r"/page/[0-9]+$", "", url)
        k = int(re.search(r"/page/([0-9]+)$", url).group(1)) if re.search(r"/page/[0-9]+$", url) else 1
        lines = [tuple(cells[i:i + 4]) for i in range(0, len(cells), 4)]
        lines = [line for line in lines if line[1] != "NAME"]
        parts.setdefault((r["label"].replace("-", "_"),), []).extend(
            ((base, k, url, i), line) for i, line in enumerate(lines))
    assert spark_rows(extract.extract_salary_rows(web_pages)) == number(parts)


def test_award_lines(pages, web_pages):
    parts = {}
    for url, (r, html) in pages.items():
        if "/history/awards/_/year/" not in url:
            continue
        try:
            year = int(r["label"])
        except ValueError:
            continue
        cells = [text(c) for row in re.findall(r"<tr[^>]*>(.*?)</tr>", html)
                 for c in re.findall(r"<td[^>]*>(.*?)</td>", row)][4:]
        if year < 2000 or len(cells) % 3:
            continue
        lines = [tuple(v if v != "" else None for v in cells[i:i + 3]) for i in range(0, len(cells), 3)]
        parts.setdefault((str(year),), []).extend(((url, i), line) for i, line in enumerate(lines))
    assert spark_rows(extract.extract_award_rows(web_pages)) == number(parts)


def test_injury_lines(pages, web_pages):
    parts = {}
    for url, (r, html) in pages.items():
        if not url.endswith("/injury"):
            continue
        for href, kind in re.findall(r'<td[^>]*><a href="([^"]*)">(.*?)</a></td>', html):
            detail = extract.SITE + href
            if detail not in pages:
                continue
            rows = []
            for row in re.findall(r"<tr[^>]*>(.*?)</tr>", pages[detail][1]):
                cells = re.findall(r"<td[^>]*>(.*?)</td>", row)
                if not cells:
                    continue
                vals = []
                for cell in cells:
                    span = re.search(r"<span[^>]*>(.*?)</span>", cell)
                    vals.append(text(span.group(1)) if span else text(cell))
                rows.append(vals)
            if any(len(v) != 5 for v in rows):
                continue
            lines = [tuple(v) for v in rows if v[0] != "PLAYER"]
            parts.setdefault((text(kind).replace(" ", "_"),), []).extend(
                ((detail, i), line) for i, line in enumerate(lines))
    assert spark_rows(extract.extract_injury_rows(web_pages)) == number(parts)


def all_fetches(path):
    return pq.read_table(path).to_pylist()


def test_current_fetches_and_history(data_root, scale, web_pages):
    from courtlake.sources.pages import current_page_fetches
    rows = all_fetches(os.path.join(data_root, scale, "web_pages.parquet"))
    cur = current_pages(os.path.join(data_root, scale, "web_pages.parquet"))
    want = sorted((url, r["page_id"], sum(1 for x in rows if x["url"] == url),
                   sum(1 for x in rows if x["url"] == url and json.loads(x["body"]).get("status") == "error"))
                  for url, (r, _) in cur.items())
    got = sorted((r.url, r.page_id, r.fetches, r.failures) for r in current_page_fetches(web_pages).collect())
    assert got == want


def clean(value):
    if value.startswith("http"):
        return value
    return value.replace('\\"', "").replace("//", "").replace("www.", "https://")


def test_option_links(pages, web_pages):
    want = []
    for url, (r, html) in pages.items():
        award = "/history/awards/_/year/" in url
        if not (url.endswith("/salaries") or award):
            continue
        for pos, (attrs, label) in enumerate(re.findall(r"<option([^>]*)>(.*?)</option>", html), start=1):
            value = re.search(r'\svalue="([^"]*)"', attrs).group(1)
            if value == "#":
                continue
            if award and not ("_/year" in value and re.fullmatch(r"\s*-?\d+\s*", label) and int(label) >= 2000):
                continue
            want.append((r["page_id"], pos, clean(value), text(label)))
    got = [tuple(x) for x in extract.season_option_links(web_pages).collect()]
    assert sorted(got) == sorted(want)


def test_stats_season_links(pages, web_pages):
    want = set()
    for url, (r, html) in pages.items():
        if "/stats/player/" not in url:
            continue
        root = url[:url.index("/stats/player") + len("/stats/player")]
        for param, label in re.findall(r'<option data-param-value="([^"]*)"[^>]*>(.*?)</option>', html):
            if re.fullmatch(r"\d{4}\|\d", param):
                year, kind = param.split("|")
                want.add((f"{root}/_/season/{year}/seasontype/{kind}", year, kind,
                          "_".join(reversed(text(label).split(" "))).replace("-", "_")))
    got = {tuple(x) for x in extract.stats_season_links(web_pages).collect()}
    assert got == want


def test_injury_links_and_followups(pages, web_pages):
    want = sorted((r["page_id"], extract.SITE + href, text(kind)) for url, (r, html) in pages.items()
                  if url.endswith("/injury")
                  for href, kind in re.findall(r'<td[^>]*><a href="([^"]*)">(.*?)</a></td>', html))
    assert sorted(tuple(x) for x in extract.injury_type_links(web_pages).collect()) == want
    want = []
    for url, (r, html) in pages.items():
        if not (url.endswith("/salaries") or re.search(r"/salaries/_/year/[0-9]+$", url)):
            continue
        m = re.search(r'class="page-numbers">\s*(\d+)\s+of\s+(\d+)', html)
        if m:
            i, n = int(m.group(1)), int(m.group(2))
            sep = "/_/page/" if url.endswith("salaries") else "/page/"
            want += [(r["page_id"], k, f"{url}{sep}{k}") for k in range(i + 1, n + 1)]
    assert sorted(tuple(x) for x in extract.salary_page_followups(web_pages).collect()) == sorted(want)


def test_header_names_and_quarantine(pages, web_pages):
    want = {}
    for url, (r, html) in pages.items():
        if "/salaries" in url:
            seen = []
            for t in (text(c) for c in re.findall(r"<td width=[^>]*>(.*?)</td>", html)):
                if t not in seen:
                    seen.append(t)
            want[r["page_id"]] = ("salaries", seen)
        elif "/history/awards/_/year/" in url:
            cells = [text(c) for row in re.findall(r"<tr[^>]*>(.*?)</tr>", html)
                     for c in re.findall(r"<td[^>]*>(.*?)</td>", row)]
            want[r["page_id"]] = ("awards", cells[1:4])
        elif "/injury/" in url:
            want[r["page_id"]] = ("injuries", [text(h) for h in re.findall(r"<th[^>]*>(.*?)</th>", html)])
        elif "/stats/player/" in url:
            want[r["page_id"]] = ("stats", [text(h) for h in re.findall(r"<th[^>]*>(.*?)</th>", html)])
    got = {r.page_id: (r.kind, list(r.headers)) for r in extract.page_header_names(web_pages).collect()}
    assert got == want
    rejected = {r.page_id for r in extract.page_quarantine(web_pages).collect()}
    ragged_salary = {r["page_id"] for url, (r, html) in pages.items() if "/salaries/_/year/" in url
                     and len(re.findall(r"<td[^>]*>", html)) % 4}
    assert ragged_salary <= rejected
