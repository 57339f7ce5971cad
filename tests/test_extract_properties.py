"""Round trips: lines rendered into pages (escaped as HTML) come back out
unchanged, in order, whatever their text.  All content is generated."""

from html import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtlake.sources import extract
from pages import SITE, pages_df

cell = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=12).filter(
    lambda t: t.strip() == t and t != "NAME")
salary_line = st.tuples(cell, cell, cell, cell)
award_line = st.tuples(st.one_of(st.none(), cell), cell, cell)


def salary_html(lines):
    rows = "".join("<tr>" + "".join(f"<td>{escape(v)}</td>" for v in line) + "</tr>" for line in lines)
    return f"<html><body><table>{rows}</table></body></html>"


def award_html(lines):
    head = '<tr><td class="title">T</td></tr><tr><td>AWARD</td><td>WINNER</td><td>STATS</td></tr>'
    rows = "".join("<tr>" + "".join(f"<td>{escape(v or '')}</td>" for v in line) + "</tr>" for line in lines)
    return f"<html><body><table>{head}{rows}</table></body></html>"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=st.lists(st.lists(salary_line, min_size=0, max_size=6), min_size=1, max_size=4))
def test_salary_lines_round_trip(spark, pages):
    base = SITE + "/league/0/salaries/_/year/2022"
    rows = [(i + 1, base if i == 0 else f"{base}/page/{i + 1}", "2021-2022", 0, salary_html(lines))
            for i, lines in enumerate(pages)]
    want = [line for lines in pages for line in lines]
    got = extract.extract_salary_rows(pages_df(spark, rows)).orderBy("row_pos").collect()
    assert [tuple(r[:4]) for r in got] == want
    assert [r.row_pos for r in got] == list(range(1, len(want) + 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(award_line, min_size=0, max_size=8))
def test_award_lines_round_trip(spark, lines):
    url = SITE + "/league/0/history/awards/_/year/2020"
    got = extract.extract_award_rows(pages_df(spark, [(1, url, "2020", 0, award_html(lines))])).orderBy("row_pos")
    assert [tuple(r[:3]) for r in got.collect()] == [tuple(v if v != "" else None for v in line) for line in lines]
