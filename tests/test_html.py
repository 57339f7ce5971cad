from courtlake.functions.html import parse_page


def test_cells_rows_and_spans():
    page = parse_page('<table><tr class="A B"><td width="5">A &amp; B</td><td><a href="/p/1">Ann</a><span>BOS</span>'
                      '</td></tr><tr><th>H</th></tr></table>')
    assert [c["text"] for c in page["cells"]] == ["A & B", "AnnBOS"]
    assert page["cells"][0]["has_width"] and not page["cells"][1]["has_width"]
    assert page["cells"][1]["span"] == "BOS" and page["cells"][1]["link"] == "Ann"
    assert len(page["rows"]) == 1 and page["rows"][0]["classes"] == ["A", "B"]
    assert page["headers"] == ["H"]
    assert page["links"] == [{"href": "/p/1", "text": "Ann"}]


def test_options_and_pager():
    page = parse_page('<select><option value="#">Pick</option><option data-param-value="2024|2" value="x">2023-24 '
                      'Regular Season</option></select><div class="page-numbers">2 of <b>5</b></div>')
    assert page["options"] == [{"value": "#", "param": None, "text": "Pick"},
                               {"value": "x", "param": "2024|2", "text": "2023-24 Regular Season"}]
    assert page["page_numbers"] == "2 of 5"


def test_unclosed_cells_are_closed():
    page = parse_page("<table><tr><td>a<td>b<tr><td>c</table>")
    assert [[c["text"] for c in r["cells"]] for r in page["rows"]] == [["a", "b"], ["c"]]


def test_omitted_end_tags_and_line_breaks():
    page = parse_page('<p class="page-numbers">2<br> of <img src="x"> 5</p><select><option value="1">A<option value="2">B'
                      "</select><table><tr><th>H<th>I<tr><td>c</table><select><option>last")
    assert [o["text"] for o in page["options"]] == ["A", "B", "last"]
    assert page["headers"] == ["H", "I"] and [c["text"] for c in page["cells"]] == ["c"]
    assert page["page_numbers"] == "2 of  5"


def test_missing_page():
    assert parse_page(None) is None
