"""Reading the elements of a landed HTML page.

``parse_page`` walks one page with the standard library's HTML parser and
returns the handful of element lists the extraction jobs need: table cells,
table rows, header cells, select options, links inside cells and the
pagination text.  Everything after that (cutting cells into lines, zipping
the halves of a split table, numbering rows) is done with Spark column
expressions in ``courtlake.sources.extract``.

``page_elements`` wraps it as an Arrow-batched pandas UDF, so a whole batch of
pages crosses into Python at once and each page is parsed exactly once.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("text", T.StringType()),    # full text, tags removed, entities decoded
    T.StructField("span", T.StringType()),    # text of the first <span> inside, or NULL
    T.StructField("link", T.StringType()),    # text of the first <a> inside, or NULL
    T.StructField("href", T.StringType()),    # href of that first <a>, or NULL
    T.StructField("has_width", T.BooleanType()),  # the <td> carries a width attribute
    T.StructField("in_row", T.BooleanType()),     # the <td> sits inside a <tr>
])

ROW = T.StructType([
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(CELL)),
])

LINK = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])

OPTION = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("param", T.StringType()),   # data-param-value attribute
    T.StructField("text", T.StringType()),
])

PAGE = T.StructType([
    T.StructField("cells", T.ArrayType(CELL)),          # every <td>, document order
    T.StructField("rows", T.ArrayType(ROW)),            # every <tr> holding a <td>
    T.StructField("headers", T.ArrayType(T.StringType())),  # every <th> text
    T.StructField("options", T.ArrayType(OPTION)),
    T.StructField("links", T.ArrayType(LINK)),          # every <a> inside a <td>
    T.StructField("page_numbers", T.StringType()),      # text of class 'page-numbers'
])


class _PageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.cells: list[dict] = []
        self.rows: list[dict] = []
        self.headers: list[str] = []
        self.options: list[dict] = []
        self.links: list[dict] = []
        self._anchor: dict | None = None
        self.page_numbers: str | None = None
        self._row: dict | None = None
        self._cell: dict | None = None
        self._cell_text: list[str] = []
        self._span: list[str] | None = None
        self._link: list[str] | None = None
        self._th: list[str] | None = None
        self._option: dict | None = None
        self._option_text: list[str] = []
        self._pager: list[str] | None = None
        self._pager_tag: str | None = None
        self._pager_depth = 0

    def _close_option(self) -> None:
        if self._option is not None:
            self._option["text"] = "".join(self._option_text)
            self.options.append(self._option)
            self._option = None

    def _close_pager(self) -> None:
        if self._pager is not None:
            self.page_numbers = "".join(self._pager)
            self._pager = None

    def _close_cell(self) -> None:
        """Ends the open data or header cell; HTML lets pages leave out its end tag."""
        if self._th is not None:
            self.headers.append("".join(self._th))
            self._th = None
        if self._cell is None:
            return
        if self._anchor is not None:
            self.links.append({"href": self._anchor["href"], "text": "".join(self._anchor["parts"])})
            self._anchor = None
        self._cell["text"] = "".join(self._cell_text)
        self.cells.append(self._cell)
        if self._row is not None:
            self._row["cells"].append(self._cell)
        self._cell, self._span, self._link = None, None, None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None and self._row["cells"]:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tr":
            self._close_row()
            self._row = {"classes": (a.get("class") or "").split(), "cells": []}
        elif tag == "td":
            self._close_cell()
            self._cell = {"text": None, "span": None, "link": None, "href": None,
                          "has_width": "width" in a, "in_row": self._row is not None}
            self._cell_text = []
        elif tag == "th":
            self._close_cell()
            self._th = []
        elif tag == "span" and self._cell is not None and self._cell["span"] is None:
            self._span = []
        elif tag == "a" and self._cell is not None:
            self._anchor = {"href": a.get("href"), "parts": []}
            if self._cell["link"] is None:
                self._link = []
                self._cell["href"] = a.get("href")
        elif tag == "option":
            self._close_option()
            self._option = {"value": a.get("value"), "param": a.get("data-param-value")}
            self._option_text = []
        if self._pager is not None:
            self._pager_depth += tag == self._pager_tag
        elif "page-numbers" in (a.get("class") or "").split() and self.page_numbers is None:
            self._pager, self._pager_tag, self._pager_depth = [], tag, 1

    def handle_endtag(self, tag):
        if self._pager is not None and tag == self._pager_tag:
            self._pager_depth -= 1
            if self._pager_depth == 0:
                self._close_pager()
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._close_row()
        elif tag == "span" and self._span is not None:
            self._cell["span"] = "".join(self._span)
            self._span = None
        elif tag == "a" and self._anchor is not None:
            self.links.append({"href": self._anchor["href"], "text": "".join(self._anchor["parts"])})
            self._anchor = None
            if self._link is not None:
                self._cell["link"] = "".join(self._link)
                self._link = None
        elif tag in ("option", "select"):
            self._close_option()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell_text.append(data)
        if self._span is not None:
            self._span.append(data)
        if self._link is not None:
            self._link.append(data)
        if self._anchor is not None:
            self._anchor["parts"].append(data)
        if self._th is not None:
            self._th.append(data)
        if self._option is not None:
            self._option_text.append(data)
        if self._pager is not None:
            self._pager.append(data)

    def result(self) -> dict:
        self._close_row()
        self._close_option()
        self._close_pager()
        return {"cells": self.cells, "rows": self.rows, "headers": self.headers,
                "options": self.options, "links": self.links, "page_numbers": self.page_numbers}


def parse_page(html: str | None) -> dict | None:
    """The element lists of one page, or None for a missing page."""
    if html is None:
        return None
    reader = _PageReader()
    reader.feed(html)
    reader.close()
    return reader.result()


@F.pandas_udf(PAGE)
def _page_elements(html: pd.Series) -> pd.DataFrame:
    parsed = [parse_page(h) for h in html]
    fields = [f.name for f in PAGE.fields]
    empty = dict.fromkeys(fields)
    return pd.DataFrame([p if p is not None else empty for p in parsed], columns=fields)


# Parsing is the costly step, so the optimizer must not copy the call into
# pushed-down filters; marking it nondeterministic keeps it in one place.
_page_elements_once = _page_elements.asNondeterministic()


def page_elements(html: Column | str) -> Column:
    """Struct of the page's cells, rows, headers, options and pagination text."""
    return _page_elements_once(html)


# Ship this module's code with the UDF, so Python workers parse pages without
# the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
