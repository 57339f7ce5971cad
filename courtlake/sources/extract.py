"""Distributed extraction of table lines and links from landed web pages.

Each page is parsed once by ``page_elements`` (an Arrow-batched pandas UDF);
cutting cells into lines, zipping split tables, filtering header lines and
numbering rows are Spark column expressions.  Row numbers are computed from
per-page line counts (a running sum over pages, not over lines), so a season
with millions of lines is never gathered into one task.

Page kinds are recognised by url:

* award pages contain '/history/awards/_/year/' (label: the end year);
* salary pages contain '/salaries/_/year/' (label: '2023-2024'), followed by
  '/page/k' for later pages; the '/salaries' index lists seasons only;
* the injury index ends in '/injury' and links one detail page per type;
* stats pages contain '/stats/player/' (label: 'Season_Regular_2023_24' or
  'Postseason_2023_24').
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.html import page_elements
from courtlake.functions.text import blanks_to_underscores, clean_url, not_equal_to_text
from courtlake.schemas import STAT_TEXT_COLUMNS
from courtlake.sources.pages import current_fetches
from courtlake.sources.storage import materialize

AWARD_PAGE = "/history/awards/_/year/"
SALARY_PAGE = "/salaries/_/year/"
STATS_PAGE = "/stats/player/"
# Injury index links are site-relative; detail pages live on this site.
SITE = "https://www.courtstats.example"

AWARD_COLUMNS = ("AWARD", "RECIPIENT", "STATS")
SALARY_COLUMNS = ("RK", "NAME", "TEAM", "SALARY")
INJURY_COLUMNS = ("PLAYER", "TEAM", "INJURED_ON", "RETURNED", "DAYS_MISSED")
STAT_COLUMNS = STAT_TEXT_COLUMNS


def is_award_page(url: Column) -> Column:
    return url.contains(AWARD_PAGE)


def is_salary_page(url: Column) -> Column:
    return url.contains(SALARY_PAGE)


def is_injury_index(url: Column) -> Column:
    return url.endswith("/injury")


def is_stats_page(url: Column) -> Column:
    return url.contains(STATS_PAGE)


def parsed(current: DataFrame) -> DataFrame:
    """Adds the page's element lists as column ``el`` and drops the html.

    Parsing costs CPU per byte far beyond what a shuffle size suggests, so the
    pages are spread over ``spark.sql.shuffle.partitions`` tasks first; an
    explicit count keeps adaptive execution from packing them into one.  The
    spread hashes a hash of the page id: plain page id (or url) would match the
    partitioning the current-fetch choice already produced, so Spark would
    drop the repartition and keep that, packed, layout.
    """
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = current.repartition(tasks, F.xxhash64("page_id"))
    return spread.withColumn("el", page_elements(F.col("html"))).drop("html")


def cell_texts(cells: Column) -> Column:
    return F.transform(cells, lambda c: c["text"])


def chunk(values: Column, width: int, names: Sequence[str], blank_to_null: bool = False) -> Column:
    """Cuts a flat array into an array of structs of ``width`` named fields.
    The caller checks that the size is a multiple of ``width``."""
    lines = F.floor(F.size(values) / width).cast("int")

    def field(i, j):
        v = F.get(values, i * width + j)
        return F.nullif(v, F.lit("")) if blank_to_null else v

    return F.when(lines > 0, F.transform(
        F.sequence(F.lit(0), lines - 1),
        lambda i: F.struct(*[field(i, j).alias(n) for j, n in enumerate(names)]),
    )).otherwise(F.array())


def number_lines(pages: DataFrame, lines: str, partition_by: Sequence[str],
                 order_by: Sequence[Column], page_key: str = "page_id") -> DataFrame:
    """Explodes each page's ``lines`` array and numbers lines 1, 2, ... within
    ``partition_by`` in page order (``order_by``), then position on the page.

    Offsets come from a running sum of per-page line counts over a narrow
    page-level frame, joined back by page; the lines themselves are only
    exploded, never sorted globally.  Callers pass a checkpointed page frame,
    so the page parse behind it runs once for both branches.
    """
    counts = pages.select(page_key, *partition_by, *[o.alias(f"_o{i}") for i, o in enumerate(order_by)],
                          F.size(lines).alias("_n"))
    w = (Window.partitionBy(*partition_by).orderBy(*[F.col(f"_o{i}") for i in range(len(order_by))])
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(page_key, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (pages.join(offsets, on=page_key, how="inner")
            .select("*", F.posexplode(lines).alias("_pos", "_line"))
            .withColumn("row_pos", (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_offset", "_pos", lines))


# --- awards -----------------------------------------------------------------

def award_pages(pages: DataFrame) -> DataFrame:
    """Current award pages of years 2000 on, with lines of three cells after the
    title and header cells, and whether the cell count fits."""
    cur = current_fetches(pages, is_award_page(F.col("url")))
    year = F.col("label").try_cast("int")
    cur = cur.where(year >= 2000).withColumn("season", year.cast("string"))
    p = parsed(cur).withColumn("_texts", cell_texts(F.filter(F.col("el.cells"), lambda c: c["in_row"])))
    texts = F.col("_texts")
    rest = F.when(F.size(texts) > 4, F.slice(texts, 5, F.size(texts) - 4)).otherwise(F.array().cast("array<string>"))
    return (p.withColumn("_rest", rest)
            .withColumn("fits", F.pmod(F.size("_rest"), F.lit(3)) == 0)
            .withColumn("lines", F.when(F.col("fits"), chunk(F.col("_rest"), 3, AWARD_COLUMNS, True))
                        .otherwise(F.array()))
            .drop("_texts", "_rest", "el")
            .transform(materialize))


def extract_award_rows(pages: DataFrame) -> DataFrame:
    """Award lines (AWARD, RECIPIENT, STATS, season, row_pos) of the current
    award pages; ragged pages give no lines."""
    return award_page_lines(award_pages(pages))


def award_page_lines(award_page_frame: DataFrame) -> DataFrame:
    p = award_page_frame.where(F.col("fits"))
    lines = number_lines(p, "lines", ["season"], [F.col("url")])
    return lines.select(*[F.col(f"_line.{c}").alias(c) for c in AWARD_COLUMNS], "season", "row_pos")


# --- salaries ---------------------------------------------------------------

def salary_page_order(url: Column) -> tuple[Column, Column]:
    """(url without its '/page/k' suffix, k) with k = 1 when there is none."""
    base = F.regexp_replace(url, r"/page/[0-9]+$", "")
    k = F.coalesce(F.regexp_extract(url, r"/page/([0-9]+)$", 1).try_cast("int"), F.lit(1))
    return base, k


def salary_pages(pages: DataFrame) -> DataFrame:
    cur = current_fetches(pages, is_salary_page(F.col("url")))
    p = (parsed(cur).withColumn("season", F.replace(F.col("label"), F.lit("-"), F.lit("_")))
         .withColumn("_texts", cell_texts(F.col("el.cells"))))
    texts = F.col("_texts")
    lines = F.filter(chunk(texts, 4, SALARY_COLUMNS), lambda r: not_equal_to_text(r["NAME"], "NAME"))
    return (p.withColumn("fits", F.pmod(F.size(texts), F.lit(4)) == 0)
            .withColumn("lines", F.when(F.col("fits"), lines).otherwise(F.array()))
            .drop("_texts", "el")
            .transform(materialize))


def extract_salary_rows(pages: DataFrame) -> DataFrame:
    """Salary lines of every page of every season, without repeated headers,
    numbered per season in (base url, page number, position) order."""
    return salary_page_lines(salary_pages(pages))


def salary_page_lines(salary_page_frame: DataFrame) -> DataFrame:
    p = salary_page_frame.where(F.col("fits"))
    base, k = salary_page_order(F.col("url"))
    lines = number_lines(p, "lines", ["season"], [base, k, F.col("url")])
    return lines.select(*[F.col(f"_line.{c}").alias(c) for c in SALARY_COLUMNS], "season", "row_pos")


# --- injuries ---------------------------------------------------------------

def injury_type_links(pages: DataFrame, site: str = SITE) -> DataFrame:
    """One row per link inside a cell of each current injury index page."""
    idx = parsed(current_fetches(pages, is_injury_index(F.col("url"))))
    return idx.select("page_id", F.explode("el.links").alias("a")).select(
        "page_id", F.concat(F.lit(site), F.col("a.href")).alias("url"), F.col("a.text").alias("injury_type"))


def cell_value(c: Column) -> Column:
    """A cell's first span text when it has one, else its whole text."""
    return F.coalesce(c["span"], c["text"])


def injury_pages(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Current injury detail pages reached from index links, with their lines
    (five values each) and whether every line has five values."""
    links = injury_type_links(pages, site).select("url", "injury_type").distinct()
    cur = current_fetches(pages, ~is_injury_index(F.col("url")) & F.col("url").contains("/injury/"))
    details = parsed(cur.join(links, on="url", how="inner")).withColumn(
        "_values", F.transform(F.col("el.rows"), lambda r: F.transform(r["cells"], cell_value)))
    values = F.col("_values")
    fits = F.forall(values, lambda v: F.size(v) == 5)
    lines = F.filter(
        F.transform(values, lambda v: F.struct(*[F.get(v, i).alias(n) for i, n in enumerate(INJURY_COLUMNS)])),
        lambda r: not_equal_to_text(r["PLAYER"], "PLAYER"))
    return (details.withColumn("fits", fits)
            .withColumn("lines", F.when(F.col("fits"), lines).otherwise(F.array()))
            .withColumn("injury", blanks_to_underscores("injury_type"))
            .withColumn("link_key", F.concat_ws("\u0001", F.col("url"), F.col("injury_type")))
            .drop("_values", "el")
            .transform(materialize))


def extract_injury_rows(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Injury lines of the detail pages linked from the injury index, tagged
    with the link's injury type (spaces made '_'), numbered per type."""
    return injury_page_lines(injury_pages(pages, site))


def injury_page_lines(injury_page_frame: DataFrame) -> DataFrame:
    p = injury_page_frame.where(F.col("fits"))
    lines = number_lines(p, "lines", ["injury"], [F.col("url")], page_key="link_key")
    return lines.select(*[F.col(f"_line.{c}").alias(c) for c in INJURY_COLUMNS], "injury", "row_pos")


# --- stats ------------------------------------------------------------------

def stats_label_parts(label: Column) -> tuple[Column, Column]:
    """'Postseason_2023_24' gives ('2023_24', 'Post'); 'Season_Regular_2023_24' gives ('2023_24', 'Regular')."""
    post = F.regexp_extract(label, r"^Postseason_(.+)$", 1)
    regular = F.regexp_extract(label, r"^Season_Regular_(.+)$", 1)
    season = F.when(post != "", post).when(regular != "", regular)
    phase = F.when(post != "", F.lit("Post")).when(regular != "", F.lit("Regular"))
    return season, phase


def stats_cell_value(c: Column) -> Column:
    """A cell holding a span reads as its link text, a space, then the span text."""
    return F.when(c["span"].isNotNull(), F.concat(F.coalesce(c["link"], F.lit("")), F.lit(" "), c["span"])) \
        .otherwise(c["text"])


def stats_pages(pages: DataFrame) -> DataFrame:
    """Current stats pages with their lines: the name half and the number half
    of the split table zipped row by row.  ``fits`` is false for an odd row
    count or a line that is not 22 values wide."""
    cur = current_fetches(pages, is_stats_page(F.col("url")))
    season, phase = stats_label_parts(F.col("label"))
    p = parsed(cur).withColumn("season", season).withColumn("season_phase", phase)
    marked = F.filter(F.col("el.rows"), lambda r: F.array_contains(r["classes"], "Table__TR")
                      & F.array_contains(r["classes"], "Table__TR--sm"))
    p = p.withColumn("_values", F.transform(marked, lambda r: F.transform(r["cells"], stats_cell_value)))
    values = F.col("_values")
    n = F.size(values)
    half = F.floor(n / 2).cast("int")
    zipped = F.when(half > 0, F.transform(
        F.sequence(F.lit(0), half - 1),
        lambda i: F.concat(F.get(values, i), F.get(values, i + half)))).otherwise(F.array())
    width = len(STAT_COLUMNS)
    return (p.withColumn("_zipped", zipped)
            .withColumn("odd_rows", F.pmod(n, F.lit(2)) == 1)
            .withColumn("bad_width", F.exists(F.col("_zipped"), lambda v: F.size(v) != width))
            .withColumn("fits", ~F.col("odd_rows") & ~F.col("bad_width"))
            .withColumn("lines", F.when(F.col("fits"), F.transform(
                F.col("_zipped"), lambda v: F.struct(*[F.get(v, i).alias(c) for i, c in enumerate(STAT_COLUMNS)])))
                        .otherwise(F.array()))
            .drop("_values", "_zipped", "el")
            .transform(materialize))


def extract_stat_rows(pages: DataFrame) -> DataFrame:
    """Player stat lines of the current stats pages, numbered per (season, phase)."""
    return stats_page_lines(stats_pages(pages))


def stats_page_lines(stats_page_frame: DataFrame) -> DataFrame:
    p = stats_page_frame.where(F.col("fits") & F.col("season").isNotNull())
    lines = number_lines(p, "lines", ["season", "season_phase"], [F.col("url")])
    return lines.select(*[F.col(f"_line.{c}").alias(c) for c in STAT_COLUMNS], "season", "season_phase", "row_pos")


# --- links, pagination, headers and rejects -----------------------------------

def season_option_links(pages: DataFrame) -> DataFrame:
    """Season links offered by the salary index and the award pages, cleaned."""
    url = F.col("url")
    cur = current_fetches(pages, url.endswith("/salaries") | is_award_page(url))
    p = parsed(cur).select("page_id", is_award_page(url).alias("award"),
                           F.posexplode("el.options").alias("pos", "o"))
    keep = not_equal_to_text(F.col("o.value"), "#") & (
        ~F.col("award") | (F.col("o.value").contains("_/year") & (F.col("o.text").try_cast("int") >= 2000)))
    return p.where(keep).select("page_id", (F.col("pos") + 1).cast("int").alias("option_pos"),
                                clean_url(F.col("o.value")).alias("url"), F.col("o.text").alias("label"))


def stats_season_links(pages: DataFrame) -> DataFrame:
    """One stats url and table name per season and season type offered by the
    season selector of the stats pages."""
    cur = current_fetches(pages, is_stats_page(F.col("url")))
    p = parsed(cur).select("url", F.explode("el.options").alias("o")).where(
        F.col("o.param").rlike(r"^[0-9]{4}\|[0-9]$"))
    year = F.substring_index(F.col("o.param"), "|", 1)
    season_type = F.substring_index(F.col("o.param"), "|", -1)
    root = F.regexp_extract(F.col("url"), r"^(.*?/stats/player)", 1)
    words = F.split(F.col("o.text"), " ", -1)
    table = F.replace(F.array_join(F.reverse(words), "_"), F.lit("-"), F.lit("_"))
    return p.select(F.concat(root, F.lit("/_/season/"), year, F.lit("/seasontype/"), season_type).alias("url"),
                    year.alias("year"), season_type.alias("season_type"), table.alias("table_name")).distinct()


def salary_page_followups(pages: DataFrame) -> DataFrame:
    """Urls of the salary pages that follow each landed one, from its 'i of n'."""
    url = F.col("url")
    cur = current_fetches(pages, url.endswith("/salaries") | url.rlike(r"/salaries/_/year/[0-9]+$"))
    p = parsed(cur)
    pager = F.col("el.page_numbers")
    i = F.regexp_extract(pager, r"([0-9]+)\s+of\s+([0-9]+)", 1).try_cast("int")
    n = F.regexp_extract(pager, r"([0-9]+)\s+of\s+([0-9]+)", 2).try_cast("int")
    p = p.select("page_id", "url", i.alias("i"), n.alias("n")).where(F.col("n") > F.col("i"))
    k = F.explode(F.sequence(F.col("i") + 1, F.col("n"))).alias("page")
    p = p.select("page_id", "url", k)
    sep = F.when(F.col("url").endswith("salaries"), F.lit("/_/page/")).otherwise(F.lit("/page/"))
    return p.select("page_id", F.col("page").cast("int"), F.concat(F.col("url"), sep, F.col("page").cast("string")).alias("url"))


def page_header_names(pages: DataFrame) -> DataFrame:
    """Column names each table page declares, read the way its source marks them."""
    url = F.col("url")
    kind = (F.when(url.contains("/salaries"), F.lit("salaries"))
            .when(is_award_page(url), F.lit("awards"))
            .when(url.contains("/injury/"), F.lit("injuries"))
            .when(is_stats_page(url), F.lit("stats")))
    cur = current_fetches(pages, kind.isNotNull()).withColumn("kind", kind)
    p = parsed(cur)
    widths = F.array_distinct(cell_texts(F.filter(F.col("el.cells"), lambda c: c["has_width"])))
    awards = F.slice(cell_texts(F.filter(F.col("el.cells"), lambda c: c["in_row"])), 2, 3)
    headers = (F.when(F.col("kind") == "salaries", widths)
               .when(F.col("kind") == "awards", awards)
               .otherwise(F.col("el.headers")))
    return p.select("page_id", "kind", headers.alias("headers"))


def _rejects(page_frame: DataFrame, reason) -> DataFrame:
    return page_frame.where(~F.col("fits")).select("page_id", "url", reason.alias("reason"))


def award_rejects(award_page_frame: DataFrame) -> DataFrame:
    return _rejects(award_page_frame, F.lit("award cells after the title and headers do not divide into lines of 3"))


def salary_rejects(salary_page_frame: DataFrame) -> DataFrame:
    return _rejects(salary_page_frame, F.lit("salary cell count does not divide into lines of 4"))


def injury_rejects(injury_page_frame: DataFrame) -> DataFrame:
    return _rejects(injury_page_frame, F.lit("injury line without exactly 5 values")).distinct()


def stats_rejects(stats_page_frame: DataFrame) -> DataFrame:
    return _rejects(stats_page_frame, F.when(F.col("odd_rows"), F.lit("odd number of stats table rows"))
                    .otherwise(F.lit("stats line not 22 values wide")))


def page_quarantine(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Current fetches that the four extractions reject for their shape."""
    current = materialize(current_fetches(pages))
    return (award_rejects(award_pages(current)).unionByName(salary_rejects(salary_pages(current)))
            .unionByName(injury_rejects(injury_pages(current, site))).unionByName(stats_rejects(stats_pages(current))))


def address(url: Column) -> Column:
    """A url without its scheme and a leading 'www.', which name the same page."""
    return F.regexp_replace(F.regexp_replace(url, "^https?://", ""), r"^www\.", "")


def pages_to_fetch(pages: DataFrame) -> DataFrame:
    """The pages that landed pages link to but that were never fetched
    successfully: page (its address) and how many fetches of it failed."""
    current = materialize(current_fetches(pages))
    links = [f(current).select(address(F.col("url")).alias("page")) for f in (
        season_option_links, stats_season_links, injury_type_links, salary_page_followups)]
    linked = reduce(DataFrame.unionByName, links).where("page is not null").distinct()
    ok = F.get_json_object("body", "$.status").eqNullSafe(F.lit("ok"))
    tried = pages.select(address(F.col("url")).alias("page"), ok.alias("ok")).groupBy("page").agg(
        F.count(F.lit(1)).alias("failures"), F.max("ok").alias("ok"))
    return (linked.join(tried, "page", "left").where(~F.coalesce("ok", F.lit(False)))
            .select("page", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))


# Per kind of page: the page frame (parsed once), its lines and its rejects.
KINDS = {
    "awards": (award_pages, award_page_lines, award_rejects),
    "salaries": (salary_pages, salary_page_lines, salary_rejects),
    "injuries": (injury_pages, injury_page_lines, injury_rejects),
    "stats": (stats_pages, stats_page_lines, stats_rejects),
}
