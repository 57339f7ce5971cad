"""Bronze loads: curated files as given, scraped lines from landed pages.

Page loads go through ``guarded_load``: the batch is written aside and counted, an empty
batch (every fetch failed) writes nothing, and otherwise only the partitions
present in the batch are replaced, so reloading a few seasons leaves the
rest of the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlake import schemas
from courtlake.sources import extract, storage
from courtlake.sources.pages import current_fetches

NO_TEXT = "\u0001"  # what the CSV reader takes an empty field for

# Bronze tables fed from pages: partition columns and declared column order.
PAGE_TABLES: dict[str, tuple[list[str], T.StructType]] = {
    "awards": (["season"], schemas.AWARDS),
    "salaries": (["season"], schemas.SALARIES),
    "injuries": (["injury"], schemas.BRONZE_INJURIES),
    "stats": (["season", "season_phase"], schemas.STATS),
}

EXTRACTORS = {
    "awards": extract.extract_award_rows,
    "salaries": extract.extract_salary_rows,
    "injuries": extract.extract_injury_rows,
    "stats": extract.extract_stat_rows,
}


def read_strings(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reads a curated file with a declared all-string schema (no inference).
    CSV files have a header line; an empty field is NULL and "" is empty text, and
    quoted values may hold quotes (doubled), commas and line breaks."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.csv(path, header=True, multiLine=True, escape='"', emptyValue="", nullValue=NO_TEXT,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return reader.parquet(path)


def load_curated(spark: SparkSession, source_path: str, table_path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Replaces a bronze table with a curated file's rows, unchanged, and
    returns the stored table."""
    storage.replace_table(read_strings(spark, source_path, schema, fmt), table_path)
    return storage.read_table(spark, table_path, schema)


def values_by_column(table: DataFrame, name: str, key: str) -> DataFrame:
    """One row per row and column of a table of texts: table_name, row_key (the
    row's ``key``), column_name and value."""
    columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                  for c in table.columns))).alias("c")
    return table.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), columns).select(
        "table_name", "row_key", "c.column_name", "c.value")


def load_curated_files(spark: SparkSession, teams_csv: str, seasons_csv: str, root: str) -> DataFrame:
    """Loads both curated files into ``<root>/bronze``; returns the stored values by table, row and column."""
    teams = load_curated(spark, teams_csv, f"{root}/bronze/teams", schemas.TEAMS, "csv")
    seasons = load_curated(spark, seasons_csv, f"{root}/bronze/seasons", schemas.SEASONS, "csv")
    return values_by_column(teams, "teams", "Abbreviation").unionByName(
        values_by_column(seasons, "seasons", "season_start"))


def read_page_table(spark: SparkSession, kind: str, path: str) -> DataFrame:
    _, schema = PAGE_TABLES[kind]
    return storage.read_table(spark, path, schema).select(*schema.fieldNames())


def load_page_lines(kind: str, batch: DataFrame, table_path: str) -> int:
    """Loads extracted lines of one kind; returns rows loaded (0: skipped)."""
    partitions, schema = PAGE_TABLES[kind]
    return storage.guarded_load(batch.select(*schema.fieldNames()), table_path, partitions)


def load_pages(kind: str, pages: DataFrame, table_path: str) -> int:
    """Extracts lines of one kind from landed pages and loads them; pages
    rejected for their shape are reported in ``<table>_rejected_pages``
    (replaced on every load), while the other pages still load.  The pages
    are parsed once for both."""
    frame_of, lines_of, rejects_of = extract.KINDS[kind]
    frame = frame_of(pages)
    rows = load_page_lines(kind, lines_of(frame), table_path)
    storage.replace_table(rejects_of(frame), f"{table_path}_rejected_pages")
    return rows


def stat_rows_from(pages: DataFrame, lo: str) -> DataFrame:
    """Stat lines of seasons from ``lo`` on.  Other seasons' pages are dropped by label before they are parsed."""
    current = current_fetches(pages, extract.is_stats_page(F.col("url")))
    season, _ = extract.stats_label_parts(F.col("label"))
    return extract.extract_stat_rows(current.where(season >= F.lit(lo)))


def award_rows_from(pages: DataFrame, lo: int) -> DataFrame:
    """Award lines of seasons (end years) from ``lo`` on; only their pages are parsed."""
    current = current_fetches(pages, extract.is_award_page(F.col("url")))
    return extract.extract_award_rows(current.where(F.col("label").try_cast("int") >= F.lit(lo)))


def reload_stat_partitions(spark: SparkSession, pages: DataFrame, table_path: str, lo: str = "2020_21") -> DataFrame:
    """Reloads (season, phase) partitions of seasons from ``lo`` on from pages;
    returns the stored table afterwards."""
    load_page_lines("stats", stat_rows_from(pages, lo), table_path)
    return read_page_table(spark, "stats", table_path)


def reload_award_seasons(spark: SparkSession, pages: DataFrame, table_path: str, lo: int = 2021) -> DataFrame:
    """Reloads award seasons (end years, as integers) from ``lo`` on from pages;
    returns the stored table afterwards."""
    load_page_lines("awards", award_rows_from(pages, lo), table_path)
    return read_page_table(spark, "awards", table_path)
