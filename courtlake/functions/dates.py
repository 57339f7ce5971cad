"""Date and time parsing that tolerates dirty text, plus UTC hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlake.functions.text import col_of

# Full English month names, as the injury pages write them.
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")

LONG_DATE_SHAPE = r"^[0-9]{1,2} (" + "|".join(MONTHS) + r") [0-9]{4}$"


def parse_dmy_date(c: str | Column) -> Column:
    """'01-10-2000' (dd-MM-yyyy) as a date; 'TBD' or blank gives NULL."""
    return F.try_to_date(col_of(c), "dd-MM-yyyy")


def parse_long_date(c: str | Column) -> Column:
    """'5 March 2021' (day, full month name, year) as a date; other text gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(LONG_DATE_SHAPE), F.try_to_date(c, "d MMMM yyyy"))


def is_readable_long_date(c: str | Column) -> Column:
    """Whether text names a real date in the form that ``parse_long_date`` reads.  NULL input gives NULL."""
    c = col_of(c)
    return c.rlike(LONG_DATE_SHAPE) & parse_long_date(c).isNotNull()


def utc_hour(c: str | Column) -> Column:
    """Truncates a timestamp to its hour in UTC, whatever the session time zone."""
    secs = F.unix_seconds(col_of(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def register_sql_functions(spark) -> None:
    """Makes the date readers callable by name from Spark SQL in this session:
    ``parse_long_date('5 March 2021')`` and ``parse_dmy_date('01-10-2000')``.
    They are SQL functions over built-ins, so they stay inside generated code."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION parse_long_date(s STRING) RETURNS DATE "
              "RETURN CASE WHEN s RLIKE '" + LONG_DATE_SHAPE + "' THEN try_to_date(s, 'd MMMM yyyy') END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION parse_dmy_date(s STRING) RETURNS DATE "
              "RETURN try_to_date(s, 'dd-MM-yyyy')")
