"""Text cleaning expressions for names, seasons, urls and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_FIELD, _MARK = "\u0001", "\u0002"


def packed_texts(*columns: str) -> Column:
    """Several text columns as one text that ``with_unpacked_texts`` takes apart again.

    Rows with many short texts take far less room this way in shuffles and hash
    tables.  Two packed texts are equal exactly if all their texts are, NULLs included.
    """
    def field(c: str) -> Column:
        marked = F.replace(F.replace(F.col(c), F.lit(_MARK), F.lit(f"{_MARK}m")), F.lit(_FIELD), F.lit(f"{_MARK}f"))
        return F.coalesce(marked, F.lit(f"{_MARK}n"))

    return F.concat_ws(_FIELD, *map(field, columns))


def with_unpacked_texts(df: DataFrame, packed: str, *columns: str) -> DataFrame:
    """Takes a packed column apart into the columns it was made of; each text is split once."""
    def text(i: int) -> Column:
        field = F.get("_fields", F.lit(i))
        plain = F.when(field.contains(_MARK), F.replace(
            F.replace(field, F.lit(f"{_MARK}f"), F.lit(_FIELD)), F.lit(f"{_MARK}m"), F.lit(_MARK))).otherwise(field)
        return F.when(field != f"{_MARK}n", plain)

    fields = df.withColumn("_fields", F.split(packed, _FIELD, -1)).drop(packed)
    return fields.withColumns({c: text(i) for i, c in enumerate(columns)}).drop("_fields")


def name_before_comma(c: str | Column) -> Column:
    """Text before the first comma, untrimmed; the whole text when there is none."""
    return F.substring_index(col_of(c), ",", 1)


def text_after_last_comma(c: str | Column) -> Column:
    """Text after the last comma with surrounding blanks removed; NULL without a comma."""
    c = col_of(c)
    return F.when(c.contains(","), F.trim(F.substring_index(c, ",", -1)))


def split_player_team(c: str | Column) -> tuple[Column, Column]:
    """Split a stat-line name into (player, team code).

    The name splits at single spaces.  The last token, cut at its first '/',
    is the team code (a traded player shows 'BOS/NY'); the other tokens joined
    by one space are the player.  A single token gives an empty player, and a
    name ending in a blank gives an empty code.
    """
    tokens = F.split(col_of(c), " ", -1)
    code = F.substring_index(F.element_at(tokens, -1), "/", 1)
    player = F.array_join(F.slice(tokens, 1, F.size(tokens) - 1), " ")
    return player, code


def season_from_span(c: str | Column) -> Column:
    """'2023-2024' or '2023_2024' (start and end year) becomes the season key '2023_24'."""
    parts = F.split(col_of(c), "[-_]", -1)
    second = F.get(parts, 1)
    return F.concat(F.get(parts, 0), F.lit("_"), F.substring(second, -2, 2))


def season_from_end_year(c: str | Column) -> Column:
    """A season's end year becomes its key: '2024' gives '2023_24', '2000' gives '1999_00'.

    Text that is not an integer gives NULL.
    """
    year = col_of(c).try_cast("int")
    return F.concat(
        (year - 1).cast("string"),
        F.lit("_"),
        F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0"),
    )


def blanks_to_underscores(c: str | Column) -> Column:
    """Makes an injury type a single token: every space becomes '_'."""
    return F.replace(col_of(c), F.lit(" "), F.lit("_"))


def clean_url(c: str | Column) -> Column:
    """Cleans a link found in a page.

    Absolute links (starting with 'http') stay as they are.  Otherwise every
    backslash-quote pair and every '//' is deleted and 'www.' becomes
    'https://', which turns '//www.a.example/x' into 'https://a.example/x'.
    """
    c = col_of(c)
    cleaned = F.replace(F.replace(F.replace(c, F.lit('\\"'), F.lit("")), F.lit("//"), F.lit("")),
                        F.lit("www."), F.lit("https://"))
    return F.when(c.startswith("http"), c).otherwise(cleaned)


def not_equal_to_text(c: str | Column, text: str) -> Column:
    """True unless the value is exactly ``text``; NULL values are kept."""
    return ~F.coalesce(col_of(c) == F.lit(text), F.lit(False))
