"""Declared schemas of the source tables and of the bronze tables.

Sources are read with these schemas rather than inferred ones, so a column
that is missing or retyped fails loudly and every bronze column stays a
nullable string as landed.
"""

from __future__ import annotations

from pyspark.sql import types as T


def strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


MEASURES = ("GP", "MIN", "PTS", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA",
            "FT_PCT", "REB", "AST", "STL", "BLK", "TO", "DD2", "TD3")
COUNT_MEASURES = ("GP", "DD2", "TD3")
STAT_TEXT_COLUMNS = ("RK", "Name", "POS") + MEASURES

TEAMS = T.StructType(strings("Abbreviation", "Name"))
SEASONS = T.StructType(strings(
    "season_start", "season_end", "season", "playoff_start_date", "finals_start_date",
    "finals_end_date", "season_type", "season_length_days", "champion", "runner_up"))
STATS = T.StructType(strings(*STAT_TEXT_COLUMNS, "season", "season_phase")
                     + [T.StructField("row_pos", T.LongType(), True)])
SALARIES = T.StructType(strings("RK", "NAME", "TEAM", "SALARY", "season")
                        + [T.StructField("row_pos", T.LongType(), True)])
INJURIES = T.StructType(strings("PLAYER", "TEAM", "INJURED_ON", "RETURNED", "DAYS_MISSED", "flag")
                        + [T.StructField("row_pos", T.LongType(), True)])
AWARDS = T.StructType(strings("AWARD", "RECIPIENT", "STATS", "season")
                      + [T.StructField("row_pos", T.LongType(), True)])
WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])
LOGS = T.StructType([
    T.StructField("level", T.StringType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("call_stack", T.ArrayType(T.StringType()), True),
])
USER_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("userid", T.IntegerType(), True),
    T.StructField("api_version", T.StringType(), True),
    T.StructField("command", T.StringType(), True),
])

SOURCES: dict[str, T.StructType] = {
    "teams": TEAMS, "seasons": SEASONS, "stats": STATS, "salaries": SALARIES,
    "injuries": INJURIES, "awards": AWARDS, "web_pages": WEB_PAGES, "logs": LOGS,
    "user_events": USER_EVENTS,
}

# Bronze injuries as the page extraction writes them: the type is a token.
BRONZE_INJURIES = T.StructType(strings("PLAYER", "TEAM", "INJURED_ON", "RETURNED", "DAYS_MISSED", "injury")
                               + [T.StructField("row_pos", T.LongType(), True)])
