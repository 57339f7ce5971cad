"""The silver star schema: five dimensions and the player stats fact.

Each builder is a pure function of DataFrames (bronze in, silver out), so a
caller can compose them into one plan or store each and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import parse_dmy_date, parse_long_date
from courtlake.functions.keys import stable_key
from courtlake.functions.numbers import int_truncated, measure, parse_money
from courtlake.functions.text import (
    blanks_to_underscores,
    name_before_comma,
    not_equal_to_text,
    packed_texts,
    season_from_end_year,
    season_from_span,
    split_player_team,
    with_unpacked_texts,
)
from courtlake.operators.joins import points_in_spans
from courtlake.operators.windows import copy_ordinal, dense_key, fill_down, numbered_streaks
from courtlake.schemas import COUNT_MEASURES, MEASURES, STAT_TEXT_COLUMNS

SEASON_DATES = ("season_start", "season_end", "playoff_start_date", "finals_start_date", "finals_end_date")


def dim_teams(teams: DataFrame) -> DataFrame:
    """Teams keyed 1..n in order of full name (binary text), then code."""
    return dense_key(teams, [F.col("Name"), F.col("Abbreviation")]).select("SK", "Abbreviation", "Name")


def dim_seasons(seasons: DataFrame) -> DataFrame:
    """Seasons keyed 1..n in season order, with the five calendar dates parsed."""
    keyed = dense_key(seasons, [F.col("season"), F.col("season_start")])
    return keyed.select(
        "SK", "season", *[parse_dmy_date(c).alias(c) for c in SEASON_DATES],
        "season_type", "season_length_days", "champion", "runner_up")


def dim_awards(awards: DataFrame) -> DataFrame:
    """Award lines with the title filled down its block (within a season, in
    page order), the recipient cut at its first comma and the season key
    derived from the end year."""
    filled = fill_down(awards, "AWARD", ["season"], ["row_pos"], "filled_award")
    keyed = copy_ordinal(filled, ["season", "row_pos"])
    return keyed.select(
        stable_key("season", "row_pos", "copy_no").alias("SK"),
        name_before_comma("RECIPIENT").alias("Player"),
        F.col("filled_award").alias("Award"),
        F.col("STATS").alias("Stats"),
        season_from_end_year("season").alias("season"))


def dim_injuries(injuries: DataFrame) -> DataFrame:
    """Injury lines without repeated headers, both dates parsed, type as one token.
    Lines read from pages call the type ``injury`` instead of ``flag``."""
    injuries = injuries if "flag" in injuries.columns else injuries.withColumnRenamed("injury", "flag")
    lines = injuries.where(not_equal_to_text("PLAYER", "PLAYER"))
    keyed = copy_ordinal(lines, ["flag", "row_pos"])
    return keyed.select(
        stable_key("flag", "row_pos", "copy_no").alias("SK"),
        F.col("PLAYER").alias("Player"),
        F.col("TEAM").alias("team"),
        parse_long_date("INJURED_ON").alias("injured_on"),
        parse_long_date("RETURNED").alias("returned"),
        F.col("DAYS_MISSED").alias("days_missed"),
        blanks_to_underscores("flag").alias("injury"))


def salary_lines(salaries: DataFrame) -> DataFrame:
    """Salary lines without repeated headers, with the player name (before the
    comma) as ``player_name`` and the season key ('2023-2024' gives '2023_24')
    as ``s``.  (Column names are compared without case, so the player name
    must not be called 'name' beside 'NAME'.)"""
    return (salaries.where(not_equal_to_text("NAME", "NAME"))
            .withColumn("player_name", name_before_comma("NAME"))
            .withColumn("s", season_from_span("season")))


def salary_streaks(salaries: DataFrame, track_team: bool = False) -> DataFrame:
    """Salary lines with change flags and streak numbers.

    The flag compares a line with the previous line of the same full NAME
    text (position included), in season then page order; the streak is the
    running sum of flags over all lines of the same player name.  With
    ``track_team`` a team change also starts a new streak.
    """
    tracked = ["SALARY", "TEAM"] if track_team else ["SALARY"]
    return numbered_streaks(salary_lines(salaries), tracked, ["player_name"], ["NAME"], ["s", "row_pos"],
                            "change_flag", "streak")


def salary_versions(streaks: DataFrame, lines: DataFrame) -> DataFrame:
    """One version per (player, team, streak, salary text) with its inclusive
    season range and the latest season over all ``lines``."""
    versions = (streaks.groupBy("player_name", "TEAM", "streak", "SALARY")
                .agg(F.min("s").alias("start_season"), F.max("s").alias("end_season")))
    latest = lines.agg(F.max("s").alias("current_season"))
    # One row, so broadcasting it is free; it plays the role of a scalar subquery.
    return (versions.crossJoin(F.broadcast(latest))
            .select(stable_key("player_name", "TEAM", "streak", "SALARY").alias("SK"),
                    F.col("player_name").alias("Player"),
                    F.col("TEAM").alias("team"),
                    parse_money("SALARY").alias("salary"),
                    "start_season", "end_season", "current_season"))


def dim_salary(salaries: DataFrame, track_team: bool = False) -> DataFrame:
    """Yearly salary snapshots collapsed into versions (a type-2 dimension).

    Gaps in a player's seasons don't end a version and versions may overlap
    (a player back on an earlier salary), exactly as the snapshots say.
    """
    return salary_versions(salary_streaks(salaries, track_team), salary_lines(salaries))


def stat_lines(stats: DataFrame) -> DataFrame:
    """Stat lines with PlayerName and team_code split out of Name."""
    player, code = split_player_team("Name")
    return stats.withColumn("PlayerName", player).withColumn("team_code", code)


def packed_stat_lines(stats: DataFrame) -> DataFrame:
    """Stat lines with all texts but Name, season, season_phase and RK packed as ``others``,
    the copies of a line in one task.

    Hardly any line has copies, so summing up before the shuffle would only fill the
    memory of the reading tasks with whole lines.
    """
    key = ["Name", "season", "season_phase", "RK"]
    others = packed_texts(*[c for c in STAT_TEXT_COLUMNS if c not in key])
    return stats.select(*key, others.alias("others"), "row_pos").repartition(*key)


def distinct_stat_lines(stats: DataFrame) -> DataFrame:
    """Stat lines without row_pos, lines equal in all other columns once."""
    return with_unpacked_texts(packed_stat_lines(stats).drop("row_pos").dropDuplicates(), "others",
                               *[c for c in STAT_TEXT_COLUMNS if c not in ("Name", "RK")])


FACT_GRAIN = ["RK", "PlayerName", "SKTeam", "POS", *MEASURES, "season", "season_phase"]


def injury_keys_by_player_season(injuries_dim: DataFrame, seasons_dim: DataFrame) -> DataFrame:
    """Per (Player, season): sorted keys of injuries whose start or return date
    lies within the season's dates.  Injuries spanning a whole season match
    neither end and so are not counted, by design of the endpoint rule."""
    endpoints = injuries_dim.select(
        "SK", "Player", F.explode(F.array("injured_on", "returned")).alias("day"))
    spans = seasons_dim.select("season", "season_start", "season_end")
    pairs = points_in_spans(endpoints, "day", spans, "season_start", "season_end")
    return (pairs.groupBy("Player", "season")
            .agg(F.array_sort(F.collect_set("SK")).alias("SKInjuries")))


def award_keys_by_player_season(awards_dim: DataFrame) -> DataFrame:
    return (awards_dim.where(F.col("season").isNotNull())
            .groupBy("Player", "season")
            .agg(F.array_sort(F.collect_list("SK")).alias("SKAwards")))


def keys_by_player(keys: DataFrame, column: str) -> DataFrame:
    """Keys per (Player, season) as one row per PlayerName: a map from season to keys."""
    by_season = F.map_from_entries(F.collect_list(F.struct("season", column)))
    return (keys.where(F.col("season").isNotNull())
            .groupBy(F.col("Player").alias("PlayerName")).agg(by_season.alias(column)))


def fact_stats(stats: DataFrame, teams_dim: DataFrame, seasons_dim: DataFrame,
               salary_dim: DataFrame, awards_dim: DataFrame, injuries_dim: DataFrame) -> DataFrame:
    """The player stats fact.

    Stat lines equal in every text column but row_pos merge; each merged line
    is resolved to its team, every salary version running in its season
    (overlapping versions repeat the line), its season, and - for regular
    season lines only - the award and injury keys of its player and season.
    Award and injury keys are gathered by player before joining, so those joins
    never multiply fact rows.

    The lines are shuffled once, by player, with all else packed as one text.  Every lookup
    joins on the player alone, so the sort that brings copies together also serves the joins,
    and a task holds its lines in memory once.
    """
    others = [c for c in FACT_GRAIN if c != "PlayerName"]
    team_keys = teams_dim.select(F.col("Abbreviation").alias("team_code"), F.col("SK").alias("SKTeam"))
    lines = (stat_lines(stats).join(team_keys, on="team_code", how="left")
             .withColumn("SKTeam", F.col("SKTeam").cast("string"))
             .select("PlayerName", packed_texts(*others).alias("others")).repartition("PlayerName"))
    first = copy_ordinal(lines, ["PlayerName", "others"]).where("copy_no = 1").drop("copy_no")
    merged = with_unpacked_texts(first, "others", *others).withColumn("SKTeam", F.col("SKTeam").cast("int"))

    versions = salary_dim.select(F.col("Player").alias("v_player"), F.col("SK").alias("SKSalary"),
                                 "start_season", "end_season")
    with_salary = merged.join(
        versions,
        (merged["PlayerName"] == versions["v_player"])
        & (merged["season"] >= versions["start_season"]) & (merged["season"] <= versions["end_season"]),
        "left").drop("v_player", "start_season", "end_season")

    awards = keys_by_player(award_keys_by_player_season(awards_dim), "SKAwards")
    injuries = keys_by_player(injury_keys_by_player_season(injuries_dim, seasons_dim), "SKInjuries")
    regular = F.col("season_phase") == F.lit("Regular")
    with_keys = with_salary.join(awards, "PlayerName", "left").join(injuries, "PlayerName", "left").withColumns(
        {c: F.when(regular, F.try_element_at(c, F.col("season"))) for c in ("SKAwards", "SKInjuries")})

    season_keys = seasons_dim.select("season", F.col("SK").alias("SKSeason"))
    resolved = with_keys.join(season_keys, on="season", how="left")

    typed = [(int_truncated(m) if m in COUNT_MEASURES else measure(m)).alias(m) for m in MEASURES]
    return resolved.select(
        stable_key(*FACT_GRAIN, "SKSalary").alias("SKStats"),
        "PlayerName", "SKTeam", "SKSalary", "SKAwards", "SKSeason", "SKInjuries", "POS",
        *typed, "season", "season_phase")


def typed_stat_lines(stats: DataFrame) -> DataFrame:
    """Raw stat lines with the text measures cast once: RK and counts to int
    (fractions truncated), other measures to decimal(5,1); dirty text is NULL."""
    typed = [(int_truncated(m) if m in COUNT_MEASURES else measure(m)).alias(m) for m in MEASURES]
    return stats.select(int_truncated("RK").alias("RK"), "Name", "POS", *typed,
                        "season", "season_phase", "row_pos")
