"""Wide marts for dashboards and player pages.

Each source is summed up by the mart's key before it is joined, so no source
multiplies the rows or sums of another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.numbers import exact_mean, int_truncated, loose_number, measure, parse_money, strict_integer
from courtlake.functions.text import text_after_last_comma
from courtlake.operators.joins import points_in_spans, spans_overlapping
from courtlake.plans.reports import player_career_span
from courtlake.plans.silver import distinct_stat_lines, salary_lines, stat_lines

CUBE_FILTERS = ("season", "season_phase", "SKTeam", "POS")
CUBE_MEASURES = {"PTS": "avg_player_points_per_game", "MIN": "avg_player_minutes_per_game",
                 "AST": "avg_player_assist_per_game"}


def player_season_totals(stats: DataFrame) -> DataFrame:
    """Games, points, rebounds and assists per player, season and phase, from per-game rates.

    Lines landed twice count once; a line without readable games or rate adds nothing to
    that total.
    """
    games = int_truncated("GP")

    def total(rate: str) -> Column:
        return F.coalesce(F.sum(games * measure(rate)), F.lit(0)).cast("decimal(20,1)")

    lines = stat_lines(distinct_stat_lines(stats)).where("PlayerName != ''")
    return lines.groupBy("PlayerName", "season", "season_phase").agg(
        F.coalesce(F.sum(games), F.lit(0)).alias("games"),
        total("PTS").alias("points"), total("REB").alias("rebounds"), total("AST").alias("assists"))


def injury_days_by_position(injuries_dim: DataFrame, seasons_dim: DataFrame, salaries: DataFrame) -> DataFrame:
    """Injuries and days missed per season and position.

    A player's positions are those that the season's salary lists give; an injury counts
    once under each of them, and under none if the player isn't listed.
    """
    listed = (salary_lines(salaries).select(F.col("player_name").alias("Player"), F.col("s").alias("season"),
                                            text_after_last_comma("NAME").alias("position"))
              .where("position is not null").distinct())
    placed = points_in_spans(injuries_dim.select("Player", "injured_on", "days_missed"), "injured_on",
                             seasons_dim.select("season", "season_start", "season_end"), "season_start", "season_end")
    return placed.join(listed, ["Player", "season"]).groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.coalesce(F.sum(loose_number("days_missed")), F.lit(0)).cast("bigint").alias("days_missed"))


def injured_players_by_day(injuries_dim: DataFrame, seasons_dim: DataFrame) -> DataFrame:
    """Distinct players that each team has out injured on every day of every season.

    An injury lasts until its return day, or one day without one; each season it reaches
    into counts its own days.  Days without injured players have no row.
    """
    spells = injuries_dim.select("team", "Player", "injured_on", F.coalesce("returned", "injured_on").alias("until")).distinct()
    spans = seasons_dim.select("season", "season_start", "season_end")
    shared = spans_overlapping(spells, "injured_on", "until", spans, "season_start", "season_end")
    days = F.sequence(F.greatest("injured_on", "season_start"), F.least("until", "season_end"))
    return (shared.select("season", F.explode(days).alias("day"), "team", "Player")
            .groupBy("season", "day", "team").agg(F.count_distinct("Player").alias("players_out")))


def team_season_scorecard(team_stats: DataFrame, salary_stats: DataFrame, days_missed: DataFrame,
                          seasons: DataFrame) -> DataFrame:
    """Scoring, pay, injury days and finals result of every team and season of the averages mart."""
    key = ["TeamName", "season"]
    pay = salary_stats.groupBy(*key).agg(F.max("avg_salary").alias("avg_salary"), F.max("max_salary").alias("max_salary"))
    days = days_missed.groupBy(*key).agg(F.max("avg_days_missed_by_player").alias("avg_days_missed_by_player"))
    finish = (F.when(F.col("champion") == F.col("TeamName"), "champion")
              .when(F.col("runner_up") == F.col("TeamName"), "runner_up"))
    return (team_stats.withColumnRenamed("Name", "TeamName")
            .join(pay, key, "left").join(days, key, "left")
            .join(seasons.select("season", "champion", "runner_up"), "season", "left")
            .select(*key, "avg_player_points_per_game", "avg_salary", "max_salary", "avg_days_missed_by_player",
                    finish.alias("finish")))


def player_profiles(stats: DataFrame, awards_dim: DataFrame, injuries_dim: DataFrame, salaries: DataFrame) -> DataFrame:
    """Career span, games, points, awards, injuries and earnings of every player on a stat line.

    Names compare exactly, and players who share one form one row.  Salary lines landed
    twice count once.
    """
    counted = F.count(F.lit(1))
    totals = player_season_totals(stats).groupBy("PlayerName").agg(
        F.sum("games").alias("games"), F.sum("points").cast("decimal(20,1)").alias("points"))
    awards = awards_dim.groupBy(F.col("Player").alias("PlayerName")).agg(counted.alias("awards"))
    injuries = injuries_dim.groupBy(F.col("Player").alias("PlayerName")).agg(
        counted.alias("injuries"), F.sum(strict_integer("days_missed")).alias("days_missed"))
    paid = (salary_lines(salaries).dropDuplicates(salaries.columns).groupBy(F.col("player_name").alias("PlayerName"))
            .agg(F.sum(parse_money("SALARY")).cast("decimal(20,0)").alias("earnings")))
    span = player_career_span(stats).drop("stat_lines")
    whole = reduce(lambda rows, more: rows.join(more, "PlayerName", "left"), (totals, awards, injuries, paid), span)
    return whole.select(*span.columns, *[
        F.coalesce(c, F.lit(0).cast(whole.schema[c].dataType)).alias(c) for c in whole.columns if c not in span.columns])


def with_repeats(rows: DataFrame, entity: str, filters: Sequence[str]) -> tuple[DataFrame, dict[int, Column]]:
    """Finds, for each subset of the filters, one row of every entity and combination of the
    subset's values: a condition on the returned rows, by the subset's ``grouping_id`` in a cube.

    In a sorted order a row only has to be compared with the one before it, for all subsets
    that begin that order at once.  Orders that begin with most new subsets come first, so
    four filters take six orders for their sixteen subsets.
    """
    found: dict[frozenset[str], Column] = {}

    def missing(order: Sequence[str]) -> list[int]:
        return [n for n in range(len(order) + 1) if frozenset(order[:n]) not in found]

    while sizes := missing(order := max(permutations(filters), key=lambda o: len(missing(o)))):
        before = Window.partitionBy(entity).orderBy(*order)
        same = F.when(F.lag(F.lit(1)).over(before).isNull(), -1)
        for n, c in enumerate(order):
            same = same.when(~F.lag(c).over(before).eqNullSafe(F.col(c)), n)
        name = "same_" + "_".join(order)  # how many leading values the row before has too; -1 without such a row
        rows = rows.withColumn(name, same.otherwise(len(order)))
        found |= {frozenset(order[:n]): F.col(name) < n for n in sizes}
    return rows, {sum(1 << i for i, c in enumerate(reversed(filters)) if c not in subset): first
                  for subset, first in found.items()}


def dashboard_stat_cube(fact: DataFrame) -> DataFrame:
    """Players, fact rows and scoring means for every combination of the dashboard's filters.

    ``grouped_by`` names the filters in use; the columns of the others are NULL.  A player
    counts in each grouping at one row for each combination of its filter values.  Those
    rows are found among the player's own, so all else sums up by the filters alone.
    """
    fine = fact.repartition("PlayerName").groupBy("PlayerName", *CUBE_FILTERS).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(f"sum_{m}") for m in CUBE_MEASURES], *[F.count(m).alias(f"n_{m}") for m in CUBE_MEASURES])
    compared, first = with_repeats(fine, "PlayerName", CUBE_FILTERS)
    sums = ["rows", *[f"{kind}_{m}" for m in CUBE_MEASURES for kind in ("sum", "n")]]
    small = compared.groupBy(*CUBE_FILTERS).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.count(F.when(first[i], F.col("PlayerName"))).alias(f"players_{i}") for i in sorted(first)])
    cube = small.cube(*CUBE_FILTERS).agg(
        F.grouping_id().cast("int").alias("grouping"), F.sum("rows").alias("fact_rows"),
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE_FILTERS]).alias("grouped_by"),
        F.array(*[F.sum(f"players_{i}") for i in sorted(first)]).alias("players"),
        *[exact_mean(F.sum(f"sum_{m}"), F.sum(f"n_{m}"), 2).cast("double").alias(name) for m, name in CUBE_MEASURES.items()])
    return cube.select("grouped_by", *CUBE_FILTERS, F.get("players", "grouping").alias("players"), "fact_rows",
                       *CUBE_MEASURES.values())
