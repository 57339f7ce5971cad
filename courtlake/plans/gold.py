"""Gold reporting marts derived from the silver fact and dimensions.

Group summaries aggregate first (with map-side partial aggregation) and are
joined back to detail rows on their keys, so a hot team or season never has
to fit in one task.  Top-k selections rank the per-team scores (one row per
team) and broadcast the k winning keys back to the detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.numbers import exact_mean, loose_number
from courtlake.operators.topk import rows_of_top_k


def _mean(c: str, scale: int) -> F.Column:
    return exact_mean(F.sum(F.col(c)), F.count(F.col(c)), scale)


def team_basic_stats_agg(fact: DataFrame, teams_dim: DataFrame) -> DataFrame:
    """Mean points, minutes and assists of each team's stat lines per season,
    both phases pooled and games played ignored, rounded half up to 2 places."""
    means = (fact.where(F.col("SKTeam").isNotNull())
             .groupBy("SKTeam", "season")
             .agg(_mean("PTS", 2).cast("double").alias("avg_player_points_per_game"),
                  _mean("MIN", 2).cast("double").alias("avg_player_minutes_per_game"),
                  _mean("AST", 2).cast("double").alias("avg_player_assist_per_game")))
    names = teams_dim.select(F.col("SK").alias("SKTeam"), "Name")
    return means.join(names, on="SKTeam", how="inner").select(
        "Name", "avg_player_points_per_game", "avg_player_minutes_per_game",
        "avg_player_assist_per_game", "season")


def most_scoring_teams(team_stats: DataFrame, k: int = 7) -> DataFrame:
    """All seasons of the k teams with the highest mean of their seasonal
    points averages (equal means by name)."""
    score = F.avg(F.col("avg_player_points_per_game").cast("decimal(20,2)"))
    return rows_of_top_k(team_stats, "Name", score, k).withColumnRenamed("Name", "TeamName")


def mvp_stats(fact: DataFrame, awards_dim: DataFrame, award: str = "MVP") -> DataFrame:
    """Stat lines of the winners of one award (exact title), one row per fact
    row and matching award key."""
    winners = awards_dim.where(F.col("Award") == F.lit(award)).select(F.col("SK").alias("award_key"), "Award")
    lines = fact.where(F.col("SKAwards").isNotNull()).select(
        "PlayerName", F.col("POS").alias("position"), F.col("GP").alias("games_played"),
        F.col("PTS").alias("points"), F.col("MIN").alias("minutes_per_game"),
        F.col("AST").alias("asist_per_game"), F.col("DD2").alias("double_double"),
        F.col("TD3").alias("triple_double"), F.col("REB").alias("rebounds_per_game"),
        "season", F.explode("SKAwards").alias("award_key"))
    return lines.join(winners, on="award_key", how="inner").drop("award_key")


def paid_fact_rows(fact: DataFrame, salary_dim: DataFrame, teams_dim: DataFrame) -> DataFrame:
    """Fact rows with a salary version, with its salary and the team's name."""
    salaries = salary_dim.select(F.col("SK").alias("SKSalary"), "salary")
    names = teams_dim.select(F.col("SK").alias("SKTeam"), "Name")
    return (fact.where(F.col("SKSalary").isNotNull()).select("SKSalary", "SKTeam", "PlayerName", "season")
            .join(salaries, on="SKSalary", how="inner")
            .join(names, on="SKTeam", how="left"))


def salaries_stats(fact: DataFrame, salary_dim: DataFrame, teams_dim: DataFrame) -> DataFrame:
    """Mean, lowest and highest salary per team and season, with one row per
    fact row earning the highest salary (ties and both phases repeat rows)."""
    rows = paid_fact_rows(fact, salary_dim, teams_dim).where(F.col("Name").isNotNull())
    summary = (rows.groupBy("Name", "season")
               .agg(exact_mean(F.sum("salary"), F.count("salary"), 2).cast("decimal(13,2)").alias("avg_salary"),
                    F.min("salary").alias("min_salary"), F.max("salary").alias("salary")))
    # One row per team and season, so that the detail rows needn't be shuffled for it.
    best = rows.join(F.broadcast(summary), on=["Name", "season", "salary"], how="inner")
    return best.select(
        "avg_salary", F.col("min_salary").cast("decimal(11,0)").alias("min_salary"),
        F.col("salary").cast("decimal(11,0)").alias("max_salary"),
        F.col("Name").alias("TeamName"), "season", F.col("PlayerName").alias("BestPaidPlayer"))


def salaries_runaway(salary_stats: DataFrame, k: int = 15) -> DataFrame:
    """All salary summary rows of the k teams with the highest mean top salary;
    every row counts in the mean, repeated best-paid rows included."""
    return rows_of_top_k(salary_stats, "TeamName", F.avg("max_salary"), k)


def days_missed_per_fact_row(fact: DataFrame, injuries_dim: DataFrame) -> DataFrame:
    """(SKStats, SKTeam, season, d): d is the truncated sum of the days missed of
    the row's injuries, for rows that have injuries."""
    days = injuries_dim.select(F.col("SK").alias("injury_key"), loose_number("days_missed").alias("days"))
    exploded = fact.where(F.col("SKInjuries").isNotNull()).select(
        "SKStats", "SKTeam", "season", F.explode("SKInjuries").alias("injury_key"))
    return (exploded.join(days, on="injury_key", how="inner")
            .groupBy("SKStats", "SKTeam", "season")
            .agg(F.sum("days").cast("bigint").alias("d")))


def avg_days_missed_by_team_player(fact: DataFrame, injuries_dim: DataFrame, seasons_dim: DataFrame,
                                   teams_dim: DataFrame) -> DataFrame:
    """Injury days missed per distinct player, by team and season (both phases,
    injured or not), rounded half up to 1 place, beside the season's length."""
    days = (days_missed_per_fact_row(fact, injuries_dim)
            .groupBy("SKTeam", "season").agg(F.sum("d").alias("days")))
    players = fact.groupBy("SKTeam", "season").agg(F.count_distinct("PlayerName").alias("players"))
    names = teams_dim.select(F.col("SK").alias("SKTeam"), F.col("Name").alias("TeamName"))
    lengths = seasons_dim.select("season", "season_length_days")
    total = F.coalesce(F.col("days"), F.lit(0)).cast("decimal(20,0)")
    return (players.join(days, on=["SKTeam", "season"], how="left")
            .join(names, on="SKTeam", how="inner")
            .join(lengths, on="season", how="inner")
            .select("TeamName", "SKTeam", "season",
                    exact_mean(total, F.col("players"), 1).cast("double").alias("avg_days_missed_by_player"),
                    "season_length_days"))


def last_five_season_most_injured_teams(days_missed: DataFrame, lo: str = "2019_20", hi: str = "2023_24",
                                        k: int = 10) -> DataFrame:
    """Within a season range, all rows of the k teams whose players missed the
    most days on average over the range."""
    in_range = days_missed.where(F.col("season").between(F.lit(lo), F.lit(hi)))
    score = F.avg(F.col("avg_days_missed_by_player").cast("decimal(20,1)"))
    return rows_of_top_k(in_range, "TeamName", score, k)
