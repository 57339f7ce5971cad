"""Analyses and data quality reports over the bronze and silver tables.

Lookups by player take the name as a parameter; without one they show the
player with the most rows.  That name is found first, so that the lookup itself
reads and joins the lines of one player only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.dates import is_readable_long_date
from courtlake.functions.numbers import exact_mean, parse_money, strict_integer
from courtlake.functions.text import not_equal_to_text, text_after_last_comma
from courtlake.operators.joins import points_in_spans, spans_overlapping
from courtlake.operators.topk import rows_at_group_max
from courtlake.plans.gold import days_missed_per_fact_row
from courtlake.plans.silver import distinct_stat_lines, packed_stat_lines, salary_lines, stat_lines


def _busiest(df: DataFrame, column: str) -> DataFrame:
    """One-row frame holding the value of ``column`` with the most rows (ties: smallest)."""
    counts = df.where(F.col(column).isNotNull() & (F.col(column) != "")).groupBy(column).count()
    return counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).select(column)


def _rows_of(df: DataFrame, column: str, value: str | None) -> DataFrame:
    if value is None:
        busiest = _busiest(df, column).first()
        value = busiest and busiest[column]
    return df.where(F.col(column) == F.lit(value).cast("string"))


def player_stat_history(fact: DataFrame, player: str | None = None) -> DataFrame:
    """All fact rows of one player (exact name), newest season first."""
    return _rows_of(fact, "PlayerName", player).orderBy(F.col("season").desc())


def player_salary_history(salary_dim: DataFrame, player: str | None = None) -> DataFrame:
    """The salary versions of one player (exact name), without the key."""
    return _rows_of(salary_dim, "Player", player).select(
        "Player", "team", "salary", "start_season", "end_season", "current_season")


def injury_season_overlap(injuries_dim: DataFrame, seasons_dim: DataFrame) -> DataFrame:
    """Injuries matched to every season whose dates they share at least one day
    with (an injury without a return date covers its first day only)."""
    items = injuries_dim.select("Player", "injury", "injured_on", "returned",
                                F.coalesce("returned", "injured_on").alias("_last_day"))
    spans = seasons_dim.select("season", "season_start", "season_end")
    pairs = spans_overlapping(items, "injured_on", "_last_day", spans, "season_start", "season_end")
    return pairs.select("Player", "injury", "injured_on", "returned", "season")


def player_career_span(stats: DataFrame) -> DataFrame:
    """First and last season, seasons and distinct stat lines per player name."""
    lines = stat_lines(distinct_stat_lines(stats)).where(F.col("PlayerName") != "")
    return lines.groupBy("PlayerName").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"), F.count(F.lit(1)).alias("stat_lines"))


def best_paid_player_by_season(salary_dim: DataFrame, seasons_dim: DataFrame) -> DataFrame:
    """Highest-paid version(s) running in each season, ties kept.

    A version is matched to the seasons in its range through the start year
    of the season key ('2021_22' -> 2021): each version is exploded over the
    years it spans and equi-joined on year, then the text range is checked,
    so no side has to be broadcast or compared with every row of the other.
    The per-season maxima are aggregated and joined back.
    """
    def start_year(c):
        return F.substring(F.col(c), 1, 4).try_cast("int")

    seasons = seasons_dim.select("season", start_year("season").alias("_year")).where(F.col("_year").isNotNull())
    versions = (salary_dim.where(F.col("salary").isNotNull())
                .select("Player", "team", "salary", "start_season", "end_season",
                        start_year("start_season").alias("_from"), start_year("end_season").alias("_to"))
                .where(F.col("_from") <= F.col("_to"))
                .withColumn("_year", F.explode(F.sequence("_from", "_to"))))
    candidates = (versions.join(seasons, on="_year", how="inner")
                  .where((F.col("season") >= F.col("start_season")) & (F.col("season") <= F.col("end_season"))))
    return rows_at_group_max(candidates, ["season"], "salary").select("season", "Player", "team", "salary")


def unresolved_team_codes(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Team codes on stat lines that match no team code, with line counts."""
    lines = stat_lines(stats).select("team_code", "season")
    known = teams.select(F.col("Abbreviation").alias("team_code"))
    return (lines.join(known, on="team_code", how="left_anti")
            .groupBy("team_code")
            .agg(F.count(F.lit(1)).alias("stat_lines"), F.min("season").alias("first_season"),
                 F.max("season").alias("last_season")))


def fact_coverage_by_season(fact: DataFrame) -> DataFrame:
    """Per season and phase: rows, rows without team or salary, rows with awards or injuries."""
    return fact.groupBy("season", "season_phase").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(F.col("SKTeam").isNull(), 1)).alias("without_team"),
        F.count(F.when(F.col("SKSalary").isNull(), 1)).alias("without_salary"),
        F.count("SKAwards").alias("with_awards"),
        F.count("SKInjuries").alias("with_injuries"))


def repeated_stat_lines(stats: DataFrame) -> DataFrame:
    """Stat lines landed more than once (equal in all columns but row_pos)."""
    identity = ["Name", "season", "season_phase", "RK", "others"]
    return (packed_stat_lines(stats).groupBy(*identity)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("row_pos").alias("first_row_pos"))
            .where(F.col("copies") >= 2)
            .select("Name", "season", "season_phase", "RK", "copies", "first_row_pos"))


def top_injured_players(injuries_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the most days missed (integer texts only), ties by name."""
    totals = injuries_dim.groupBy("Player").agg(
        F.coalesce(F.sum(strict_integer("days_missed")), F.lit(0)).cast("bigint").alias("total_days"),
        F.count(F.lit(1)).alias("injuries"))
    return totals.orderBy(F.col("total_days").desc(), F.col("Player").asc()).limit(k)


def injury_types_by_season(injuries_dim: DataFrame, seasons_dim: DataFrame) -> DataFrame:
    """Injury counts and distinct injured players per season and injury type,
    an injury belonging to the season its first day falls in."""
    spans = seasons_dim.select("season", "season_start", "season_end")
    placed = points_in_spans(injuries_dim.select("Player", "injury", "injured_on"), "injured_on",
                             spans, "season_start", "season_end")
    return placed.groupBy("season", "injury").agg(
        F.count(F.lit(1)).alias("injuries"), F.count_distinct("Player").alias("players"))


def champion_team_averages(seasons: DataFrame, team_stats: DataFrame) -> DataFrame:
    """The team averages of each season's champion (exact full-name match)."""
    champions = seasons.select("season", "champion")
    return champions.join(
        team_stats, (champions["season"] == team_stats["season"]) & (champions["champion"] == team_stats["Name"]),
        "inner").select(champions["season"], "champion", "avg_player_points_per_game",
                        "avg_player_minutes_per_game", "avg_player_assist_per_game")


def roster_sizes(fact: DataFrame) -> DataFrame:
    """Distinct player names and fact rows per known team and season."""
    return (fact.where(F.col("SKTeam").isNotNull()).groupBy("SKTeam", "season")
            .agg(F.count_distinct("PlayerName").alias("players"), F.count(F.lit(1)).alias("fact_rows")))


def current_salary_versions(salary_dim: DataFrame) -> DataFrame:
    """Salary versions still running in the latest season."""
    return (salary_dim.where(F.col("end_season") == F.col("current_season"))
            .select("Player", "team", "salary", "start_season"))


def salary_by_position(salaries: DataFrame) -> DataFrame:
    """Salary lines, mean and top salary per listed position and season."""
    lines = (salary_lines(salaries)
             .withColumn("position", text_after_last_comma("NAME"))
             .where(F.col("position").isNotNull())
             .withColumn("amount", parse_money("SALARY")))
    return lines.groupBy(F.col("s").alias("season"), "position").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_mean(F.sum("amount"), F.count("amount"), 2).cast("decimal(14,2)").alias("avg_salary"),
        F.max("amount").alias("max_salary"))


def award_winner_injuries(fact: DataFrame, awards_dim: DataFrame, injuries_dim: DataFrame) -> DataFrame:
    """For every award key on a fact row, the winner's days missed in that
    row's injuries (truncated sum, 0 without injuries)."""
    awarded = fact.where(F.col("SKAwards").isNotNull()).select(
        "SKStats", "PlayerName", "season", F.explode("SKAwards").alias("award_key"))
    titles = awards_dim.select(F.col("SK").alias("award_key"), "Award")
    days = days_missed_per_fact_row(fact, injuries_dim).select("SKStats", "d")
    return (awarded.join(titles, on="award_key", how="inner")
            .join(days, on="SKStats", how="left")
            .select("PlayerName", "season", "Award",
                    F.coalesce(F.col("d"), F.lit(0)).cast("int").alias("days_missed")))


def salary_quantiles_by_season(salaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile salary per season.

    ``percentile_approx`` keeps a mergeable sketch per task, so a season of any
    size is summarised without sorting it; rank error is at most n / accuracy.
    """
    lines = salary_lines(salaries).withColumn("amount", parse_money("SALARY")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (lines.groupBy(F.col("s").alias("season"))
            .agg(F.count("amount").alias("n"), q.alias("_q"))
            .select("season", "n", F.get("_q", 0).cast("decimal(10,0)").alias("p50"),
                    F.get("_q", 1).cast("decimal(10,0)").alias("p90")))


def season_scoring_leaders(fact: DataFrame) -> DataFrame:
    """Top scorer(s) of every regular season, ties and salary-version repeats kept."""
    regular = fact.where((F.col("season_phase") == "Regular") & F.col("PTS").isNotNull())
    return rows_at_group_max(regular, ["season"], "PTS").select("season", "PlayerName", "SKTeam", "PTS", "GP")


def award_recipients_unmatched(awards_dim: DataFrame, stats: DataFrame) -> DataFrame:
    """Award lines whose recipient has no regular-season stat line that season."""
    players = (stat_lines(stats).where(F.col("season_phase") == "Regular")
               .select(F.col("PlayerName").alias("Player"), "season"))
    return (awards_dim.where(F.col("season").isNotNull())
            .join(players, on=["Player", "season"], how="left_anti")
            .select("Player", "Award", "season"))


def injuries_unmatched_players(injuries_dim: DataFrame, stats: DataFrame) -> DataFrame:
    """Injured player names that match no stat-line player name."""
    players = stat_lines(stats).select(F.col("PlayerName").alias("Player"))
    return (injuries_dim.join(players, on="Player", how="left_anti")
            .groupBy("Player").agg(F.count(F.lit(1)).alias("injuries")))


def salary_parse_quarantine(salaries: DataFrame) -> DataFrame:
    """Salary lines whose amount cannot be read as decimal(10,0)."""
    lines = salaries.where(not_equal_to_text("NAME", "NAME"))
    return lines.where(parse_money("SALARY").isNull()).select("RK", "NAME", "TEAM", "SALARY", "season", "row_pos")


def injury_date_quarantine(injuries: DataFrame) -> DataFrame:
    """One row per injury line and date column whose text is present but not a
    readable 'day Month year' date."""
    lines = injuries.where(not_equal_to_text("PLAYER", "PLAYER"))
    checks = F.array(*[F.struct(F.lit(c).alias("bad_column"), F.col(c).alias("_text")) for c in ("INJURED_ON", "RETURNED")])
    exploded = lines.select("*", F.inline(checks))
    bad = F.col("_text").isNotNull() & (F.col("_text") != "") & ~F.coalesce(is_readable_long_date("_text"), F.lit(False))
    return exploded.where(bad).drop("_text")


class InjuryDateError(ValueError):
    """Raised by a strict date check when some injury line has an unreadable date."""


def check_injury_dates(injuries: DataFrame) -> DataFrame:
    """Strict run: raises ``InjuryDateError`` when any line has an unreadable date,
    else returns the (empty) report."""
    report = injury_date_quarantine(injuries)
    if not report.isEmpty():
        raise InjuryDateError("injury lines with unreadable dates; see injury_date_quarantine")
    return report


def team_payroll_by_season(salaries: DataFrame) -> DataFrame:
    """Payroll per team and season from the salary lists: distinct players,
    the sum of readable salaries and the number of lines whose amount is
    unreadable.  Lines landed twice (equal in every column) count once."""
    lines = (salary_lines(salaries).dropDuplicates(["RK", "NAME", "TEAM", "SALARY", "season", "row_pos"])
             .withColumn("amount", parse_money("SALARY")))
    return lines.groupBy(F.col("s").alias("season"), F.col("TEAM").alias("team")).agg(
        F.count_distinct("player_name").alias("players"),
        F.sum("amount").cast("decimal(20,0)").alias("payroll"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unreadable_lines"))


def salary_cap_usage(salaries: DataFrame) -> DataFrame:
    """Each team's payroll as a share of the season's highest.  Lines landed twice count
    once; unreadable salaries add nothing, and a season without any has no shares."""
    lines = salary_lines(salaries).dropDuplicates(salaries.columns)
    payrolls = lines.groupBy(F.col("s").alias("season"), F.col("TEAM").alias("team")).agg(
        F.coalesce(F.sum(parse_money("SALARY")), F.lit(0)).cast("decimal(20,0)").alias("payroll"))
    highest = F.max("payroll").over(Window.partitionBy("season")).cast("double")
    return payrolls.withColumn("share", F.when(highest > 0, F.col("payroll").cast("double") / highest))


def award_stat_lines(awards_dim: DataFrame) -> DataFrame:
    """Points, rebounds and assists per game, read from the stats text of each award
    ('27.1 PPG, 8.0 RPG'); NULL where the text gives no such figure."""
    def figure(unit: str) -> Column:
        text = F.regexp_extract("Stats", rf"(?i)([0-9]+(?:\.[0-9]+)?) *{unit}(?!\p{{L}})", 1)
        return text.try_cast("decimal(5,1)")

    return awards_dim.select("Player", "Award", "season", figure("PPG").alias("points_per_game"),
                             figure("RPG").alias("rebounds_per_game"), figure("APG").alias("assists_per_game"))


def player_name_aliases(awards_dim: DataFrame, injuries_dim: DataFrame, salary_dim: DataFrame, stats: DataFrame) -> DataFrame:
    """Players of the three dimensions that no stat line names, with the names on stat lines
    that differ from theirs in letter case or blanks only: source, Player, PlayerName."""
    def form(name: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(name, " +", " ")))

    names = stat_lines(stats).select("PlayerName").distinct().withColumn("form", form("PlayerName")).where("form != ''")
    dims = {"dim_awards": awards_dim, "dim_injuries": injuries_dim, "dim_salary": salary_dim}
    players = reduce(DataFrame.unionByName, (
        dim.select(F.lit(source).alias("source"), "Player").distinct() for source, dim in dims.items()))
    unknown = players.join(names, F.col("Player") == F.col("PlayerName"), "left_anti")
    return unknown.withColumn("form", form("Player")).join(names, "form").select("source", "Player", "PlayerName")
