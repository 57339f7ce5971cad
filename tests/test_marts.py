"""The wide marts on small rows made up for the tests, and their laws on the sample tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from courtlake import jobs
from courtlake.plans import audit, marts, silver
from courtlake.sources.tables import SourceTables
from helpers import awards_df, injuries_df, salaries_df, seasons_df, stats_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def some_stats(spark):
    line = {"Name": "Ann Lee BOS", "season": "2020_21", "season_phase": "Regular", "RK": "1", "GP": "10", "PTS": "2.5"}
    return stats_df(spark, [line, {**line, "row_pos": 9}, {**line, "RK": "2", "GP": "--"},
                            {**line, "RK": "3", "GP": "3", "PTS": "", "season": "2021_22"}])


def some_injuries(spark):
    return silver.dim_injuries(injuries_df(spark, [
        ("Ann Lee", "29 June 2021", "2 October 2021", "5", "Sore knee", 1),
        ("Ann Lee", "29 June 2021", "", "x", "Sore hip", 2),
        ("Bo Li", "30 June 2021", "1 June 2021", "7.9", "Flu", 3), ("Bo Li", "soon", "", "1", "Flu", 4)]))


def test_season_totals_count_repeated_lines_once(spark):
    got = {r.season: r for r in marts.player_season_totals(some_stats(spark)).collect()}
    assert (got["2020_21"].games, got["2020_21"].points) == (10, Decimal("25.0"))
    assert (got["2021_22"].games, got["2021_22"].points, got["2021_22"].assists) == (3, 0, Decimal("3.0"))


def test_injured_players_by_day(spark):
    got = rows(marts.injured_players_by_day(some_injuries(spark), silver.dim_seasons(seasons_df(spark))))
    days = [("2020_21", dt.date(2021, 6, 29)), ("2020_21", dt.date(2021, 6, 30)),
            ("2021_22", dt.date(2021, 10, 1)), ("2021_22", dt.date(2021, 10, 2))]
    assert got == sorted(((s, d, "BOS", 1) for s, d in days), key=repr)


def test_injury_days_by_position(spark):
    salaries = salaries_df(spark, [("Ann Lee, G", "Reds", "$1", "2020-2021", 1), ("Ann Lee, G", "Blues", "$1", "2020-2021", 2),
                                   ("Ann Lee, F", "Reds", "$1", "2020-2021", 3), ("Bo Li", "Reds", "$1", "2020-2021", 4)])
    got = rows(marts.injury_days_by_position(some_injuries(spark), silver.dim_seasons(seasons_df(spark)), salaries))
    assert got == [("2020_21", "F", 2, 5), ("2020_21", "G", 2, 5)]


def test_profiles_never_multiply(spark):
    awards = silver.dim_awards(awards_df(spark, [("MVP", "Ann Lee, Reds", "2021", 1), (None, "Ann Lee, Reds", "2021", 2)]))
    salary = ("Ann Lee, G", "Reds", "$1,000", "2020-2021", 1)
    salaries = salaries_df(spark, [salary, ("Ann Lee, G", "Reds", "n/a", "2021-2022", 1)])
    got = rows(marts.player_profiles(some_stats(spark), awards, some_injuries(spark), salaries.unionAll(salaries)))
    assert got == [("Ann Lee", "2020_21", "2021_22", 2, 13, Decimal("25.0"), 2, 2, 5, Decimal(1000))]
    none = marts.player_profiles(some_stats(spark), awards.limit(0), some_injuries(spark).limit(0), salaries.limit(0))
    assert rows(none) == [("Ann Lee", "2020_21", "2021_22", 2, 13, Decimal("25.0"), 0, 0, 0, Decimal(0))]


def test_cube_groupings_agree(spark, sample_dir):
    cube = jobs.dashboard_stat_cube(spark, sample_dir)
    sums = cube.groupBy("grouped_by").agg(F.sum("fact_rows").alias("n")).collect()
    assert len(sums) == 16 and len({r.n for r in sums}) == 1
    team = {(r.season, r.SKTeam): r for r in cube.where("grouped_by = 'season,SKTeam' and SKTeam is not null").collect()}
    fact = jobs.fact_stats(spark, sample_dir).where("SKTeam is not null").select("season", "SKTeam", "PlayerName").collect()
    assert {k: r.fact_rows for k, r in team.items()} == Counter((r.season, r.SKTeam) for r in fact)
    assert sum(r.players for r in team.values()) == len(set(fact))


def test_cube_counts_players_once_in_every_grouping(spark):
    filters = ("season", "season_phase", "SKTeam", "POS")
    draw = random.Random(5)
    facts = [(draw.choice(["Ann", "Bo", "Cy", "", None]), draw.choice(["2020_21", "2021_22", None]), draw.choice(["Regular", "Post"]),
              draw.choice([1, 2, None]), draw.choice(["G", "F", None]), Decimal(1), Decimal(2), None) for _ in range(60)]
    cube = marts.dashboard_stat_cube(spark.createDataFrame(
        facts, "PlayerName string, season string, season_phase string, SKTeam int, POS string, "
               "PTS decimal(5,1), MIN decimal(5,1), AST decimal(5,1)"))
    expected = {}
    for used in product([True, False], repeat=4):
        for name, *values in (f[:5] for f in facts):
            key = (",".join(c for c, u in zip(filters, used) if u), *[v if u else None for v, u in zip(values, used)])
            expected.setdefault(key, []).append(name)
    got = {(r.grouped_by, *[r[c] for c in filters]): (r.players, r.fact_rows) for r in cube.collect()}
    assert got == {k: (len({*names} - {None}), len(names)) for k, names in expected.items()}
    expand = next(x for x in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Expand" in x)
    assert "PlayerName" not in expand  # players aren't copied for each grouping


def test_scorecard_has_the_rows_of_the_averages_mart(spark, sample_dir):
    card = jobs.team_season_scorecard(spark, sample_dir).collect()
    averages = jobs.team_basic_stats_agg(spark, sample_dir).collect()
    assert sorted((r.TeamName, r.season, r.avg_player_points_per_game) for r in card) == sorted(
        (r.Name, r.season, r.avg_player_points_per_game) for r in averages)
    pay = {(r.TeamName, r.season): r.max_salary for r in jobs.salaries_stats(spark, sample_dir).collect()}
    assert all(r.max_salary == pay.get((r.TeamName, r.season)) for r in card)
    champions = {(r.champion, r.season) for r in SourceTables(spark, sample_dir).seasons.collect()}
    assert all((r.finish == "champion") == ((r.TeamName, r.season) in champions) for r in card)


def test_text_column_profile(spark):
    table = spark.createDataFrame([("b", None, 1), ("a", None, 2), ("a", None, 3), ("b", None, 4), (" ", None, 5), ("", None, 6),
                                   (None, None, 7)], "x string, y string, row_pos int")
    assert rows(audit.profile_text_columns(table, "t")) == [("t", "x", 7, 1, 2, 4, "a", 2), ("t", "y", 7, 7, 0, 0, None, 0)]
    assert rows(audit.profile_text_columns(table.limit(0), "t")) == [("t", c, 0, 0, 0, 0, None, 0) for c in "xy"]
