import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from courtlake.plans import silver
from courtlake.plans.model import silver_from_dir
from helpers import awards_df, injuries_df, salaries_df, seasons_df, stats_df, teams_df


def versions(df):
    return sorted((r.Player, r.team, r.salary, r.start_season, r.end_season) for r in df.collect())


def test_salary_versions_split_on_change(spark):
    rows = [("Ann Lee, G", "Reds", f"${s}", f"{y}-{y + 1}", 1) for y, s in
            [(2020, 10), (2021, 10), (2022, 20), (2023, 10)]]
    got = versions(silver.dim_salary(salaries_df(spark, rows)))
    assert got == [("Ann Lee", "Reds", Decimal(10), "2020_21", "2021_22"),
                   ("Ann Lee", "Reds", Decimal(10), "2023_24", "2023_24"),
                   ("Ann Lee", "Reds", Decimal(20), "2022_23", "2022_23")]


def test_position_change_does_not_start_a_streak(spark):
    rows = [("Ann Lee, G", "Reds", "$10", "2020-2021", 1), ("Ann Lee, F", "Reds", "$20", "2021-2022", 1),
            ("Ann Lee, C", "Reds", "$10", "2022-2023", 1)]
    got = versions(silver.dim_salary(salaries_df(spark, rows)))
    assert got == [("Ann Lee", "Reds", Decimal(10), "2020_21", "2022_23"),
                   ("Ann Lee", "Reds", Decimal(20), "2021_22", "2021_22")]


def test_team_moves_give_overlapping_versions_and_fact_fan_out(spark):
    rows = [("Ann Lee, G", t, "$10", f"{y}-{y + 1}", 1) for y, t in [(2020, "A"), (2021, "B"), (2022, "A")]]
    sal = silver.dim_salary(salaries_df(spark, rows))
    assert versions(sal) == [("Ann Lee", "A", Decimal(10), "2020_21", "2022_23"),
                             ("Ann Lee", "B", Decimal(10), "2021_22", "2021_22")]
    by_team = versions(silver.dim_salary(salaries_df(spark, rows), track_team=True))
    assert len(by_team) == 3
    stats = stats_df(spark, [{"Name": "Ann Lee BOS", "season": "2021_22", "season_phase": "Regular"}])
    fact = silver.fact_stats(stats, silver.dim_teams(teams_df(spark)), silver.dim_seasons(seasons_df(spark)), sal,
                             silver.dim_awards(awards_df(spark, [])), silver.dim_injuries(injuries_df(spark, [])))
    assert fact.count() == 2 and fact.select("SKStats").distinct().count() == 2


def test_award_titles_fill_within_season_only(spark):
    rows = [("MVP", "Ann Lee, Reds", "2021", 1), (None, "Bo Li, Reds", "2021", 2),
            (None, "Cy Ma, Reds", "2022", 1), ("Rookie", "Di No, Reds", "2022", 2)]
    got = sorted((r.season, r.Player, r.Award) for r in silver.dim_awards(awards_df(spark, rows)).collect())
    assert got == [("2020_21", "Ann Lee", "MVP"), ("2020_21", "Bo Li", "MVP"),
                   ("2021_22", "Cy Ma", None), ("2021_22", "Di No", "Rookie")]


def test_injury_dimension_drops_headers_keeps_copies(spark):
    rows = [("PLAYER", "INJURED ON", "RETURNED", "DAYS MISSED", "Sore knee", 1),
            ("Ann Lee", "5 March 2021", "", "12", "Sore knee", 2),
            ("Ann Lee", "5 March 2021", "", "12", "Sore knee", 2)]
    dim = silver.dim_injuries(injuries_df(spark, rows))
    got = dim.collect()
    assert len(got) == 2 and got[0].injury == "Sore_knee" and got[0].injured_on == dt.date(2021, 3, 5)
    assert got[0].returned is None and len({r.SK for r in got}) == 2


def build_fact(spark, stats_rows, award_rows=(), injury_rows=(), salary_rows=()):
    return silver.fact_stats(
        stats_df(spark, stats_rows), silver.dim_teams(teams_df(spark)), silver.dim_seasons(seasons_df(spark)),
        silver.dim_salary(salaries_df(spark, list(salary_rows))), silver.dim_awards(awards_df(spark, list(award_rows))),
        silver.dim_injuries(injuries_df(spark, list(injury_rows))))


def test_identical_lines_merge_and_keys_are_listed_once(spark):
    line = {"RK": "1", "Name": "Ann Lee BOS", "season": "2021_22", "season_phase": "Regular"}
    fact = build_fact(spark, [line, {**line, "row_pos": 9}], award_rows=[("MVP", "Ann Lee, Reds", "2022", 1)])
    rows = fact.collect()
    assert len(rows) == 1 and len(rows[0].SKAwards) == 1 and rows[0].SKTeam is not None


def test_awards_and_injuries_attach_to_regular_lines_only(spark):
    lines = [{"Name": "Ann Lee BOS", "season": "2021_22", "season_phase": p} for p in ("Regular", "Post")]
    fact = build_fact(spark, lines, award_rows=[("MVP", "Ann Lee, Reds", "2022", 1)],
                      injury_rows=[("Ann Lee", "5 March 2022", "9 March 2022", "4", "Sore knee", 1)],
                      salary_rows=[("Ann Lee, G", "Reds", "$10", "2021-2022", 1)])
    by_phase = {r.season_phase: r for r in fact.collect()}
    assert by_phase["Regular"].SKAwards and by_phase["Regular"].SKInjuries
    assert by_phase["Post"].SKAwards is None and by_phase["Post"].SKInjuries is None
    assert by_phase["Post"].SKSalary is not None


def test_injury_endpoints_rule(spark):
    # Season 2021_22 runs 2021-10-01..2022-06-30; 2022_23 from 2022-10-01.
    injuries = [("Whole", "1 September 2021", "15 July 2022", "300", "x", 1),
                ("Both", "1 June 2022", "1 November 2022", "153", "x", 2)]
    lines = [{"Name": f"{p} BOS", "season": s, "season_phase": "Regular"}
             for p in ("Whole", "Both") for s in ("2021_22", "2022_23")]
    fact = build_fact(spark, lines, injury_rows=injuries)
    got = {(r.PlayerName, r.season): r.SKInjuries for r in fact.collect()}
    assert got[("Whole", "2021_22")] is None and got[("Whole", "2022_23")] is None
    assert got[("Both", "2021_22")] is not None and got[("Both", "2022_23")] is not None


def test_measures_are_typed_and_unknown_teams_miss(spark):
    fact = build_fact(spark, [{"Name": "Ann Lee FA", "season": "2021_22", "season_phase": "Regular", "PTS": "--",
                               "GP": "12.0"}])
    row = fact.first()
    assert row.SKTeam is None and row.PTS is None and row.GP == 12 and row.SKSeason is not None


def test_keys_do_not_depend_on_partitioning(spark):
    lines = [{"Name": f"P{i} BOS", "season": "2021_22", "season_phase": "Regular"} for i in range(20)]
    a = {r.PlayerName: r.SKStats for r in build_fact(spark, lines).collect()}
    stats = stats_df(spark, lines).repartition(7)
    fact = silver.fact_stats(stats, silver.dim_teams(teams_df(spark)), silver.dim_seasons(seasons_df(spark)),
                             silver.dim_salary(salaries_df(spark, [])), silver.dim_awards(awards_df(spark, [])),
                             silver.dim_injuries(injuries_df(spark, [])))
    assert a == {r.PlayerName: r.SKStats for r in fact.collect()}


def test_dense_keys_follow_name_order(spark):
    dim = silver.dim_teams(teams_df(spark, [("Z", "Alpha"), ("A", "Beta"), ("B", "alpha")]))
    assert [(r.SK, r.Abbreviation) for r in dim.orderBy("SK").collect()] == [(1, "Z"), (2, "A"), (3, "B")]


def test_typed_stat_lines(spark):
    df = silver.typed_stat_lines(stats_df(spark, [{"Name": "A BOS", "season": "2021_22", "season_phase": "Post",
                                                   "RK": "", "PTS": "12.35", "DD2": "3.9"}]))
    row = df.first()
    assert row.RK is None and row.PTS == Decimal("12.4") and row.DD2 == 3 and df.schema["PTS"].dataType.scale == 1
    assert df.where(F.col("row_pos") == 1).count() == 1


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_lines_are_shuffled_once_and_merge_after_that(spark, sample_dir):
    plan = plan_of(silver_from_dir(spark, sample_dir).stats)
    by_player = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "PlayerName#" in line]
    assert len(by_player) == 1 and by_player[0].split("hashpartitioning(")[1].count("#") == 1
