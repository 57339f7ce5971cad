from decimal import Decimal

from courtlake.plans import gold, silver
from helpers import awards_df, injuries_df, salaries_df, seasons_df, stats_df, teams_df


def silver_tables(spark, stats_rows, salary_rows=(), injury_rows=(), award_rows=()):
    teams = silver.dim_teams(teams_df(spark))
    seasons = silver.dim_seasons(seasons_df(spark))
    sal = silver.dim_salary(salaries_df(spark, list(salary_rows)))
    awards = silver.dim_awards(awards_df(spark, list(award_rows)))
    inj = silver.dim_injuries(injuries_df(spark, list(injury_rows)))
    fact = silver.fact_stats(stats_df(spark, stats_rows), teams, seasons, sal, awards, inj)
    return fact, teams, seasons, sal, awards, inj


def test_means_skip_unparsable_and_pool_phases(spark):
    rows = [{"Name": f"P{i} BOS", "season": "2021_22", "season_phase": ph, "PTS": p, "GP": gp}
            for i, (p, ph, gp) in enumerate([("10.0", "Regular", "80"), ("--", "Regular", "5"),
                                              ("30.0", "Post", "4")])]
    fact, teams, *_ = silver_tables(spark, rows)
    got = gold.team_basic_stats_agg(fact, teams).collect()
    assert len(got) == 1 and got[0].avg_player_points_per_game == 20.0 and got[0].Name == "Boston Blue"


def test_means_round_half_up(spark):
    rows = [{"Name": f"P{i} BOS", "season": "2021_22", "season_phase": "Regular", "AST": a}
            for i, a in enumerate(["1.0", "1.0", "1.1", "1.1", "1.1", "1.1", "1.0", "1.1"])]
    fact, teams, *_ = silver_tables(spark, rows)
    # mean 1.0625 rounds to 1.06; 1.005-style halves round up
    assert gold.team_basic_stats_agg(fact, teams).first().avg_player_assist_per_game == 1.06


def test_days_missed_divides_by_all_distinct_players(spark):
    rows = [{"Name": f"{p} BOS", "season": "2021_22", "season_phase": "Regular"} for p in ("Ann", "Bo", "Cy")]
    inj = [("Ann", "5 January 2022", "15 January 2022", "10", "Sore knee", 1)]
    fact, teams, seasons, _, _, injuries = silver_tables(spark, rows, injury_rows=inj)
    got = gold.avg_days_missed_by_team_player(fact, injuries, seasons, teams).collect()
    assert [(r.TeamName, r.avg_days_missed_by_player, r.season_length_days) for r in got] == [
        ("Boston Blue", 3.3, "272")]


def test_best_paid_rows_repeat_per_phase(spark):
    rows = [{"Name": "Ann BOS", "season": "2021_22", "season_phase": ph} for ph in ("Regular", "Post")]
    rows.append({"Name": "Bo BOS", "season": "2021_22", "season_phase": "Regular"})
    sal = [("Ann, G", "Boston Blue", "$30", "2021-2022", 1), ("Bo, G", "Boston Blue", "$10", "2021-2022", 2)]
    fact, teams, _, salary, *_ = silver_tables(spark, rows, salary_rows=sal)
    got = gold.salaries_stats(fact, salary, teams).collect()
    assert len(got) == 2 and all(r.BestPaidPlayer == "Ann" for r in got)
    assert got[0].avg_salary == Decimal("23.33") and got[0].max_salary == Decimal(30) and got[0].min_salary == 10


def test_top_k_ties_broken_by_name(spark):
    df = spark.createDataFrame([("B team", 10.0, 1.0, 1.0, "2021_22"), ("A team", 10.0, 1.0, 1.0, "2021_22"),
                                ("C team", 5.0, 1.0, 1.0, "2021_22")],
                               "Name string, avg_player_points_per_game double, avg_player_minutes_per_game double, "
                               "avg_player_assist_per_game double, season string")
    got = [r.TeamName for r in gold.most_scoring_teams(df, k=1).collect()]
    assert got == ["A team"]


def test_mvp_rows_follow_award_keys(spark):
    rows = [{"Name": "Ann BOS", "season": "2021_22", "season_phase": "Regular"}]
    awards = [("MVP", "Ann, Reds", "2022", 1), ("Rookie", "Ann, Reds", "2022", 2), ("mvp", "Ann, Reds", "2022", 3)]
    fact, _, _, _, award_dim, _ = silver_tables(spark, rows, award_rows=awards)
    got = gold.mvp_stats(fact, award_dim).collect()
    assert [(r.PlayerName, r.Award, r.games_played) for r in got] == [("Ann", "MVP", 10)]


def test_last_five_seasons_range_and_rank(spark):
    df = spark.createDataFrame(
        [("A", 1, "2018_19", 99.0, "1"), ("A", 1, "2019_20", 1.0, "1"), ("B", 2, "2020_21", 2.0, "1"),
         ("C", 3, "2023_24", 2.0, "1"), ("C", 3, "2024_25", 50.0, "1")],
        "TeamName string, SKTeam int, season string, avg_days_missed_by_player double, season_length_days string")
    got = sorted((r.TeamName, r.season) for r in gold.last_five_season_most_injured_teams(df, k=2).collect())
    assert got == [("B", "2020_21"), ("C", "2023_24")]
