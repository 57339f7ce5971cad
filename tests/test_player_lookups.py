"""Reports on single players and award winners, on small rows made up for the tests."""

from decimal import Decimal

from courtlake.plans import reports, silver
from helpers import awards_df, injuries_df, salaries_df, seasons_df, stats_df, teams_df


def test_salary_history_of_a_player(spark):
    lines = [("Ann Lee, G", "Reds", "$10", "2020-2021", 1), ("Ann Lee, G", "Reds", "$20", "2021-2022", 1),
             ("Bo Li, F", "Reds", "$30", "2022-2023", 1)]
    dim = silver.dim_salary(salaries_df(spark, lines))
    ann = [("Ann Lee", "Reds", Decimal(10), "2020_21", "2020_21", "2022_23"),
           ("Ann Lee", "Reds", Decimal(20), "2021_22", "2021_22", "2022_23")]
    assert sorted(map(tuple, reports.player_salary_history(dim, "Ann Lee").collect())) == ann
    assert sorted(map(tuple, reports.player_salary_history(dim).collect())) == ann  # the player with most versions
    assert reports.player_salary_history(dim, "ann lee").isEmpty()


def test_award_winners_injuries(spark):
    stats = stats_df(spark, [{"Name": f"{n} BOS", "season": "2021_22", "season_phase": p}
                             for n in ("Ann Lee", "Bo Li", "Cy Ma") for p in ("Regular", "Post")])
    awards = silver.dim_awards(awards_df(spark, [("MVP", "Ann Lee, Reds", "2022", 1), ("Rookie", "Bo Li, Reds", "2022", 2)]))
    injuries = silver.dim_injuries(injuries_df(spark, [
        ("Ann Lee", "5 March 2022", "9 March 2022", "4", "Flu", 1), ("Ann Lee", "1 April 2022", "", "3", "Flu", 2),
        ("Cy Ma", "1 April 2022", "", "8", "Flu", 3)]))
    fact = silver.fact_stats(stats, silver.dim_teams(teams_df(spark)), silver.dim_seasons(seasons_df(spark)),
                             silver.dim_salary(salaries_df(spark, [])), awards, injuries)
    got = sorted(map(tuple, reports.award_winner_injuries(fact, awards, injuries).collect()))
    assert got == [("Ann Lee", "2021_22", "MVP", 7), ("Bo Li", "2021_22", "Rookie", 0)]
