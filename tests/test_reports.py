import pytest

from courtlake.plans import events, reports, silver
from courtlake.plans.model import silver_from_dir
from courtlake.sources.tables import SourceTables
from helpers import injuries_df, salaries_df, seasons_df


def test_overlap_counts_injuries_spanning_a_season(spark):
    inj = silver.dim_injuries(injuries_df(spark, [("Ann", "1 September 2021", "15 July 2022", "300", "x", 1),
                                                  ("Bo", "1 June 2022", "", "", "x", 2)]))
    got = sorted((r.Player, r.season) for r in reports.injury_season_overlap(
        inj, silver.dim_seasons(seasons_df(spark))).collect())
    assert got == [("Ann", "2021_22"), ("Bo", "2021_22")]


def test_salary_quarantine_and_positions(spark):
    sal = salaries_df(spark, [("NAME", "TEAM", "SALARY", "2020-2021", 1), ("Ann, G", "A", "--", "2020-2021", 2),
                              ("Bo, F ", "A", "$5.50", "2020-2021", 3), ("Cy", "A", None, "2020-2021", 4)])
    assert sorted(r.row_pos for r in reports.salary_parse_quarantine(sal).collect()) == [2, 4]
    got = sorted((r.position, r.lines, r.max_salary) for r in reports.salary_by_position(sal).collect())
    assert [(p, n) for p, n, _ in got] == [("F", 1), ("G", 1)] and got[0][2] == 6


def test_strict_injury_dates(spark):
    inj = injuries_df(spark, [("Ann", "soon", "TBD", "1", "x", 1), ("Bo", "5 March 2021", "", "1", "x", 2)])
    got = sorted((r.PLAYER, r.bad_column) for r in reports.injury_date_quarantine(inj).collect())
    assert got == [("Ann", "INJURED_ON"), ("Ann", "RETURNED")]
    with pytest.raises(reports.InjuryDateError):
        reports.check_injury_dates(inj)


def test_reports_match_pandas_on_sample(spark, sample_dir):
    src = SourceTables(spark, sample_dir)
    stats = src.stats.toPandas()
    # repeated lines: brute force over pandas
    ident = [c for c in stats.columns if c != "row_pos"]
    grouped = stats.fillna("\0").groupby(ident).row_pos.agg(["count", "min"]).reset_index()
    want = sorted((r.season, r.season_phase, int(r["min"]), int(r["count"]))
                  for _, r in grouped[grouped["count"] >= 2].iterrows())
    got = sorted((r.season, r.season_phase, r.first_row_pos, r.copies)
                 for r in reports.repeated_stat_lines(src.stats).collect())
    assert got == want
    ue = src.user_events.toPandas()
    want = ue.drop_duplicates().shape[0]
    assert events.distinct_user_events(src.user_events).count() == want
    logs = src.logs.toPandas().dropna(subset=["event_time"])
    hours = logs.event_time.dt.tz_convert("UTC").dt.floor("h") if logs.event_time.dt.tz is not None \
        else logs.event_time.dt.floor("h")
    want = logs.assign(h=hours).groupby(["h", "level"], dropna=False).size().shape[0]
    assert events.log_counts_by_hour(src.logs).count() == want


def test_approximate_users_within_five_percent(spark, sample_dir):
    ue = SourceTables(spark, sample_dir).user_events
    pdf = ue.toPandas()
    exact = pdf.groupby("command", dropna=False).userid.nunique().to_dict()
    for r in events.approx_users_per_command(ue).collect():
        assert abs(r.users_approx - exact[r.command]) <= 0.05 * exact[r.command]


def test_player_lookup_defaults_to_busiest_player(spark, sample_dir):
    s = silver_from_dir(spark, sample_dir)
    rows = reports.player_stat_history(s.stats).collect()
    assert rows and len({r.PlayerName for r in rows}) == 1
    seasons = [r.season for r in rows]
    assert seasons == sorted(seasons, reverse=True)


def test_player_lookup_without_a_name_joins_one_players_lines(spark, sample_dir):
    history = reports.player_stat_history(silver_from_dir(spark, sample_dir).stats)
    assert f"= {history.first().PlayerName})" in history._jdf.queryExecution().executedPlan().toString()
    assert reports.player_stat_history(history.where("false")).collect() == []


def test_salary_cap_usage(spark):
    line = lambda rk, name, team, salary, pos: (rk, name, team, salary, "2023-2024", pos)
    # made-up salary lines; the first landed twice
    rows = [line("1", "Ann, G", "HAR", "$40", 1)] * 2 + [line("2", "Bo, C", "HAR", "soon", 2), line("3", "Cy, F", "OAK", "$10", 3),
            line("4", "Di, F", "ELM", None, 4), line("RK", "NAME", "TEAM", "SALARY", 5)]
    salaries = spark.createDataFrame(rows, "RK string, NAME string, TEAM string, SALARY string, season string, row_pos long")
    found = reports.salary_cap_usage(salaries).collect()
    assert {(r.season, r.team): (int(r.payroll), r.share) for r in found} == {
        ("2023_24", "HAR"): (40, 1.0), ("2023_24", "OAK"): (10, 0.25), ("2023_24", "ELM"): (0, 0.0)}


def test_award_stat_lines(spark):
    texts = ["27.1 PPG, 8.0 RPG; 51 point game vs HAR", "9.25apg 3 ppgs 4 PPG", "55-27", None, "123456 RPG"]
    awards = spark.createDataFrame([("Ann", "MVP", "2023_24", t) for t in texts],
                                   "Player string, Award string, season string, Stats string")
    found = [tuple(None if x is None else float(x) for x in r[3:]) for r in reports.award_stat_lines(awards).collect()]
    assert found == [(27.1, 8.0, None), (4.0, None, 9.3), (None,) * 3, (None,) * 3, (None,) * 3]


@pytest.mark.parametrize("report", [reports.repeated_stat_lines, reports.player_career_span])
def test_whole_lines_are_not_gathered_before_the_shuffle(spark, sample_dir, report):
    plan = report(SourceTables(spark, sample_dir).stats)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")
