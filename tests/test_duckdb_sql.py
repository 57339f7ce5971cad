"""The Spark jobs agree with the same queries stated in DuckDB SQL, on the sf0.01 tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from courtlake import jobs
from courtlake.plans import duckdb_sql as ref

CASES = {
    "dim_teams": ref.DIM_TEAMS_SQL,
    "dim_seasons": ref.DIM_SEASONS_SQL,
    "team_basic_stats_agg": ref.TEAM_BASIC_STATS_AGG_SQL,
    "most_scoring_teams": ref.MOST_SCORING_TEAMS_SQL,
    "mvp_stats": ref.MVP_STATS_SQL,
    "salaries_stats": ref.SALARIES_STATS_SQL,
    "salaries_runaway": ref.SALARIES_RUNAWAY_SQL,
    "avg_days_missed_by_team_player": ref.AVG_DAYS_MISSED_BY_TEAM_PLAYER_SQL,
    "last_five_season_most_injured_teams": ref.LAST_FIVE_SEASON_MOST_INJURED_TEAMS_SQL,
    "roster_sizes": ref.ROSTER_SIZES_SQL,
    "fact_coverage_by_season": ref.FACT_COVERAGE_BY_SEASON_SQL,
    "season_scoring_leaders": ref.SEASON_SCORING_LEADERS_SQL,
    "current_salary_versions": ref.CURRENT_SALARY_VERSIONS_SQL,
    "best_paid_player_by_season": ref.BEST_PAID_PLAYER_BY_SEASON_SQL,
    "salary_streaks": ref.SALARY_STREAKS_SQL,
    "salary_by_position": ref.SALARY_BY_POSITION_SQL,
    "salary_parse_quarantine": ref.SALARY_PARSE_QUARANTINE_SQL,
    "team_payroll_by_season": ref.TEAM_PAYROLL_BY_SEASON_SQL,
    "unresolved_team_codes": ref.UNRESOLVED_TEAM_CODES_SQL,
    "repeated_stat_lines": ref.REPEATED_STAT_LINES_SQL,
    "player_career_span": ref.PLAYER_CAREER_SPAN_SQL,
    "top_injured_players": ref.TOP_INJURED_PLAYERS_SQL,
    "injury_types_by_season": ref.INJURY_TYPES_BY_SEASON_SQL,
    "injuries_unmatched_players": ref.INJURIES_UNMATCHED_PLAYERS_SQL,
    "award_recipients_unmatched": ref.AWARD_RECIPIENTS_UNMATCHED_SQL,
    "champion_team_averages": ref.CHAMPION_TEAM_AVERAGES_SQL,
    "log_counts_by_hour": ref.LOG_COUNTS_BY_HOUR_SQL,
    "user_command_counts": ref.USER_COMMAND_COUNTS_SQL,
    "distinct_user_events": ref.DISTINCT_USER_EVENTS_SQL,
    "load_teams": ref.LOAD_TEAMS_SQL,
    "load_seasons": ref.LOAD_SEASONS_SQL,
}
TABLES = ["teams", "seasons", "stats", "salaries", "injuries", "awards", "logs", "user_events"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", (v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A folder of tables: a regular sample, and one with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", list(CASES))
def test_matches_duckdb_sql(spark, duck, tables, name):
    want = duck.execute(CASES[name]).fetchall()
    got = getattr(jobs, name)(spark, tables).collect()
    assert len(got) == len(want)
    assert rows_key(got) == rows_key(want)
