"""Runnable jobs: each takes a Spark session and the folder of landed source
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Table jobs (bronze loads, dimensions, the fact and the gold marts) store their
table under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) and return the stored copy; analyses and reports
return their result without storing it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtlake import schemas
from courtlake.plans import audit, bronze, events, gold, lakehouse, marts, reports, silver
from courtlake.plans.model import Bronze, Silver, silver_from_dir
from courtlake.sources import extract, logs as log_table, pages, storage
from courtlake.sources.tables import SourceTables


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = storage.fresh_folder(spark, name)
    storage.replace_table(df, path, partition_by)
    return storage.read_table(spark, path, df.schema).select(*df.schema.fieldNames())


# --- bronze -----------------------------------------------------------------

def load_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return bronze.load_curated(spark, src.path("teams"), storage.fresh_folder(spark, "bronze-teams"), schemas.TEAMS)


def load_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return bronze.load_curated(spark, src.path("seasons"), storage.fresh_folder(spark, "bronze-seasons"),
                               schemas.SEASONS)


def _page_load(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    path = storage.fresh_folder(spark, f"bronze-{kind}")
    rows = bronze.load_pages(kind, SourceTables(spark, source_dir).web_pages, path)
    if rows == 0:
        return bronze.EXTRACTORS[kind](SourceTables(spark, source_dir).web_pages).limit(0)
    return bronze.read_page_table(spark, kind, path)


def extract_award_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_load(spark, source_dir, "awards")


def extract_salary_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_load(spark, source_dir, "salaries")


def extract_injury_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_load(spark, source_dir, "injuries")


def extract_stat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_load(spark, source_dir, "stats")


def page_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    report = extract.page_quarantine(SourceTables(spark, source_dir).web_pages)
    return _stored(spark, report, "bronze-page-quarantine")


def _stored_source(spark: SparkSession, source_dir: str, kind: str, source_table: str) -> str:
    """Stores a landed bronze table as the partitioned bronze table and returns its folder."""
    partitions, schema = bronze.PAGE_TABLES[kind]
    path = storage.fresh_folder(spark, f"bronze-{kind}")
    df = SourceTables(spark, source_dir).read(source_table).select(*schema.fieldNames())
    storage.replace_table(df, path, partitions)
    return path


def reload_stat_partitions(spark: SparkSession, source_dir: str, lo: str = "2020_21") -> DataFrame:
    path = _stored_source(spark, source_dir, "stats", "stats")
    return bronze.reload_stat_partitions(spark, SourceTables(spark, source_dir).web_pages, path, lo)


def reload_award_seasons(spark: SparkSession, source_dir: str, lo: int = 2021) -> DataFrame:
    path = _stored_source(spark, source_dir, "awards", "awards")
    return bronze.reload_award_seasons(spark, SourceTables(spark, source_dir).web_pages, path, lo)


# --- pages ------------------------------------------------------------------

def current_page_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.current_page_fetches(SourceTables(spark, source_dir).web_pages)


def season_option_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.season_option_links(SourceTables(spark, source_dir).web_pages)


def stats_season_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.stats_season_links(SourceTables(spark, source_dir).web_pages)


def injury_type_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.injury_type_links(SourceTables(spark, source_dir).web_pages)


def salary_page_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.salary_page_followups(SourceTables(spark, source_dir).web_pages)


def pages_to_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.pages_to_fetch(SourceTables(spark, source_dir).web_pages)


def page_header_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.page_header_names(SourceTables(spark, source_dir).web_pages)


# --- silver -----------------------------------------------------------------

def _bronze(spark: SparkSession, source_dir: str) -> Bronze:
    return Bronze.from_sources(SourceTables(spark, source_dir))


def dim_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, silver.dim_teams(_bronze(spark, source_dir).teams), "silver-dim_teams")


def dim_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, silver.dim_seasons(_bronze(spark, source_dir).seasons), "silver-dim_seasons")


def dim_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, silver.dim_awards(_bronze(spark, source_dir).awards), "silver-dim_awards")


def dim_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, silver.dim_injuries(_bronze(spark, source_dir).injuries), "silver-dim_injuries")


def dim_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, silver.dim_salary(_bronze(spark, source_dir).salaries), "silver-dim_salary")


def fact_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = silver_from_dir(spark, source_dir).stats
    path = storage.fresh_folder(spark, "silver-stats")
    storage.overwrite_partitions(fact, path, ["season", "season_phase"])
    return storage.read_table(spark, path, fact.schema).select(*fact.schema.fieldNames())


def typed_stat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.typed_stat_lines(SourceTables(spark, source_dir).stats)


def salary_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    streaks = silver.salary_streaks(SourceTables(spark, source_dir).salaries)
    return streaks.select("NAME", streaks["s"].alias("season"), "row_pos", "change_flag", "streak")


def salary_versions_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = silver.dim_salary(SourceTables(spark, source_dir).salaries, track_team=True)
    return versions.drop("SK")


def _star(spark: SparkSession, source_dir: str, part: Callable[[DataFrame], DataFrame]) -> Silver:
    """The silver tables for jobs that read them more than once: each is computed once and
    stored, of the fact only the ``part`` that the job needs."""
    b = _bronze(spark, source_dir)
    dims = {name: _stored(spark, getattr(silver, name)(lines), f"silver-{name}") for name, lines in (
        ("dim_teams", b.teams), ("dim_seasons", b.seasons), ("dim_salary", b.salaries),
        ("dim_awards", b.awards), ("dim_injuries", b.injuries))}
    return Silver(**dims, stats=_stored(spark, part(silver.fact_stats(b.stats, *dims.values())), "silver-fact_stats"))


# --- gold -------------------------------------------------------------------

INJURY_COLUMNS = ("SKStats", "SKTeam", "season", "PlayerName", "SKInjuries")


def _team_stats(s: Silver) -> DataFrame:
    return gold.team_basic_stats_agg(s.stats, s.dim_teams)


def _salary_stats(s: Silver) -> DataFrame:
    return gold.salaries_stats(s.stats, s.dim_salary, s.dim_teams)


def _days_missed(s: Silver) -> DataFrame:
    return gold.avg_days_missed_by_team_player(s.stats, s.dim_injuries, s.dim_seasons, s.dim_teams)


def team_basic_stats_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _team_stats(silver_from_dir(spark, source_dir)), "gold-team_basic_stats_agg")


def most_scoring_teams(spark: SparkSession, source_dir: str, k: int = 7) -> DataFrame:
    # the input mart feeds both the ranking and the detail rows: compute it once
    team_stats = storage.materialize(_team_stats(silver_from_dir(spark, source_dir)))
    marts = gold.most_scoring_teams(team_stats, k)
    return _stored(spark, marts, "gold-most_scoring_teams")


def mvp_stats(spark: SparkSession, source_dir: str, award: str = "MVP") -> DataFrame:
    s = silver_from_dir(spark, source_dir)
    return _stored(spark, gold.mvp_stats(s.stats, s.dim_awards, award), "gold-mvp_stats")


def salaries_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _salary_stats(silver_from_dir(spark, source_dir)), "gold-salaries_stats")


def salaries_runaway(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    marts = gold.salaries_runaway(storage.materialize(_salary_stats(silver_from_dir(spark, source_dir))), k)
    return _stored(spark, marts, "gold-salaries_runaway")


def avg_days_missed_by_team_player(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _star(spark, source_dir, lambda fact: fact.select(*INJURY_COLUMNS))
    return _stored(spark, _days_missed(model), "gold-avg_days_missed_by_team_player")


def last_five_season_most_injured_teams(spark: SparkSession, source_dir: str, lo: str = "2019_20",
                                        hi: str = "2023_24", k: int = 10) -> DataFrame:
    days = storage.materialize(_days_missed(_star(spark, source_dir, lambda fact: fact.select(*INJURY_COLUMNS))))
    marts = gold.last_five_season_most_injured_teams(days, lo, hi, k)
    return _stored(spark, marts, "gold-last_five_season_most_injured_teams")


# --- lakehouse --------------------------------------------------------------

def refresh_lakehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse.refresh_lakehouse(spark, source_dir, storage.fresh_folder(spark, "lakehouse"))


def resume_lakehouse_refresh(spark: SparkSession, source_dir: str, stops: tuple[int, ...] = (5, 6)) -> DataFrame:
    """Runs a refresh that is stopped after 5 tables and again after 6 more,
    then resumes it to the end; the report equals an uninterrupted run's."""
    house = lakehouse.Lakehouse(spark, source_dir, storage.fresh_folder(spark, "lakehouse"))
    for i, stop_after in enumerate(stops):
        try:
            house.run(resume=i > 0, stop_after=stop_after)
        except lakehouse.RefreshStopped:
            pass
    return lakehouse.Lakehouse(spark, source_dir, house.root).run(resume=True)


def refresh_lakehouse_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse.refresh_lakehouse_from_pages(spark, source_dir, storage.fresh_folder(spark, "lakehouse"))


def update_lakehouse_after_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a lakehouse from the source tables, then reloads recent seasons from pages."""
    root = storage.fresh_folder(spark, "lakehouse")
    lakehouse.refresh_lakehouse(spark, source_dir, root)
    return lakehouse.update_lakehouse_after_reload(spark, source_dir, root)


def audit_lakehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _star(spark, source_dir, lambda fact: fact.select("SKStats", *audit.REFERENCES))
    tables = {name: getattr(model, name) for name in audit.GENERATED if name != "fact_stats"}
    return audit.audit_keys({**tables, "fact_stats": model.stats})


def team_season_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _star(spark, source_dir, lambda fact: fact.select(*INJURY_COLUMNS, "SKSalary", *marts.CUBE_MEASURES))
    card = marts.team_season_scorecard(_team_stats(model), _salary_stats(model), _days_missed(model),
                                       SourceTables(spark, source_dir).seasons)
    return _stored(spark, card, "gold-team_season_scorecard")


def player_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    profiles = marts.player_profiles(src.stats, silver.dim_awards(src.awards), silver.dim_injuries(src.injuries), src.salaries)
    return _stored(spark, profiles, "gold-player_profiles")


def dashboard_stat_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    # stored first, so that no task holds the fact's joins and the cube's sorted rows at once
    fact = silver_from_dir(spark, source_dir).stats.select("PlayerName", *marts.CUBE_FILTERS, *marts.CUBE_MEASURES)
    cube = marts.dashboard_stat_cube(_stored(spark, fact, "silver-stats-cube"))
    return _stored(spark, cube, "gold-dashboard_stat_cube")


# --- analyses and reports ---------------------------------------------------

def player_stat_history(spark: SparkSession, source_dir: str, player: str | None = None) -> DataFrame:
    return reports.player_stat_history(silver_from_dir(spark, source_dir).stats, player)


def player_salary_history(spark: SparkSession, source_dir: str, player: str | None = None) -> DataFrame:
    return reports.player_salary_history(silver.dim_salary(_bronze(spark, source_dir).salaries), player)


def injury_season_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return reports.injury_season_overlap(silver.dim_injuries(b.injuries), silver.dim_seasons(b.seasons))


def player_career_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.player_career_span(SourceTables(spark, source_dir).stats)


def best_paid_player_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return reports.best_paid_player_by_season(silver.dim_salary(b.salaries), silver.dim_seasons(b.seasons))


def unresolved_team_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return reports.unresolved_team_codes(src.stats, src.teams)


def fact_coverage_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_coverage_by_season(silver_from_dir(spark, source_dir).stats)


def repeated_stat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeated_stat_lines(SourceTables(spark, source_dir).stats)


def top_injured_players(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_injured_players(silver.dim_injuries(_bronze(spark, source_dir).injuries), k)


def injury_types_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return reports.injury_types_by_season(silver.dim_injuries(b.injuries), silver.dim_seasons(b.seasons))


def champion_team_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_from_dir(spark, source_dir)
    return reports.champion_team_averages(SourceTables(spark, source_dir).seasons, _team_stats(s))


def roster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.roster_sizes(silver_from_dir(spark, source_dir).stats)


def current_salary_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.current_salary_versions(silver.dim_salary(_bronze(spark, source_dir).salaries))


def salary_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.salary_by_position(SourceTables(spark, source_dir).salaries)


def award_winner_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir, lambda fact: fact.where("SKAwards is not null").select(*INJURY_COLUMNS, "SKAwards"))
    return reports.award_winner_injuries(s.stats, s.dim_awards, s.dim_injuries)


def salary_quantiles_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.salary_quantiles_by_season(SourceTables(spark, source_dir).salaries)


def season_scoring_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.season_scoring_leaders(silver_from_dir(spark, source_dir).stats)


def award_recipients_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return reports.award_recipients_unmatched(silver.dim_awards(b.awards), b.stats)


def injuries_unmatched_players(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return reports.injuries_unmatched_players(silver.dim_injuries(b.injuries), b.stats)


def team_payroll_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.team_payroll_by_season(SourceTables(spark, source_dir).salaries)


def player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.player_season_totals(SourceTables(spark, source_dir).stats)


def injury_days_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return marts.injury_days_by_position(silver.dim_injuries(b.injuries), silver.dim_seasons(b.seasons), b.salaries)


def injured_players_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _bronze(spark, source_dir)
    return marts.injured_players_by_day(silver.dim_injuries(b.injuries), silver.dim_seasons(b.seasons))


def profile_bronze_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return reduce(DataFrame.unionByName, [audit.profile_text_columns(src.read(name), name) for name in (
        "teams", "seasons", "stats", "salaries", "injuries", "awards")])


def salary_cap_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.salary_cap_usage(SourceTables(spark, source_dir).salaries)


def award_stat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.award_stat_lines(silver.dim_awards(SourceTables(spark, source_dir).awards))


def player_name_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    model = silver_from_dir(spark, source_dir)
    return reports.player_name_aliases(model.dim_awards, model.dim_injuries, model.dim_salary,
                                       SourceTables(spark, source_dir).stats)


def salary_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.salary_parse_quarantine(SourceTables(spark, source_dir).salaries)


def injury_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.injury_date_quarantine(SourceTables(spark, source_dir).injuries)


# --- logs and user events ---------------------------------------------------

def log_counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.log_counts_by_hour(SourceTables(spark, source_dir).logs)


def _written_log_table(spark: SparkSession, source_dir: str) -> log_table.HourlyLogTable:
    table = log_table.HourlyLogTable(spark, storage.fresh_folder(spark, "logs-hourly")).create()
    table.write(SourceTables(spark, source_dir).logs)
    return table


def hourly_log_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written_log_table(spark, source_dir).read()


def log_messages_by_level(spark: SparkSession, source_dir: str, level: str = "info", lo=None, hi=None) -> DataFrame:
    return log_table.messages_by_level(_written_log_table(spark, source_dir).read(), level, lo, hi)


def log_scan_files(spark: SparkSession, source_dir: str, level: str = "ERROR", lo=None, hi=None) -> DataFrame:
    return log_table.scan_files(_written_log_table(spark, source_dir).read(), level, lo, hi)


def user_command_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.user_command_counts(SourceTables(spark, source_dir).user_events)


def distinct_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.distinct_user_events(SourceTables(spark, source_dir).user_events)


def approx_users_per_command(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.approx_users_per_command(SourceTables(spark, source_dir).user_events)


def append_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates an empty user event table with the declared schema, appends the
    landed batch to it and returns the table."""
    return events.append_user_events(SourceTables(spark, source_dir).user_events,
                                     storage.fresh_folder(spark, "user-events"))


# --- streams ----------------------------------------------------------------

def _page_stream(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    from courtlake.streaming.pages import run_page_stream
    work = storage.fresh_folder(spark, f"stream-{kind}")
    source = SourceTables(spark, source_dir).stream_path("web_pages")
    return run_page_stream(spark, kind, source, f"{work}/bronze", work)


def stream_stat_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_stream(spark, source_dir, "stats")


def stream_salary_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_stream(spark, source_dir, "salaries")


def stream_injury_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_stream(spark, source_dir, "injuries")


def stream_award_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _page_stream(spark, source_dir, "awards")


def stream_log_counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    from courtlake.streaming.logs import run_log_counts_stream
    work = storage.fresh_folder(spark, "stream-log-counts")
    return run_log_counts_stream(spark, SourceTables(spark, source_dir).stream_path("logs"), f"{work}/counts",
                                 f"{work}/checkpoint")


def stream_hourly_log_table(spark: SparkSession, source_dir: str) -> DataFrame:
    from courtlake.streaming.logs import run_hourly_log_table_stream
    work = storage.fresh_folder(spark, "stream-log-table")
    table, _ = run_hourly_log_table_stream(spark, SourceTables(spark, source_dir).stream_path("logs"),
                                           f"{work}/table", work)
    return table


def stream_distinct_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    from courtlake.streaming.events import run_distinct_user_events_stream
    work = storage.fresh_folder(spark, "stream-user-events")
    return run_distinct_user_events_stream(spark, SourceTables(spark, source_dir).stream_path("user_events"),
                                           f"{work}/distinct", f"{work}/checkpoint")
