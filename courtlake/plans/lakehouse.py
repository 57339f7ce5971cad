"""Building and storing all nineteen tables, in lineage order, resumably.

``refresh_lakehouse`` stores bronze, silver and gold tables under a root
folder (``<root>/<layer>/<table>``).  Every stage reads the stored copies of
its inputs, which cuts lineage between layers and lets each table be checked
on its own.  After a table is written, a one-row marker holding its row count
is written under ``<root>/_refresh/<run>/``; the next stage starts only after
that.  ``resume_lakehouse_refresh`` continues the current run: finished
tables (those with a marker) are skipped, and the table that was being
written when the run stopped is written again from the start, so nothing is
doubled or lost.

The bronze lines come from source tables or are read from landed web pages
(``refresh_lakehouse_from_pages``).  ``update_after_reload`` carries reloaded
seasons through the stored layers without rebuilding the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlake.functions.text import not_equal_to_text, season_from_end_year
from courtlake.plans import gold, silver
from courtlake.plans.audit import require_sound_keys
from courtlake.plans.bronze import PAGE_TABLES, award_rows_from, stat_rows_from
from courtlake.sources import extract, storage
from courtlake.sources.pages import current_fetches
from courtlake.sources.tables import SourceTables

REPORT = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped on purpose after a number of tables."""


@dataclass
class Step:
    layer: str
    name: str
    build: Callable[["Lakehouse"], DataFrame]
    partition_by: list[str] = field(default_factory=list)
    needs: list[tuple[str, str]] = field(default_factory=list)


class LandedPages:
    """What a refresh reads when the four lists come from landed web pages: the lines of
    the current fetches, and the two curated files.  Each kind of page is parsed once."""

    injury_type = "injury"

    def __init__(self, spark: SparkSession, source_dir: str):
        files = SourceTables(spark, source_dir)
        self.teams, self.seasons = files.teams, files.seasons
        self._current = storage.materialize(current_fetches(files.web_pages))

    def _frame(self, kind: str) -> DataFrame:
        pages, _, _ = extract.KINDS[kind]
        return pages(self._current)

    def _lines(self, kind: str) -> DataFrame:
        _, lines, _ = extract.KINDS[kind]
        _, schema = PAGE_TABLES[kind]
        return lines(getattr(self, f"{kind}_pages")).select(*schema.fieldNames())

    awards_pages = cached_property(lambda self: self._frame("awards"))
    salaries_pages = cached_property(lambda self: self._frame("salaries"))
    injuries_pages = cached_property(lambda self: self._frame("injuries"))
    stats_pages = cached_property(lambda self: self._frame("stats"))
    awards = property(lambda self: self._lines("awards"))
    salaries = property(lambda self: self._lines("salaries"))
    injuries = property(lambda self: self._lines("injuries"))
    stats = property(lambda self: self._lines("stats"))

    def rejected(self) -> DataFrame:
        """The pages that gave no lines because of their shape: page_id, url, reason."""
        return reduce(DataFrame.unionByName, (
            rejects(getattr(self, f"{kind}_pages")) for kind, (_, _, rejects) in extract.KINDS.items()))


def _steps(injury_type: str = "flag") -> list[Step]:
    def b(name):
        return lambda lh: lh.table("bronze", name)

    def s(name):
        return lambda lh: lh.table("silver", name)

    def g(name):
        return lambda lh: lh.table("gold", name)

    dims = [("silver", n) for n in ("dim_teams", "dim_seasons", "dim_salary", "dim_awards", "dim_injuries")]
    return [
        Step("bronze", "teams", lambda lh: lh.src.teams),
        Step("bronze", "seasons", lambda lh: lh.src.seasons),
        Step("bronze", "awards", lambda lh: lh.src.awards, ["season"]),
        Step("bronze", "salaries", lambda lh: lh.src.salaries.where(not_equal_to_text("NAME", "NAME")), ["season"]),
        Step("bronze", "injuries", lambda lh: lh.src.injuries.where(not_equal_to_text("PLAYER", "PLAYER")), [injury_type]),
        Step("bronze", "stats", lambda lh: lh.src.stats, ["season", "season_phase"]),
        Step("silver", "dim_teams", lambda lh: silver.dim_teams(b("teams")(lh)), needs=[("bronze", "teams")]),
        Step("silver", "dim_seasons", lambda lh: silver.dim_seasons(b("seasons")(lh)), needs=[("bronze", "seasons")]),
        Step("silver", "dim_awards", lambda lh: silver.dim_awards(b("awards")(lh)), needs=[("bronze", "awards")]),
        Step("silver", "dim_injuries", lambda lh: silver.dim_injuries(b("injuries")(lh)),
             needs=[("bronze", "injuries")]),
        Step("silver", "dim_salary", lambda lh: silver.dim_salary(b("salaries")(lh)), needs=[("bronze", "salaries")]),
        Step("silver", "stats", lambda lh, lines=F.lit(True): silver.fact_stats(
            b("stats")(lh).where(lines), s("dim_teams")(lh), s("dim_seasons")(lh), s("dim_salary")(lh),
            s("dim_awards")(lh), s("dim_injuries")(lh)), ["season", "season_phase"],
            needs=[("bronze", "stats"), *dims]),
        Step("gold", "team_basic_stats_agg", lambda lh: gold.team_basic_stats_agg(s("stats")(lh), s("dim_teams")(lh)),
             needs=[("silver", "stats"), ("silver", "dim_teams")]),
        Step("gold", "most_scoring_teams", lambda lh: gold.most_scoring_teams(g("team_basic_stats_agg")(lh)),
             needs=[("gold", "team_basic_stats_agg")]),
        Step("gold", "mvp_stats", lambda lh: gold.mvp_stats(s("stats")(lh), s("dim_awards")(lh)),
             needs=[("silver", "stats"), ("silver", "dim_awards")]),
        Step("gold", "salaries_stats", lambda lh: gold.salaries_stats(
            s("stats")(lh), s("dim_salary")(lh), s("dim_teams")(lh)),
            needs=[("silver", "stats"), ("silver", "dim_salary"), ("silver", "dim_teams")]),
        Step("gold", "salaries_runaway", lambda lh: gold.salaries_runaway(g("salaries_stats")(lh)),
             needs=[("gold", "salaries_stats")]),
        Step("gold", "avg_days_missed_by_team_player", lambda lh: gold.avg_days_missed_by_team_player(
            s("stats")(lh), s("dim_injuries")(lh), s("dim_seasons")(lh), s("dim_teams")(lh)),
            needs=[("silver", "stats"), ("silver", "dim_injuries"), ("silver", "dim_seasons"), ("silver", "dim_teams")]),
        Step("gold", "last_five_season_most_injured_teams", lambda lh: gold.last_five_season_most_injured_teams(
            g("avg_days_missed_by_team_player")(lh)), needs=[("gold", "avg_days_missed_by_team_player")]),
    ]


class Lakehouse:
    """The stored layers under ``root``, fed from the source tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, parallel: int = 4,
                 source: LandedPages | None = None):
        self.spark = spark
        self.parallel = parallel
        self.src = source or SourceTables(spark, source_dir)
        self.root = root.rstrip("/")
        self.steps = _steps(source.injury_type if source else "flag")
        self._schemas: dict[tuple[str, str], T.StructType] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored table, read with the schema of the plan that wrote it."""
        key = (layer, name)
        if key not in self._schemas:
            step = next(s for s in self.steps if (s.layer, s.name) == key)
            self._schemas[key] = step.build(self).schema
        schema = self._schemas[key]
        return storage.read_table(self.spark, self.path(layer, name), schema).select(*schema.fieldNames())

    # --- run bookkeeping ------------------------------------------------------
    # Small text markers written atomically: the current run id, and one file
    # per finished table holding its row count.

    def _run_marker(self) -> str:
        return f"{self.root}/_refresh/current"

    def current_run(self) -> str | None:
        text = storage.read_marker(self.spark, self._run_marker())
        return text.strip() if text else None

    def _start_run(self) -> str:
        run_id = uuid.uuid4().hex[:12]
        storage.write_marker(self.spark, self._run_marker(), run_id)
        return run_id

    def _done_marker(self, run_id: str, step: Step) -> str:
        return f"{self.root}/_refresh/{run_id}/{step.layer}.{step.name}"

    def _done_rows(self, run_id: str, step: Step) -> int | None:
        text = storage.read_marker(self.spark, self._done_marker(run_id, step))
        return int(text) if text else None

    # --- building -------------------------------------------------------------

    def _store(self, step: Step, df: DataFrame) -> int:
        """Replaces the whole table, so rows that left the source leave it too; the
        count comes from the written files' footers.  An empty bronze batch is a
        failed delivery and leaves a stored table as it is."""
        path = self.path(step.layer, step.name)
        if step.layer != "bronze" or not df.isEmpty() or not storage.path_exists(self.spark, path):
            storage.replace_table(df, path, step.partition_by, cluster=False)
        return self.table(step.layer, step.name).count()

    def run(self, resume: bool = False, stop_after: int | None = None) -> DataFrame:
        """Builds every table not yet done in the current run (a new run unless
        ``resume``); ``stop_after`` stops after that many tables were written
        by this call.  Returns the report of the run.

        A table starts as soon as every table it reads is done; independent
        tables (the bronze loads, the dimensions, the first gold marts) are
        submitted from ``self.parallel`` threads, which Spark runs as
        concurrent jobs sharing the executors.  The star schema's keys are
        audited before the first mart is built; ``BrokenKeys`` stops the run.
        """
        run_id = self.current_run() if resume else None
        run_id = run_id or self._start_run()
        counts: dict[tuple[str, str], int] = {}
        for step in self.steps:
            rows = self._done_rows(run_id, step)
            if rows is not None:
                counts[(step.layer, step.name)] = rows
        pending = [st for st in self.steps if (st.layer, st.name) not in counts]
        budget = len(pending) if stop_after is None else stop_after
        marts_started = any(layer == "gold" for layer, _ in counts)
        while pending:
            ready = [st for st in pending if all(n in counts for n in st.needs)][:budget]
            if not ready:
                raise RefreshStopped(f"stopped before {pending[0].layer}.{pending[0].name}")
            if not marts_started and any(st.layer == "gold" for st in ready):
                require_sound_keys(self.star_schema())
                marts_started = True
            loads = any(st.layer == "bronze" for st in ready)
            with (storage.open_files(self.spark) if loads else nullcontext(),
                  ThreadPoolExecutor(max_workers=min(self.parallel, len(ready))) as pool):
                done = list(pool.map(lambda st: (st, self._build_and_store(run_id, st)), ready))
            for st, rows in done:
                counts[(st.layer, st.name)] = rows
            budget -= len(done)
            pending = [st for st in pending if (st.layer, st.name) not in counts]
        report = [(st.layer, st.name, counts[(st.layer, st.name)]) for st in self.steps]
        return self.spark.createDataFrame(report, REPORT)

    def star_schema(self) -> dict[str, DataFrame]:
        """The stored dimensions and the fact, by name."""
        dims = {n: self.table("silver", n) for n in ("dim_teams", "dim_seasons", "dim_awards", "dim_injuries", "dim_salary")}
        return {**dims, "fact_stats": self.table("silver", "stats")}

    def row_counts(self) -> dict[tuple[str, str], int]:
        return {(st.layer, st.name): self.table(st.layer, st.name).count() for st in self.steps}

    def update_after_reload(self, stats: DataFrame, awards: DataFrame) -> None:
        """Loads reloaded bronze lines and brings silver and gold up to date.

        Only the bronze partitions and the fact's seasons that the lines belong to are
        replaced.  The award dimension and the marts, all small, are rebuilt.  Without
        any lines nothing changes.
        """
        changed = set()
        for name, lines, season in (("stats", stats, F.col("season")), ("awards", awards, season_from_end_year("season"))):
            partitions, schema = PAGE_TABLES[name]
            lines = storage.materialize(lines.select(*schema.fieldNames()))
            with storage.open_files(self.spark):
                loaded = storage.guarded_load(lines, self.path("bronze", name), partitions)
            if loaded:
                changed |= {r["season"] for r in lines.select(season.alias("season")).distinct().collect()}
        if not changed:
            return
        for step in self.steps:
            if (step.layer, step.name) == ("silver", "stats"):
                fact = step.build(self, F.col("season").isin(*changed))
                storage.overwrite_partitions(fact, self.path("silver", "stats"), step.partition_by, cluster=False)
                require_sound_keys(self.star_schema())
            elif step.layer == "gold" or step.name == "dim_awards":
                self._store(step, step.build(self))

    def _build_and_store(self, run_id: str, step: Step) -> int:
        df = step.build(self)
        self._schemas[(step.layer, step.name)] = df.schema
        rows = self._store(step, df)
        storage.write_marker(self.spark, self._done_marker(run_id, step), str(rows))
        return rows


def refresh_lakehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Builds and stores all nineteen tables; returns rows per table."""
    return Lakehouse(spark, source_dir, root).run()


def refresh_lakehouse_from_pages(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Builds all nineteen tables from landed web pages and the two curated files; returns
    rows per table.  Rejected pages are reported in ``<root>/_refresh/rejected_pages``."""
    pages = LandedPages(spark, source_dir)
    report = Lakehouse(spark, source_dir, root, source=pages).run()
    storage.replace_table(pages.rejected(), f"{root.rstrip('/')}/_refresh/rejected_pages")
    return report


def update_lakehouse_after_reload(spark: SparkSession, source_dir: str, root: str, stats_from: str = "2020_21",
                                  awards_from: int = 2021) -> DataFrame:
    """Reloads recent seasons of stats and awards from landed pages into the stored
    lakehouse under ``root``; returns each table's rows before and after."""
    house, pages = Lakehouse(spark, source_dir, root), SourceTables(spark, source_dir).web_pages
    before = house.row_counts()
    house.update_after_reload(stat_rows_from(pages, stats_from), award_rows_from(pages, awards_from))
    after = house.row_counts()
    return spark.createDataFrame([(*table, before[table], after[table]) for table in before],
                                 "layer string, table_name string, rows_before bigint, rows_after bigint")


def resume_lakehouse_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Continues the current refresh under ``root`` (or starts one) to the end."""
    return Lakehouse(spark, source_dir, root).run(resume=True)
