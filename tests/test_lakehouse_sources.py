"""The lakehouse from landed pages, after reloads and after failed deliveries; its key audit and work lists."""

import helpers
import pages as made
import pytest

from courtlake import schemas
from courtlake.plans import audit, bronze, lakehouse, reports
from courtlake.sources import extract, storage
from courtlake.sources.tables import SourceTables

GENERATED = {"SK", "SKStats", "SKSalary", "SKAwards", "SKInjuries"}


def rows(df):
    """All rows without generated keys, whose values may differ."""
    return sorted(map(str, df.select(*(c for c in df.columns if c not in GENERATED)).collect()))


def assert_same(a, b, layers):
    for step in a.steps:
        if step.layer in layers:
            assert rows(a.table(step.layer, step.name)) == rows(b.table(step.layer, step.name)), step.name


def test_pages_and_tables_give_the_same_lakehouse(spark, sample_dir, scratch):
    pages = SourceTables(spark, sample_dir).web_pages
    for name in ("teams", "seasons"):
        SourceTables(spark, sample_dir).read(name).write.parquet(f"{scratch}/in/{name}.parquet")
    for name, lines_of in bronze.EXTRACTORS.items():
        lines = lines_of(pages)
        lines = lines.withColumnRenamed("injury", "flag") if name == "injuries" else lines
        lines = lines.replace({f"{y}_{y + 1}": f"{y}-{y + 1}" for y in range(1990, 2030)}, subset="season") if name == "salaries" else lines
        lines.select(*schemas.SOURCES[name].fieldNames()).write.parquet(f"{scratch}/in/{name}.parquet")
    lakehouse.refresh_lakehouse(spark, f"{scratch}/in", f"{scratch}/tables")
    report = lakehouse.refresh_lakehouse_from_pages(spark, sample_dir, f"{scratch}/pages").collect()
    assert len(report) == 19 and all(r.row_count > 0 for r in report if r.layer != "gold")
    assert spark.read.parquet(f"{scratch}/pages/_refresh/rejected_pages").columns == ["page_id", "url", "reason"]
    assert_same(lakehouse.Lakehouse(spark, f"{scratch}/in", f"{scratch}/tables"),
                lakehouse.Lakehouse(spark, f"{scratch}/in", f"{scratch}/pages"), {"silver", "gold"})


def test_update_after_reload_equals_a_full_refresh(spark, sample_dir, scratch):
    lakehouse.refresh_lakehouse(spark, sample_dir, f"{scratch}/one")
    first = lakehouse.update_lakehouse_after_reload(spark, sample_dir, f"{scratch}/one").collect()
    assert len(first) == 19 and any(r.rows_before != r.rows_after for r in first)
    updated = lakehouse.Lakehouse(spark, sample_dir, f"{scratch}/one")
    for name in ("teams", "seasons", "stats", "salaries", "injuries", "awards"):
        updated.table("bronze", name).write.parquet(f"{scratch}/in/{name}.parquet")
    lakehouse.refresh_lakehouse(spark, f"{scratch}/in", f"{scratch}/two")
    assert_same(updated, lakehouse.Lakehouse(spark, f"{scratch}/in", f"{scratch}/two"), {"silver", "gold"})
    old = {f for f in updated.table("silver", "stats").inputFiles() if "season=2010_11" in f}
    updated.update_after_reload(updated.src.stats.where("season = '2021_22'"), updated.src.awards.limit(0))
    assert old <= set(updated.table("silver", "stats").inputFiles())
    before = updated.row_counts()
    updated.update_after_reload(updated.src.stats.limit(0), updated.src.awards.limit(0))
    assert updated.row_counts() == before


def test_empty_delivery_keeps_stored_rows(spark, sample_dir, scratch):
    house = lakehouse.Lakehouse(spark, sample_dir, scratch)
    step = next(s for s in house.steps if (s.layer, s.name) == ("bronze", "stats"))
    stored = house._store(step, house.src.stats)
    assert house._store(step, house.src.stats.limit(0)) == stored > 0
    lines = house.src.stats.where("season = '2021_22'")
    assert storage.guarded_load(lines.limit(0), house.path("bronze", "stats"), step.partition_by) == 0
    assert storage.guarded_load(lines.limit(3), house.path("bronze", "stats"), step.partition_by) == 3
    assert 0 < house.table("bronze", "stats").where("season != '2021_22'").count() < stored


def test_tables_are_stored_without_a_shuffle(spark, scratch):
    lines = helpers.stats_df(spark, [{"Name": f"Player {i} BOS", "season": f"20{10 + i % 9}_{11 + i % 9}", "season_phase": "Regular"}
                                     for i in range(2000)])
    house = lakehouse.Lakehouse(spark, scratch, scratch)
    step = next(s for s in house.steps if (s.layer, s.name) == ("bronze", "stats"))
    house._schemas["bronze", "stats"] = lines.schema
    before = helpers.shuffle_bytes(spark)
    with storage.open_files(spark):
        assert house._store(step, lines) == 2000
    assert helpers.shuffle_bytes(spark) - before < 2000  # the row count's own
    assert rows(house.table("bronze", "stats").select(*lines.columns)) == rows(lines)


def test_key_audit_counts_faults(spark):
    tables = {name: spark.createDataFrame([(1,), (2,)], "SK int") for name in audit.GENERATED if name != "fact_stats"}
    fact = spark.createDataFrame([(1, 1, None, 2, [1, 2], [1, 9, 9]), (2, 7, 1, 2, None, []), (2, None, 1, 1, [], None),
                                  (None, 1, 1, 1, None, None)],
                                 "SKStats int, SKTeam int, SKSeason int, SKSalary int, SKAwards array<int>, SKInjuries array<int>")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in audit.audit_keys({**tables, "fact_stats": fact}).collect()}
    assert len(found) == 11 and found["dim_teams", "SK"] == (2, 2, 0)
    assert found["fact_stats", "SKStats"] == (3, 2, 2)
    assert found["fact_stats", "SKTeam"] == (3, 2, 1)
    assert found["fact_stats", "SKAwards"] == (2, 2, 0)
    assert found["fact_stats", "SKInjuries"] == (3, 2, 2)
    with pytest.raises(audit.BrokenKeys, match="SKTeam: 1 faults"):
        audit.require_sound_keys({**tables, "fact_stats": fact})


def test_pages_to_fetch(spark):
    index = made.injury_index(["Knee", "Ankle", "Back"])
    site = made.SITE
    pages = made.pages_df(spark, [
        (1, f"{site}/league/0/injury", "Injuries", 0, index),
        (2, f"{site}/league/0/injury/knee", "Knee", 1, None), (3, f"{site}/league/0/injury/knee", "Knee", 2, None),
        (4, f"{site}/league/0/injury/back", "Back", 1, None),
        (5, "http://courtstats.example/league/0/injury/back", "Back", 2, made.injury_page([]))])
    found = {tuple(r) for r in extract.pages_to_fetch(pages).collect()}
    assert found == {("courtstats.example/league/0/injury/knee", 2), ("courtstats.example/league/0/injury/ankle", 0)}


def test_curated_files_keep_odd_values(spark, tmp_path):
    """Values made up to hold everything that files of this kind can."""
    (tmp_path / "teams.csv").write_bytes('Abbreviation,Name\nA,\nB,""\nC,"He said ""hi"", twice"\nD,"two\nlines"\nE,  é \nF,TBD\n'.encode())
    (tmp_path / "seasons.csv").write_text(",".join(schemas.SEASONS.fieldNames()) + "\n01-10-2000,,2000_01" + "," * 7 + "\n")
    for _ in range(2):
        found = bronze.load_curated_files(spark, f"{tmp_path}/teams.csv", f"{tmp_path}/seasons.csv", f"{tmp_path}/lake").collect()
        assert {r.row_key: r.value for r in found if r.column_name == "Name"} == {
            "A": None, "B": "", "C": 'He said "hi", twice', "D": "two\nlines", "E": "  é ", "F": "TBD"}
        assert len(found) == 12 + 10


def test_player_name_aliases(spark):
    stats = helpers.stats_df(spark, [{"Name": f"{n} BOS", "season": "2021_22", "season_phase": "Regular"}
                                     for n in ("Al Bo", "AL Bo", "Cy  Do", "É Fo")])
    dim = spark.createDataFrame([("al bo",), ("Al Bo",), (" Cy Do ",), ("E Fo",), ("  ",), (None,), ("al bo",)], "Player string")
    none = dim.limit(0)
    found = sorted(map(tuple, reports.player_name_aliases(dim, none, none, stats).collect()))
    assert found == [("dim_awards", " Cy Do ", "Cy  Do"), ("dim_awards", "al bo", "AL Bo"), ("dim_awards", "al bo", "Al Bo")]


def test_current_fetches_read_bodies_twice(spark, sample_dir):
    from courtlake.sources.pages import current_page_fetches
    plan = current_page_fetches(SourceTables(spark, sample_dir).web_pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
