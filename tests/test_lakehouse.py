import pytest

from courtlake.plans import lakehouse

EXPECTED_TABLES = 19


def report(df):
    return sorted((r.layer, r.table_name, r.row_count) for r in df.collect())


def test_refresh_then_resume_after_stops(spark, sample_dir, scratch):
    full = report(lakehouse.refresh_lakehouse(spark, sample_dir, f"{scratch}/one"))
    assert len(full) == EXPECTED_TABLES and {layer for layer, _, _ in full} == {"bronze", "silver", "gold"}

    house = lakehouse.Lakehouse(spark, sample_dir, f"{scratch}/two")
    with pytest.raises(lakehouse.RefreshStopped):
        house.run(stop_after=4)
    with pytest.raises(lakehouse.RefreshStopped):
        lakehouse.Lakehouse(spark, sample_dir, f"{scratch}/two").run(resume=True, stop_after=9)
    resumed = report(lakehouse.resume_lakehouse_refresh(spark, sample_dir, f"{scratch}/two"))
    assert resumed == full

    a = lakehouse.Lakehouse(spark, sample_dir, f"{scratch}/one")
    b = lakehouse.Lakehouse(spark, sample_dir, f"{scratch}/two")
    for layer, name in [("silver", "stats"), ("gold", "salaries_stats"), ("silver", "dim_salary")]:
        left, right = a.table(layer, name), b.table(layer, name)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_rerun_changes_nothing(spark, sample_dir, scratch):
    root = f"{scratch}/house"
    first = report(lakehouse.refresh_lakehouse(spark, sample_dir, root))
    fact = lakehouse.Lakehouse(spark, sample_dir, root).table("silver", "stats").collect()
    second = report(lakehouse.refresh_lakehouse(spark, sample_dir, root))
    again = lakehouse.Lakehouse(spark, sample_dir, root).table("silver", "stats").collect()
    assert first == second and sorted(map(str, fact)) == sorted(map(str, again))


def test_full_refresh_drops_partitions_that_left_the_source(spark, sample_dir, scratch):
    house = lakehouse.Lakehouse(spark, sample_dir, scratch)
    step = next(s for s in house.steps if (s.layer, s.name) == ("bronze", "stats"))
    stats = house.src.stats
    house._store(step, stats)
    fewer = stats.where("season != '2020_21'")
    assert house._store(step, fewer) == house.table("bronze", "stats").count() == fewer.count() < stats.count()
