from courtlake.sources import storage
from courtlake import schemas


def test_partition_reload_keeps_other_partitions_and_skips_empty(spark, scratch):
    path = f"{scratch}/awards"
    rows = lambda season, tag: [(tag, "x", None, season, 1)]
    df = lambda r: spark.createDataFrame(r, schemas.AWARDS)
    assert storage.guarded_load(df(rows("2021", "old") + rows("2022", "old")), path, ["season"]) == 2
    assert storage.guarded_load(df(rows("2021", "new")), path, ["season"]) == 1
    assert storage.guarded_load(df([]), path, ["season"]) == 0
    got = sorted((r.season, r.AWARD) for r in storage.read_table(spark, path, schemas.AWARDS).collect())
    assert got == [("2021", "new"), ("2022", "old")]


def test_partition_values_stay_text(spark, scratch):
    path = f"{scratch}/t"
    storage.replace_table(spark.createDataFrame([("a", "2025", 1)], "AWARD string, season string, row_pos long"),
                          path, ["season"])
    read = storage.read_table(spark, path, spark.createDataFrame([], "AWARD string, season string, row_pos long").schema)
    assert dict(read.dtypes)["season"] == "string"


def test_replace_table_as_sql_and_sql_date_functions(spark, scratch):
    import datetime as dt
    from courtlake.functions.dates import register_sql_functions
    register_sql_functions(spark)
    spark.createDataFrame([("5 March 2021",), ("soon",)], "d string").createOrReplaceTempView("landed_dates")
    path = f"{scratch}/dates"
    rows = storage.replace_table_as(
        spark, "WITH parsed AS (SELECT parse_long_date(d) AS day FROM landed_dates) SELECT * FROM parsed", path)
    assert rows == 2
    got = sorted((r.day is None, r.day) for r in spark.read.parquet(path).collect())
    assert got == [(False, dt.date(2021, 3, 5)), (True, None)]


def test_appending_keeps_what_the_table_holds(spark, scratch, sample_dir):
    from courtlake.plans.events import append_user_events
    from courtlake.sources.tables import SourceTables
    batch = SourceTables(spark, sample_dir).user_events
    path = f"{scratch}/events"
    first = append_user_events(batch, path).count()
    assert first == batch.count()
    assert append_user_events(batch, path).count() == 2 * first


def test_log_table_keeps_hours_and_levels_in_any_time_zone(spark, scratch):
    # made-up log lines around the end of summer time in New York, where 01:30 comes twice
    rows = spark.sql("""select level, timestamp_seconds(1762061400 + 3600 * n) event_time, 'x' message,
                        cast(null as array<string>) call_stack from values ('', 0), ('INFO', 0), ('', 1) as t(level, n)""")
    from courtlake.sources import logs as log_table
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        table = log_table.HourlyLogTable(spark, f"{scratch}/zones").create()
        table.write(rows)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = table.read().selectExpr("level", "unix_seconds(event_hour) hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, got)) == [("", 1762059600), ("", 1762063200), ("INFO", 1762059600)]


def test_log_table_drops_only_what_it_created(spark, scratch, sample_dir):
    import pytest
    from courtlake.sources import logs as log_table
    from courtlake.sources.tables import SourceTables
    made = log_table.HourlyLogTable(spark, f"{scratch}/logs").create()
    made.write(SourceTables(spark, sample_dir).logs)
    assert made.read().count() + made.read_quarantine().count() == SourceTables(spark, sample_dir).logs.count()
    other = log_table.HourlyLogTable(spark, f"{scratch}/logs")
    with pytest.raises(PermissionError):
        other.drop()
    made.drop()
    assert not storage.path_exists(spark, f"{scratch}/logs")
