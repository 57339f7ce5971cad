import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlake.plans import events
from courtlake.sources.tables import SourceTables
from courtlake.streaming.events import run_distinct_user_events_stream
from courtlake.streaming.logs import run_hourly_log_table_stream, run_log_counts_stream
from courtlake.sources import logs as log_table
from pages import SITE, injury_index, injury_page, pages_df


def split_into_files(df, folder, pieces, order):
    """Writes ``df`` as ``pieces`` files named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    numbered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        part = numbered.where(F.col("_piece") == i).drop("_piece")
        part.coalesce(1).write.parquet(f"{folder}/tmp{i:03d}")
        src = [f for f in os.listdir(f"{folder}/tmp{i:03d}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i:03d}/{src}", f"{folder}/arrived-{i:03d}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_log_streams_equal_batch_results(spark, sample_dir, scratch):
    logs = SourceTables(spark, sample_dir).logs
    # rows arrive in table order, late rows included
    split_into_files(logs.withColumn("_i", F.monotonically_increasing_id()), f"{scratch}/logs", 5, ["_i"])
    landing = f"{scratch}/logs"
    counts = run_log_counts_stream(spark, landing, f"{scratch}/counts", f"{scratch}/ck", max_files_per_trigger=1)
    assert rows(counts) == rows(events.log_counts_by_hour(logs))
    table, quarantine = run_hourly_log_table_stream(spark, landing, f"{scratch}/hourly", f"{scratch}/w",
                                                    max_files_per_trigger=2)
    assert rows(table.select("level", "event_time", "message", "event_hour")) == rows(
        log_table.accepted_log_rows(logs).select("level", "event_time", "message", "event_hour"))
    assert quarantine.count() == log_table.rejected_log_rows(logs).count()


def test_distinct_user_events_stream(spark, sample_dir, scratch):
    ue = SourceTables(spark, sample_dir).user_events
    split_into_files(ue, f"{scratch}/ue", 4, [F.xxhash64(*ue.columns)])
    out = run_distinct_user_events_stream(spark, f"{scratch}/ue", f"{scratch}/out", f"{scratch}/ck",
                                          max_files_per_trigger=1)
    assert rows(out) == rows(events.distinct_user_events(ue))


def test_log_counts_keep_rows_that_arrive_weeks_late(spark, scratch):
    # made-up log lines: the second file is a month older than the first
    day = "2025-11-{:02d} 10:15:00"
    for name, stamp in (("a", day.format(30)), ("b", day.format(1)), ("c", day.format(29))):
        (spark.sql(f"select 'INFO' level, timestamp'{stamp}' event_time, 'x' message, cast(null as array<string>) call_stack")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/landing/{name}"))
        counts = run_log_counts_stream(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/state", 1)
    assert [r["events"] for r in counts.collect()] == [1, 1, 1]
