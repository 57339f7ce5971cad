"""Checks on physical plans: the shapes that matter at scale."""

import pytest

from courtlake import jobs
from courtlake.plans.model import silver_from_dir
from courtlake.sources import logs as log_table
from courtlake.sources.tables import SourceTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_no_nested_loop_or_python(spark, sample_dir):
    plan = plan_text(silver_from_dir(spark, sample_dir).stats)
    loops = [line for line in plan.splitlines() if "NestedLoopJoin" in line]
    # the only nested loop attaches the one-row "latest season" aggregate to salary versions
    assert len(loops) == 1 and "Cross" in loops[0]
    assert "CartesianProduct" not in plan and "Python" not in plan


def test_fact_holds_whole_lines_in_one_sort_only(spark, sample_dir):
    steps = plan_text(silver_from_dir(spark, sample_dir).stats).splitlines()
    whole = [line for line in steps if "others#" in line or "measures#" in line]
    assert not [line for line in whole if "Aggregate" in line]
    assert len([line for line in whole if " Sort [" in line]) == 1


@pytest.mark.parametrize("job", [jobs.award_winner_injuries, jobs.audit_lakehouse_keys])
def test_tables_used_twice_are_computed_once(spark, sample_dir, job):
    assert sample_dir not in plan_text(job(spark, sample_dir))  # only stored copies are left to read


def test_scans_read_only_needed_columns(spark, sample_dir):
    stats = SourceTables(spark, sample_dir).stats.select("Name", "season")
    plan = plan_text(stats)
    assert "ReadSchema: struct<Name:string,season:string>" in plan


def test_log_reads_prune_partitions_and_columns(spark, sample_dir, scratch):
    table = log_table.HourlyLogTable(spark, f"{scratch}/logs").create()
    table.write(SourceTables(spark, sample_dir).logs)
    df = log_table.messages_by_level(table.read(), "INFO")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(level" in plan and "ReadSchema: struct<message:string>" in plan
    ranged = log_table.messages_by_level(table.read(), "INFO", "2025-11-02 00:00:00", "2025-11-03 00:00:00")
    assert "utc_hour" in plan_text(ranged).split("PartitionFilters:")[1].split("]")[0]
    files = log_table.scan_files(table.read(), "INFO").collect()
    assert files and all("level_folder=-INFO" in r.file_path for r in files)
    assert sum(r.rows for r in files) == df.count()
    table.drop()


def test_current_fetch_choice_never_sorts_pages(spark, sample_dir):
    from courtlake.sources.pages import current_page_fetches
    plan = plan_text(current_page_fetches(SourceTables(spark, sample_dir).web_pages))
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
