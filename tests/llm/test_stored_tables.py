"""Disk that stored intermediate tables leave behind."""

import time

import helpers

from courtlake.llm import blocks


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before, former = helpers.shuffle_bytes(spark), spark.conf.get(blocks.CLEANUP, None)
    table = blocks.stored(spark.range(300_000).repartition(3, "id"), "dealt")
    until = time.time() + 20
    while helpers.shuffle_bytes(spark) > before and time.time() < until:
        time.sleep(0.2)
    assert helpers.shuffle_bytes(spark) <= before
    assert table.count() == 300_000 and spark.conf.get(blocks.CLEANUP, None) == former
