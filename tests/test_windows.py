"""Windows over entities of any size, compared with the plain windows they stand for."""

import random

import pytest

from courtlake.operators import windows

SCHEMA = "who string, kind string, season string, line int, value string, other string"


@pytest.fixture(scope="module")
def lines(spark):
    """Random lines made up for the test: one name has half of them, some names and values are missing."""
    rng = random.Random(3)
    places = [(s, n) for s in ("a", "b", "c") for n in range(0, 400, 2)]
    rows = [(rng.choice(["Ann", "Ann", "Ann", "Bo", "Cy", None]), rng.choice("GF"), s, n,
             rng.choice([None, None, "1", "2"]), rng.choice("xxxxy")) for s, n in places]
    return spark.createDataFrame(rows + rows[:50], SCHEMA)


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("block_lines", [1, 7, 60, 10_000])
def test_fill_down_equals_plain_fill(lines, block_lines):
    order = ["season", "line"]
    plain = windows.forward_fill(lines, "value", ["who"], order, "filled")
    assert collected(windows.fill_down(lines, "value", ["who"], order, "filled", block_lines)) == collected(plain)


@pytest.mark.parametrize("block_lines", [1, 7, 60, 10_000])
def test_numbered_streaks_equal_plain_windows(lines, block_lines):
    order, tracked = ["season", "line"], ["value", "other"]
    flagged = windows.change_flag(lines, tracked, ["who", "kind"], order, "flag")
    plain = windows.running_streak(flagged, "flag", ["who"], order, "streak")
    found = windows.numbered_streaks(lines, tracked, ["who"], ["kind"], order, "flag", "streak", block_lines)
    assert collected(found) == collected(plain)


def test_lines_of_one_name_are_spread(lines):
    one = lines.where("who = 'Ann'")
    blocks = windows._in_blocks(one, ["who"], ["season", "line"], 50)
    assert blocks.select("_block").distinct().count() == 24 and blocks.where("_block is null").count() == 0
    assert windows._in_blocks(one, ["who"], ["season", "line"], 10_000).where("_block is not null").count() == 0
