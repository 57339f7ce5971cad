"""Queries without a SQL statement, checked against plain-Python versions on the sample tables."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from courtlake.plans import reports, silver
from courtlake.sources.tables import SourceTables

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def long_date(text):
    try:
        d, m, y = text.split(" ")
        return dt.date(int(y), MONTHS.index(m) + 1, int(d))
    except (AttributeError, ValueError):
        return None


def dmy_date(text):
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    except (TypeError, ValueError):
        return None


def test_injury_season_overlap_matches_loops(spark, sample_dir):
    src = SourceTables(spark, sample_dir)
    injuries = [r for r in src.injuries.collect() if r.PLAYER != "PLAYER"]
    seasons = [(r.season, dmy_date(r.season_start), dmy_date(r.season_end)) for r in src.seasons.collect()]
    want = []
    for r in injuries:
        start, end = long_date(r.INJURED_ON), long_date(r.RETURNED)
        if start is None:
            continue
        last = end or start
        for season, s0, s1 in seasons:
            if s0 and s1 and start <= s1 and last >= s0:
                want.append((r.PLAYER, r.flag.replace(" ", "_"), start, end, season))
    got = reports.injury_season_overlap(silver.dim_injuries(src.injuries), silver.dim_seasons(src.seasons))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def to_measure(text):
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except (AttributeError, InvalidOperation):
        return None
    return v if abs(v) < 10000 else None


def to_count(text):
    try:
        v = int(Decimal(text.strip()))
    except (AttributeError, InvalidOperation, ValueError):
        return None
    return v if -2**31 <= v < 2**31 else None


def test_typed_stat_lines_match_decimal_rules(spark, sample_dir):
    src = SourceTables(spark, sample_dir).stats
    got = {(r.season, r.season_phase, r.row_pos): r for r in silver.typed_stat_lines(src).collect()}
    for raw in src.collect():
        row = got[(raw.season, raw.season_phase, raw.row_pos)]
        assert row.RK == to_count(raw.RK) and row.GP == to_count(raw.GP) and row.TD3 == to_count(raw.TD3)
        assert row.PTS == to_measure(raw.PTS) and row.FG3_PCT == to_measure(raw.FG3_PCT)


def test_salary_quantiles_respect_rank_bound(spark, sample_dir):
    src = SourceTables(spark, sample_dir).salaries
    amounts = {}
    for r in src.collect():
        if r.NAME == "NAME" or r.SALARY is None:
            continue
        try:
            v = Decimal(r.SALARY.replace("$", "").replace(",", "").strip()).quantize(Decimal(1), ROUND_HALF_UP)
        except InvalidOperation:
            continue
        first, second = r.season.split("-")
        amounts.setdefault(f"{first}_{second[-2:]}", []).append(v)
    got = reports.salary_quantiles_by_season(src).collect()
    assert {r.season for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.season])
        n = len(values)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - math.ceil(q * n)) <= 0.01 * n + 1e-9 for rank in ranks)
