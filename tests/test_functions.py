from pyspark.sql import functions as F

from courtlake.functions.dates import is_readable_long_date, parse_dmy_date, parse_long_date, utc_hour
from courtlake.functions.keys import stable_key
from courtlake.functions.numbers import int_truncated, measure, parse_money, strict_integer
from courtlake.functions.text import (clean_url, name_before_comma, season_from_end_year, season_from_span,
                                      packed_texts, split_player_team, text_after_last_comma, with_unpacked_texts)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_split_player_team(spark):
    names = ["Ann Lee Jr. BOS/NY", "BOS", "Ann Lee ", "Ann  Lee HAR"]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    player, code = split_player_team("Name")
    rows = df.select(player.alias("p"), code.alias("c")).collect()
    assert [(r.p, r.c) for r in rows] == [("Ann Lee Jr.", "BOS"), ("", "BOS"), ("Ann Lee", ""), ("Ann  Lee", "HAR")]


def test_seasons(spark):
    assert one_col(spark, ["2023-2024", "1999-2000"], season_from_span) == ["2023_24", "1999_00"]
    assert one_col(spark, ["2024", "2000", "x", None], season_from_end_year) == ["2023_24", "1999_00", None, None]


def test_name_and_position(spark):
    assert one_col(spark, ["Ann Lee , Reds", "No comma", "A, B, C"], name_before_comma) == ["Ann Lee ", "No comma", "A"]
    assert one_col(spark, ["Ann Lee, PG", "x", "A, B , C "], text_after_last_comma) == ["PG", None, "C"]


def test_clean_url(spark):
    got = one_col(spark, ["//www.example.com/a", "https://www.example.com/a", '\\"//www.x.example/y\\"'], clean_url)
    assert got == ["https://example.com/a", "https://www.example.com/a", "https://x.example/y"]


def test_numbers(spark):
    from decimal import Decimal
    assert one_col(spark, ["$1,250,000.50", "$1,250,000.49", "--", "", None, "$12,345,678,901"], parse_money) == [
        Decimal(1250001), Decimal(1250000), None, None, None, None]
    assert one_col(spark, ["12", "12.7", "-12.7", "--", ""], int_truncated) == [12, 12, -12, None, None]
    assert one_col(spark, ["10.0", "--", "12.35", "99999.9"], measure) == [
        Decimal("10.0"), None, Decimal("12.4"), None]
    assert one_col(spark, ["12", " 7 ", "12.5", ""], strict_integer) == [12, 7, None, None]


def test_dates(spark):
    import datetime as dt
    assert one_col(spark, ["01-10-2000", "TBD", ""], parse_dmy_date) == [dt.date(2000, 10, 1), None, None]
    assert one_col(spark, ["5 March 2021", "15 March 2021", "", "soon", None], parse_long_date) == [
        dt.date(2021, 3, 5), dt.date(2021, 3, 15), None, None, None]
    assert one_col(spark, ["5 March 2021", "31 February 2021", "TBD", "5  March 2021", "5 Mar 2021"],
                   is_readable_long_date) == [True, False, False, False, False]


def test_utc_hour_ignores_session_zone(spark):
    import datetime as dt
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.sql("select timestamp'2025-11-01 10:47:00 UTC' as ts")
        hour = df.select(F.unix_seconds(utc_hour("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert hour == int(dt.datetime(2025, 11, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_stable_key_is_null_aware_and_stable(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(stable_key("x", "y")).collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2]
    again = [r[0] for r in df.repartition(3).select(stable_key("x", "y")).collect()]
    assert sorted(keys) == sorted(again)


def test_packed_texts_come_back_whole(spark):
    # made-up texts with the characters that packing itself uses
    texts = [None, "", "n", "\u0001", "\u0002", "\u0002n", "\u0002m", "\u0002f\u0001", "12.5"]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "x string, y string")
    packed = pairs.select("x", "y", packed_texts("x", "y").alias("p"))
    assert packed.select("p").distinct().count() == len(texts) ** 2
    assert all((r.x, r.y) == (r.a, r.b) for r in with_unpacked_texts(packed, "p", "a", "b").collect())
