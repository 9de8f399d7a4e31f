"""Column expressions on small made-up rows, including odd ones."""

from __future__ import annotations

import math


from reelrank.functions import (
    clamp,
    digest_uint32,
    is_star_value,
    parse_integer,
    parse_stars,
    release_year,
    round_to_step,
    seeded_digest,
    strip_line,
    t_quantile,
    utc_year,
)


def test_clamp_keeps_null_and_limits_range(spark):
    df = spark.createDataFrame([(5.3,), (0.2,), (None,), (3.0,)], "x double")
    assert [r[0] for r in df.select(clamp("x")).collect()] == [5.0, 0.5, None, 3.0]


def test_round_half_to_even_on_half_stars(spark):
    df = spark.createDataFrame([(3.25,), (3.75,), (4.1,), (None,)], "x double")
    assert [r[0] for r in df.select(round_to_step("x")).collect()] == [3.0, 4.0, 4.0, None]


def test_release_year_takes_first_four_digit_year_in_parentheses(spark):
    titles = ["2001: Trip (1968) (1999)", "No year", "Short (94)", "Glass: 2001 Edition (2001)", None, "Café (1997)"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(release_year("t")).collect()] == [1968, None, None, 2001, None, 1997]


def test_utc_year_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(978307199,), (978307200,)], "s bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(utc_year("s")).collect()] == [2000, 2001]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parsing_rejects_dirty_numbers(spark):
    texts = ["4", "4.5", "3.", ".5", "4,5", "five", "NaN", "6", "0", "-1", " 4", "", None, "10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    stars = [r[0] for r in df.select(parse_stars("t")).collect()]
    assert stars == [4.0, 4.5, 3.0, 0.5, None, None, None, None, None, None, None, None, None, None]
    ints = [r[0] for r in df.select(parse_integer("t")).collect()]
    assert ints == [4, None, None, None, None, None, None, 6, 0, None, None, None, None, 10]


def test_star_values_exclude_nan_and_off_grid(spark):
    df = spark.createDataFrame([(0.5,), (5.0,), (3.3,), (float("nan"),), (5.5,), (0.0,), (None,)], "x double")
    assert [r[0] for r in df.select(is_star_value("x")).collect()] == [True, True, False, False, False, False, False]


def test_strip_line_removes_one_mark_and_one_return(spark):
    df = spark.createDataFrame([("﻿1::2\r",), ("﻿﻿a\r\r",), ("plain",)], "l string")
    assert [r[0] for r in df.select(strip_line("l")).collect()] == ["1::2", "﻿a\r", "plain"]


def test_seeded_digest_matches_md5_of_key_text(spark):
    df = spark.createDataFrame([(42,)], "k bigint")
    row = df.select(seeded_digest(1, "k").alias("d"), digest_uint32(1, "k").alias("h")).collect()[0]
    assert row["d"] == "a15a53f9499ea49862040e62fd86bcc1"
    assert row["h"] == 2707051513


def test_t_quantiles_match_tables():
    for df, expected in [(1, 12.7062047), (2, 4.3026527), (10, 2.2281389), (30, 2.0422725), (1000, 1.9623391)]:
        assert math.isclose(t_quantile(0.975, df), expected, rel_tol=1e-7)
    assert math.isclose(t_quantile(0.025, 5), -t_quantile(0.975, 5))


def test_hour_start_is_utc_in_any_session_zone(spark):
    import datetime as dt

    from reelrank.streaming.feed_stream import utc_hour_start

    df = spark.createDataFrame([(1_000_000_123,)], "s bigint").selectExpr("timestamp_seconds(s) AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            start = df.select(utc_hour_start("ts").alias("h")).selectExpr("unix_seconds(h)").collect()[0][0]
            assert start == 1_000_000_123 - 1_000_000_123 % 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dt.datetime.fromtimestamp(start, dt.timezone.utc).minute == 0
