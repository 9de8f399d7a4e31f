"""Parsing and validation of the raw inputs on small made-up rows."""

from __future__ import annotations

import datetime as dt

from conftest import clean_feed
from reelrank.sources.catalog import catalog_rejects, parse_movie_catalog
from reelrank.sources.facts import enrich, keyed_ratings, ratings_from_keys
from reelrank.sources.feed import RATING_LOG_SCHEMA, quarantine_rows, valid_feed_rows
from reelrank.sources.rating_text import parse_rating_lines
from reelrank.sources.sheets import RATING_SHEETS_SCHEMA, parse_rating_sheets, unreadable_sheet_ratings

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2020, 1, 2)


def test_feed_validation_and_collapse(spark):
    rows = [
        (1, 10, 4.0, 1000, T0),
        (1, 10, 4.0, 1000, T0),  # exact redelivery
        (1, 10, 3.0, 1000, T1),  # same key received later: wins
        (1, 10, 5.0, 2000, T0),  # a re-rating at another time: kept
        (2, 10, 2.5, 1000, T0),
        (2, 10, 3.5, 1000, T0),  # same key, same arrival: higher rating wins
        (None, 10, 4.0, 1000, T0),
        (3, 10, float("nan"), 1000, T0),
        (3, 10, 3.3, 1000, T0),
        (3, 10, 6.0, 1000, T0),
        (3, 10, 4.0, 0, T0),
        (3, 10, 4.0, 4102444800, T0),
        (3, 999, 4.0, 1000, T0),  # unknown item is kept
    ]
    feed = spark.createDataFrame(rows, RATING_LOG_SCHEMA)
    clean = {(r.user_id, r.item_id, r.rated_at): r.rating for r in clean_feed(feed).collect()}
    assert clean == {(1, 10, 1000): 3.0, (1, 10, 2000): 5.0, (2, 10, 1000): 3.5, (3, 999, 1000): 4.0}
    reasons = sorted(r.reason for r in quarantine_rows(feed).collect())
    assert reasons == sorted(
        ["missing_user_id", "rating_not_a_star_value", "rating_not_a_star_value", "rating_not_a_star_value",
         "rated_at_out_of_range", "rated_at_out_of_range"]
    )


def test_rating_lines_accept_only_clean_four_field_lines(spark):
    lines = [
        ("f", 1, "﻿7::42::3.5::991353600"),
        ("f", 2, "7::43::4::991353600\r"),
        ("f", 3, " 7 :: 44 :: 4.0 :: 991353600 "),
        ("f", 4, "7\t45\t4.0\t991353600"),
        ("f", 5, "7::46::3,5::991353600"),
        ("f", 6, "7::47::4.0::991353600::web"),
        ("f", 7, "7::48::4.0"),
        ("f", 8, "# comment"),
        ("f", 9, ""),
        ("f", 10, "7::49::NaN::991353600"),
        ("f", 11, "7::50::4.0::991353600000"),
        ("f", 12, "7::42::3.5::991353600"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    ratings, rejects = parse_rating_lines(df)
    got = sorted((r.line_no, r.item_id, r.rating) for r in ratings.collect())
    assert got == [(1, 42, 3.5), (2, 43, 4.0), (3, 44, 4.0), (12, 42, 3.5)]
    assert sorted(r.line_no for r in rejects.collect()) == [4, 5, 6, 7, 8, 9, 10, 11]


def test_catalog_split_into_three_fields_lowest_line_wins(spark):
    lines = [
        (1, "movieId::title::genres"),
        (2, "1::A::B::C"),
        (3, "2::Only title"),
        (4, " 3 :: Spaced (1999) ::Drama "),
        (5, "3::Later duplicate (2005)::Comedy"),
        (6, "::::"),
        (7, "﻿"),
        (8, "4::\"Quoted\" Café 東京 (2001)::(no genres listed)\r"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    cat = {r.item_id: (r.title, r.genres, r.release_year) for r in parse_movie_catalog(df).collect()}
    assert cat == {
        1: ("A", "B::C", None),
        2: ("Only title", "", None),
        3: ("Spaced (1999)", "Drama", 1999),
        4: ('"Quoted" Café 東京 (2001)', "(no genres listed)", 2001),
    }
    assert sorted(r.line_no for r in catalog_rejects(df).collect()) == [1, 6, 7]


def test_facts_prefer_feed_rows_and_keep_unknown_items(spark):
    feed = spark.createDataFrame([(1, 10, 4.0, 978307199, T0)], RATING_LOG_SCHEMA)
    lines = spark.createDataFrame(
        [("f", 1, 1, 10, 2.0, 978307199), ("f", 2, 1, 11, 3.0, 978307200), ("f", 3, 1, 11, 4.5, 978307200)],
        "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double, rated_at bigint",
    )
    catalog = spark.createDataFrame([(10, "Ten (1990)", "Drama", 1990)], "item_id bigint, title string, genres string, release_year int")
    facts = {(r.item_id): r for r in enrich(ratings_from_keys(keyed_ratings(valid_feed_rows(feed), lines)), catalog).collect()}
    assert facts[10].rating == 4.0 and facts[10].rating_year == 2000 and facts[10].year_diff == 10
    assert facts[11].rating == 4.5 and facts[11].title is None and facts[11].year_diff is None
    assert facts[11].rating_year == 2001


def test_sheets_treat_unreadable_ratings_as_unrated(spark):
    rows = [
        ("S1", 1, 10, "Ten", " 4 ", T0),
        ("S1", 2, 11, "ELEVEN  ", "4,5", T0),
        ("S1", 3, 10, "Ten again", "5", T0),  # listed twice: lowest row wins
        ("S1", 4, None, None, None, T0),  # blank row
        ("S1", 5, 12, "Twelve", "five", T0),
        ("S1", 6, 13, "Thirteen", "", T0),
        ("S2", 1, 10, "Ten", "0", T0),
        ("S2", 2, 14, "Fourteen", "3.0", T0),
    ]
    df = spark.createDataFrame(rows, RATING_SHEETS_SCHEMA)
    got = {(r.sheet_id, r.item_id): (r.row_no, r.title, r.rating) for r in parse_rating_sheets(df).collect()}
    assert got == {
        ("S1", 10): (1, "Ten", 4.0),
        ("S1", 11): (2, "ELEVEN  ", None),
        ("S1", 12): (5, "Twelve", None),
        ("S1", 13): (6, "Thirteen", None),
        ("S2", 10): (1, "Ten", None),
        ("S2", 14): (2, "Fourteen", 3.0),
    }
    bad = sorted((r.sheet_id, r.row_no) for r in unreadable_sheet_ratings(df).collect())
    assert bad == [("S1", 2), ("S1", 5), ("S2", 1)]
