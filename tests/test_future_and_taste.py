"""Splits by time and genre tastes, with values worked out by hand."""

from __future__ import annotations

import pytest

from reelrank.operators.explore import taste_profile
from reelrank.operators.split import time_ordered_split


def test_latest_ratings_are_held_out(spark):
    rows = [(1, item, 100 + item) for item in range(1, 12)]  # 11 ratings: the last 2 are candidates
    rows += [(2, 1, 5), (2, 3, 9), (2, 2, 9)]  # same time: the higher movie id is later
    rows += [(3, 1, 7)]  # an only rating is always dropped
    facts = spark.createDataFrame(rows, "user_id long, item_id long, rated_at long").repartition(4)
    got = {(r.user_id, r.item_id): r.split for r in time_ordered_split(facts).collect()}
    held_out = {key: split for key, split in got.items() if split != "development"}
    # Nobody has rated movies 10 and 11 in development.
    assert held_out == {(1, 10): "dropped", (1, 11): "dropped", (2, 3): "validation", (3, 1): "dropped"}
    assert len(got) == len(rows)


def test_taste_counts_each_genre_name_once(spark):
    rows = [
        (1, "Drama|Comedy", 1.0),
        (1, "Drama|Drama|", 0.5),
        (1, "drama", -1.0),
        (1, "(no genres listed)", 9.0),
        (1, "", 9.0),
        (1, None, 9.0),
        (2, "Drama", -2.5),
    ]
    got = taste_profile(spark.createDataFrame(rows, "user_id long, genres string, residual double"), 4.0)
    assert {(r.user_id, r.genre): (r.n, pytest.approx(r.taste)) for r in got.collect()} == {
        (1, "Drama"): (2, 1.5 / 6),
        (1, "Comedy"): (1, 1.0 / 5),
        (1, "drama"): (1, -1.0 / 5),
        (2, "Drama"): (1, -2.5 / 5),
    }
