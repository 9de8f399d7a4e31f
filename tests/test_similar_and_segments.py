"""Similar movies, taste segments and the hits of recommendations, each against a plain computation."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from reelrank.operators import segments
from reelrank.operators.effects import fit_effects
from reelrank.operators.explore import item_attributes
from reelrank.operators.recommend import recommendation_quality


def test_segments_lie_on_the_nearer_side_at_every_split(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(5)]
    rows = [(user, f"g{k}", rng.gauss(middles[user % 5][k], 0.4)) for user in range(400) for k in range(4) if (user + k) % 7]
    points = segments.taste_points(spark.createDataFrame(rows, "user_id long, genre string, taste double"))
    place = {row.user_id: row.point for row in points.collect()}
    assert all(place[user][int(genre[1])] == taste for user, genre, taste in rows)
    found = {row.user_id: row for row in segments.taste_segments(points).collect()}
    assert found.keys() == place.keys() and len({row.segment for row in found.values()}) == 8

    def mean(prefix):
        inside = [place[user] for user, row in found.items() if row.segment.startswith(prefix)]
        return [sum(x) / len(inside) for x in zip(*inside, strict=True)]

    names = {row.segment for row in found.values()}
    for above in {name[:k] for name in names for k in range(len(name))}:
        sides = [mean(above + side) for side in "01"]
        users = [(place[user], int(row.segment[len(above)])) for user, row in found.items() if row.segment.startswith(above)]
        nearer = sum(math.dist(point, sides[side]) <= math.dist(point, sides[1 - side]) for point, side in users)
        assert nearer >= 0.95 * len(users)
    assert all(row.distance == pytest.approx(math.dist(place[user], mean(row.segment))) for user, row in found.items())


def test_segments_of_few_different_points(spark):
    schema = "user_id long, genre string, taste double"
    assert segments.taste_segments(segments.taste_points(spark.createDataFrame([], schema))).count() == 0
    rows = [(user, "a", float(user % 3)) for user in range(30)]
    found = segments.taste_segments(segments.taste_points(spark.createDataFrame(rows, schema))).collect()
    by_taste = {(row.user_id % 3, row.segment) for row in found}
    assert len(by_taste) == 3 and len({segment for _, segment in by_taste}) == 3 and all(row.distance < 1e-9 for row in found)
    alike = segments.taste_segments(segments.taste_points(spark.createDataFrame([(1, "a", 0.1), (2, "a", 0.1)], schema))).collect()
    assert [row.segment for row in alike] == ["", ""]


def test_hits_of_recommendations_by_hand(spark):
    """Movies 1 to 4 are popular; the model likes 1 best and 4 least, the counts say 4, 3, 2, 1."""
    schema = "user_id long, item_id long, genres string, release_year int, year_diff int, rating double"
    many = [(100 + u, item, "g", 2000, 21, 5.5 - item) for item in (1, 2, 3, 4) for u in range(item + 2)]
    development = spark.createDataFrame([*many, (1, 1, "g", 2000, 21, 3.0), (2, 4, "g", 2000, 21, 3.0)], schema)
    # User 1 goes on to rate 2 and an unpopular movie, user 2 rates 3 and once more 4.
    validation = spark.createDataFrame([(u, i, "g", 2000, 21, 3.0) for u, i in ((1, 2), (1, 9), (2, 3), (2, 4))], schema)
    model, attributes = fit_effects(development), item_attributes(development)
    found = recommendation_quality(development, validation, model, attributes, popular_min=2, year=2021, top_n=1).collect()
    rows = {row.method: tuple(row)[1:] for row in found}
    assert rows == {"model": (2, 2, 3, 1, 0.5, 1 / 3, 2), "popular": (2, 2, 3, 1, 0.5, 1 / 3, 2)}
    nobody = recommendation_quality(development, validation.where(F.lit(False)), model, attributes, 2).collect()
    assert {tuple(row)[1:] for row in nobody} == {(0, 0, 0, 0, None, None, 0)}
