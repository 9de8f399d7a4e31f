"""Live errors, sudden changes and the dense core against plain loops over small tables."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest

from reelrank.operators.dense_core import dense_core
from reelrank.operators.rating_shifts import rating_shifts

DAY = 86400
PENALTIES = (2.0, 5.25, 4.0, 0.0)


def day_of(seconds: int) -> datetime.date:
    return datetime.datetime.fromtimestamp(seconds, datetime.UTC).date()


def segment_cost(ratings: list[tuple[int, float]], first: int, last: int) -> float:
    """Cost of the days ``first`` to ``last`` of a movie, by definition."""
    span = max(d for d, _ in ratings) - min(d for d, _ in ratings) + 1

    def deviations(stars: list[float]) -> float:
        return sum((s - sum(stars) / len(stars)) ** 2 for s in stars)

    stars = [s for d, s in ratings if first <= d <= last]
    cost = 3 * math.log(span)
    if stars:
        cost -= 2 * len(stars) * math.log(len(stars) / (last - first + 1))
        variance = deviations([s for _, s in ratings]) / len(ratings)
        cost += deviations(stars) / variance if variance else 0
    return cost


def test_shifts_have_the_lowest_cost_of_all_cuts(spark):
    choose = random.Random(5)
    movies = {1: [(7, 3.5)], 2: [(3, 4.0)] * 5 + [(30, 4.0)]}
    for item in range(3, 12):
        movies[item] = [(choose.randrange(40), choose.randrange(1, 11) / 2) for _ in range(choose.randint(2, 30))]
        movies[item] += [(choose.randrange(15, 18), 0.5) for _ in range(choose.choice([0, 40]))]
    rows = [(item, day * DAY + choose.randrange(DAY), stars) for item, ratings in movies.items() for day, stars in ratings]
    found = defaultdict(list)
    for r in rating_shifts(spark.createDataFrame(rows, "item_id long, rated_at long, rating double")).collect():
        found[r.item_id].append(((r.first_day - datetime.date(1970, 1, 1)).days, (r.last_day - datetime.date(1970, 1, 1)).days, r.n, r.mean_rating))
    assert set(found) == set(movies)
    for item, ratings in movies.items():
        segments = sorted(found[item])
        first, last = min(ratings)[0], max(ratings)[0]
        assert [s[0] for s in segments] == [first, *(s[1] + 1 for s in segments[:-1])] and segments[-1][1] == last
        lowest = {first - 1: 0.0}
        for end in range(first, last + 1):
            lowest[end] = min(lowest[begin - 1] + segment_cost(ratings, begin, end) for begin in range(first, end + 1))
        assert sum(segment_cost(ratings, a, b) for a, b, *_ in segments) == pytest.approx(lowest[last], abs=1e-6)
        for a, b, n, mean in segments:
            stars = [s for d, s in ratings if a <= d <= b]
            assert n == len(stars) and mean == (pytest.approx(sum(stars) / n) if n else None)


def test_a_burst_is_found_and_a_steady_movie_stays_whole(spark):
    steady = [(1, day * DAY, 3.0 + day % 2) for day in range(200)]
    burst = [(2, day * DAY + k, 3.0 + k % 2) for day in range(200) for k in range(30 if 100 <= day < 110 else 2)]
    got = rating_shifts(spark.createDataFrame(steady + burst, "item_id long, rated_at long, rating double")).collect()
    assert sorted((r.item_id, r.n) for r in got) == [(1, 200), (2, 180), (2, 200), (2, 300)]


def test_dense_core_is_what_removing_one_by_one_leaves(spark):
    choose = random.Random(6)
    rows = [(min(choose.randrange(60), choose.randrange(60)), min(choose.randrange(40), choose.randrange(40)), at, 3.0) for at in range(700)]
    rows += [(70, item, at, 1.0) for item in range(2) for at in range(9)]  # Repeats don't make partners.
    left = set(rows)
    while True:
        partners = defaultdict(set)
        for user, item, *_ in left:
            partners["user", user].add(item)
            partners["item", item].add(user)
        few = {r for r in left if min(len(partners["user", r[0]]), len(partners["item", r[1]])) < 8}
        if not few:
            break
        left -= few
    facts = spark.createDataFrame(rows, "user_id long, item_id long, rated_at long, rating double")
    core = dense_core(facts, partners=8)
    assert 0 < len(left) < len(rows)
    assert sorted(tuple(r) for r in core.collect()) == sorted(left)
    assert dense_core(core, partners=8).count() == len(left)
    assert dense_core(facts, partners=100).count() == 0
