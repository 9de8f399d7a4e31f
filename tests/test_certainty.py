"""Intervals of gains against drawing users with replacement one by one."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from reelrank.operators import certainty
from reelrank.plans import jobs


def test_intervals_equal_drawing_users_again(spark):
    rng = np.random.default_rng(8)
    users = np.repeat(np.arange(150), rng.integers(1, 40, 150))
    first = rng.gamma(1.0, 1.0, len(users)) * (1 + users % 5)
    second = first * rng.uniform(0.5, 1.2, len(users))
    rows = [(int(u), float(a), float(b)) for u, a, b in zip(users, first, second, strict=True)]
    schema = "user_id long, base double, model double"
    (found,) = certainty.gain_intervals(spark.createDataFrame(rows, schema), [("base", "model")]).collect()
    (again,) = certainty.gain_intervals(spark.createDataFrame(rows[::-1], schema).repartition(5), [("base", "model")]).collect()
    sums = np.stack([np.bincount(users, errors) for errors in (first, second)])
    drawn = sums[:, rng.integers(0, 150, (20_000, 150))].sum(axis=2)
    low, high = np.percentile(100 * (1 - np.sqrt(drawn[1] / drawn[0])), [2.5, 97.5])
    assert found == again
    assert abs(found.low - low) < 0.1 * (high - low) and abs(found.high - high) < 0.1 * (high - low)
    (nothing,) = certainty.gain_intervals(spark.createDataFrame([], schema), [("base", "model")]).collect()
    assert tuple(nothing) == ("model", None, None)


def test_every_improvement_has_an_interval(spark):
    source = data_dir("sf0.001")
    found = {row.step: row for row in jobs.leaderboard_gain_certainty(spark, source).collect()}
    board = {row.step: row for row in jobs.model_leaderboard(spark, source).collect()}
    assert sorted(found) == [2, 3, 4, 5, 6, 8, 9, 10, 11]
    for step, row in found.items():
        assert row.improvement == pytest.approx(board[step].improvement) if row.improvement is not None else row.low is None
        assert row.improvement is None or row.low <= row.improvement <= row.high
