"""The additive model on eight training rows solved in exact fractions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelrank.operators.effects import FIXED_PENALTIES, fit_effects
from reelrank.operators.evaluation import rmse_summary

Y2001, Y2002 = 991353600, 1022889600
ITEMS = {1: ("One (1995)", "A", 1995), 2: ("Two (2001)", "A", 2001), 3: ("Three (1995)", "B", 1995)}
TRAIN = [(1, 1, 5.0, Y2001), (1, 2, 4.0, Y2001), (2, 1, 4.0, Y2002), (2, 2, 2.0, Y2001),
         (2, 3, 2.0, Y2001), (3, 1, 3.5, Y2001), (3, 2, 3.0, Y2002), (3, 3, 0.5, Y2002)]
TEST = [(1, 3, 3.0, Y2002), (3, 2, 2.5, Y2001)]


def _rows(spark, rows):
    out = []
    for u, i, r, t in rows:
        title, genres, ry = ITEMS[i]
        year = 2001 if t == Y2001 else 2002
        out.append((u, i, r, t, genres, year - ry))
    return spark.createDataFrame(out, "user_id bigint, item_id bigint, rating double, rated_at bigint, genres string, year_diff int")


def _effects(model, stage, key):
    return {r[key]: r["effect"] for r in model.effects[stage].collect()}


def _check(spark, penalties, items, users, genres, times, preds, rmse):
    model = fit_effects(_rows(spark, TRAIN), penalties)
    assert model.mu == 3.0
    for got, want in [(_effects(model, "item", "item_id"), items), (_effects(model, "user", "user_id"), users),
                      (_effects(model, "genre", "genres"), genres), (_effects(model, "time", "year_diff"), times)]:
        assert set(got) == set(want)
        for k, v in want.items():
            assert math.isclose(got[k], v, abs_tol=1e-6), (k, got[k], v)
    scored = model.predict(_rows(spark, TEST)).orderBy("user_id")
    assert [round(r.pred, 6) for r in scored.collect()] == preds
    assert math.isclose(rmse_summary(scored).collect()[0]["rmse"], rmse, abs_tol=1e-6)


def test_unpenalized_golden_case(spark):
    _check(spark, (0, 0, 0, 0),
           {1: 7 / 6, 2: 0.0, 3: -1.75}, {1: 0.916667, 2: -0.138889, 3: -0.472222},
           {"A": -0.101852, "B": 0.305556}, {0: -0.287037, 1: 0.574074, 6: 0.169753, 7: -0.254630},
           [2.217593, 2.138889], 0.609329)


def test_penalized_golden_case(spark):
    _check(spark, FIXED_PENALTIES,
           {1: 0.7, 2: 0.0, 3: -0.875}, {1: 0.317241, 2: -0.1, 3: -0.221212},
           {"A": 0.140794, "B": -0.238131}, {0: -0.001459, 1: 0.000236, 6: 0.002727, 7: -0.002650},
           [2.201460, 2.918123], 0.637375)


def test_unseen_age_gives_null_prediction_and_rmse(spark):
    model = fit_effects(_rows(spark, TRAIN), (0, 0, 0, 0))
    odd = _rows(spark, TEST).withColumn("year_diff", F.when(F.col("user_id") == 1, F.lit(99)).otherwise(F.col("year_diff")))
    summary = rmse_summary(model.predict(odd)).collect()[0]
    assert summary["n"] == 2 and summary["n_unscored"] == 1 and summary["rmse"] is None


def test_null_keys_form_their_own_group(spark):
    rows = spark.createDataFrame(
        [(1, 1, 4.0, 1, None, None), (2, 1, 2.0, 1, None, None), (1, 2, 3.0, 1, "A", 5)],
        "user_id bigint, item_id bigint, rating double, rated_at bigint, genres string, year_diff int",
    )
    model = fit_effects(rows, (0, 0, 0, 0))
    genres = _effects(model, "genre", "genres")
    assert None in genres and "A" in genres
    scored = model.predict(rows).collect()
    assert all(r.pred is not None for r in scored)


def test_unseen_key_can_count_as_zero(spark):
    model = fit_effects(_rows(spark, TRAIN), (0, 0, 0, 0))
    odd = _rows(spark, TEST).withColumn("year_diff", F.lit(99))
    preds = [r.pred for r in model.predict(odd, on_unseen="zero").collect()]
    assert all(p is not None for p in preds)
