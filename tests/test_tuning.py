"""The per-key sweep equals refitting and rescoring every penalty."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelrank.operators import effects, tuning
from reelrank.operators.effects import fit_effects
from reelrank.operators.evaluation import rmse_summary
from reelrank.operators.tuning import choose_penalty, penalty_grid, tune

SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at bigint, genres string, year_diff int"


def _data(spark):
    rows = []
    for k in range(600):
        u, i = k % 23, (k * 7) % 17
        genres = None if i == 3 else ("A|B" if i % 2 else "A")
        rows.append((u, i, 0.5 * (1 + (u * 3 + i * 5 + k) % 10), k, genres, (i * 11) % 6))
    df = spark.createDataFrame(rows, SCHEMA)
    return df.filter(F.col("rated_at") % 5 != 0), df.filter(F.col("rated_at") % 5 == 0)


def test_sweep_matches_refitting_each_penalty(spark):
    train, test = _data(spark)
    grids = {"item": [0.0, 1.0, 5.0], "user": [0.0, 2.0, 7.5], "genre": [0.0, 3.0], "time": [0.0, 30.0]}
    result = tune(train, test, grids)
    curves = {(r.stage, r.penalty): r.rmse for r in result.curves.collect()}
    chosen = []
    for stage in ("item", "user", "genre", "time"):
        stages = ("item", "user", "genre", "time")[: len(chosen) + 1]
        for lam in grids[stage]:
            penalties = [*chosen, lam]
            from reelrank.operators.effects import STAGES
            model = fit_effects(train, penalties, STAGES[: len(penalties)])
            rmse = rmse_summary(model.predict(test, stages)).collect()[0]["rmse"]
            assert math.isclose(curves[(stage, lam)], rmse, rel_tol=1e-9), (stage, lam)
        best = min(grids[stage], key=lambda v: (round(curves[(stage, v)], 12), v))
        chosen.append(best)
    assert list(result.tuned_model.penalties) == chosen


def test_choice_prefers_lower_penalty_on_ties_and_skips_nulls(spark):
    curve = spark.createDataFrame([(0.0, None), (1.0, 0.5), (2.0, 0.5), (3.0, 0.6)], "penalty double, rmse double")
    assert choose_penalty(curve) == (1.0, 0.5)
    all_null = spark.createDataFrame([(300.0, None), (310.0, None)], "penalty double, rmse double")
    assert choose_penalty(all_null) == (300.0, None)


def test_grid_is_inclusive_without_drift():
    grid = penalty_grid(0.0, 10.0, 0.25)
    assert len(grid) == 41 and grid[-1] == 10.0 and grid[1] == 0.25
    assert penalty_grid(300.0, 400.0, 10.0) == [300.0 + 10.0 * k for k in range(11)]


def test_larger_penalty_never_grows_an_effect(spark):
    train, _ = _data(spark)
    small = {r.item_id: r.effect for r in fit_effects(train, (0.0, 0, 0, 0)).effects["item"].collect()}
    large = {r.item_id: r.effect for r in fit_effects(train, (10.0, 0, 0, 0)).effects["item"].collect()}
    assert all(abs(large[k]) <= abs(small[k]) + 1e-15 for k in small)


def test_fixed_chain_equals_a_separate_fit(spark):
    from reelrank.operators.effects import STAGE_KEYS

    train, test = _data(spark)
    penalties = (2.0, 5.25, 4.0, 340.0)
    grids = {"item": [0.0, 1.0], "user": [0.0, 2.0], "genre": [0.0], "time": [0.0, 30.0]}
    result = tune(train, test, grids, fixed_penalties=penalties)
    separate = fit_effects(train, penalties)
    for stage, key in STAGE_KEYS.items():
        got = {r[key]: r.effect for r in result.fixed_model.effects[stage].collect()}
        want = {r[key]: r.effect for r in separate.effects[stage].collect()}
        assert set(got) == set(want)
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)
    mu = F.lit(result.mu)
    pred = mu + F.col("bf_item") + F.col("bf_user") + F.col("bf_genre") + F.col("bf_time")
    got = {(r.user_id, r.item_id, r.rated_at): r.p for r in result.test_scored.select(
        "user_id", "item_id", "rated_at", pred.alias("p")).collect()}
    want = {(r.user_id, r.item_id, r.rated_at): r.pred for r in separate.predict(test).collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_fits_store_sums_instead_of_train_rows(spark, monkeypatch):
    """What a fit stores on its way grows with its keys, not with the ratings."""
    rows = spark.range(2000).selectExpr(
        "id % 10 item_id", "id % 7 user_id", "if(id % 10 < 5, 'Drama', null) genres", "cast(id % 3 as int) year_diff", "1.0 + id % 4 rating"
    )
    stored = []

    def count_rows(df):
        stored.append(df.count())
        return df

    for module in (effects, tuning):
        monkeypatch.setattr(module, "materialize", count_rows)
    fit_effects(rows)
    tuning.tune(rows, rows.limit(20))
    assert max(stored) <= 20
