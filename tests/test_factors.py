"""The factor model against dense algebra; recommendations against scoring every pair."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import factorization
from reelrank.operators.effects import fit_effects
from reelrank.operators.joins import materialize
from reelrank.operators.recommend import item_scores

BIG = 3_000_000_000  # ids beyond 32 bits


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up ratings with two opposite tastes; every user has rated movie 0."""
    choose = random.Random(6)
    rows = []
    for user in range(60):
        for item in {0, *choose.sample(range(1, 30), 14)}:
            liked = (user + item) % 2 == 0
            rows.append((BIG + user, BIG + item, float(choose.choice([4.0, 4.5, 5.0] if liked else [1.0, 2.0, 2.5])), f"g{item % 3}", item % 5))
    schema = "user_id long, item_id long, rating double, genres string, year_diff int"
    facts = spark.createDataFrame(rows, schema).withColumn("release_year", 2021 - F.col("year_diff")).cache()
    model = fit_effects(facts)
    return facts, model, factorization.fit_factors(model, facts)


def test_a_vector_solves_its_least_squares_problem(rated):
    facts, model, factors = rated
    items = {r.item_id: np.array(r.vector) for r in factors.items.collect()}
    left = {}
    for r in factorization.residuals(model, facts).collect():
        left.setdefault(r.user_id, []).append((items[r.item_id], r.residual))
    for user in factors.users.collect():
        v, r = (np.array(x) for x in zip(*left[user.user_id]))
        want = np.linalg.solve(v.T @ v + factorization.SHRINK * len(v) * np.eye(factorization.RANK), v.T @ r)
        assert np.allclose(user.vector, want, atol=1e-8)


def test_factors_explain_taste(rated):
    facts, model, factors = rated
    errors = {r.model: r.rmse for r in factorization.factor_rmse(model, factors, facts).collect()}
    assert errors["additive + factors"] < 0.6 * errors["additive"]


@pytest.mark.parametrize("block", [4, 20_000])
def test_recommendations_equal_scoring_every_pair(rated, monkeypatch, block):
    facts, model, factors = rated
    monkeypatch.setattr(factorization, "BLOCK_ITEMS", block)
    movies = facts.select("item_id", "genres", "release_year").distinct()
    scores = item_scores(model, movies, 2021)
    got = factorization.recommend_with_factors(model, factors, scores, facts, 3).collect()
    seen = {(r.user_id, r.item_id) for r in facts.collect()}
    u, v = ({r[0]: np.array(r.vector) for r in side.collect()} for side in (factors.users, factors.items))
    want = {}
    for user in model.effects["user"].collect():
        pred = {
            s.item_id: min(5.0, max(0.5, model.mu + user.effect + s.s + u[user.user_id] @ v[s.item_id]))
            for s in scores.collect() if (user.user_id, s.item_id) not in seen
        }
        for item, p in pred.items():
            rank = 1 + sum(round(q, 9) > round(p, 9) for q in pred.values())
            if rank <= 3:
                want[user.user_id, item] = (round(p, 6), rank)
    assert {(r.user_id, r.item_id): (round(r.pred, 6), r.rank) for r in got} == want


def test_scoring_many_movies_takes_little_memory():
    """Scores are held for a few users at a time, however many movies there are."""
    vector = np.full(factorization.RANK, 0.1)
    block = pd.DataFrame({"item_id": range(5000), "s": np.linspace(0, 0.1, 5000), "vector": [vector] * 5000})
    users = pd.DataFrame({"user_id": range(1000), "b_user": np.linspace(-1, 1, 1000), "vector": [vector] * 1000, "rated": [[4999]] * 1000})
    tracemalloc.start()
    best = pd.concat(factorization._block_scorer(3.5, block, 0, 10)(iter([users])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 10_000 and set(best["item_id"]) == set(range(4989, 4999))
    assert peak < 100e6


def test_the_ratings_of_a_user_lie_together(rated, monkeypatch):
    """Else every task has sums of nearly all users, and each round moves them all."""
    facts, model, _ = rated
    stored = []

    def keep(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(factorization, "materialize", keep)
    factorization.fit_factors(model, facts.repartition(8), rounds=0)
    places = stored[0].select("user_id", F.input_file_name()).distinct()
    assert places.count() == facts.select("user_id").distinct().count()
