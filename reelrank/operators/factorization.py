"""A low-rank factor model of what the additive model leaves unexplained.

The additive model gives every user the same movie ranking up to a shift.  A
factor model of its residuals (rating minus additive prediction) adds
user-specific taste: each user and movie gets a vector, and their product is
added to the prediction.  Rows whose user or movie has no vector keep the
additive prediction.

The vectors are fitted by alternating least squares.  With one side fixed, a
key's vector solves a small linear system whose coefficients are sums over
its ratings.  The sums come from an ordinary aggregate that is combined before
the shuffle, so a movie with a tenth of all ratings is no heavier than any
other; the systems are then solved in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import clamp
from reelrank.operators.effects import EffectsModel
from reelrank.operators.joins import lookup, materialize

RANK = 6
ROUNDS = 5
SHRINK = 0.15
SEED = 7
RANK_DECIMALS = 9
#: Movies scored at a time, and scores that one task holds at once.
BLOCK_ITEMS = 20_000
BLOCK_SCORES = 1_000_000


@dataclass
class FactorModel:
    """``users`` (user_id, vector) and ``items`` (item_id, vector)."""

    users: DataFrame
    items: DataFrame

    def with_factor_term(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``factor``: the product of the user's and the movie's vector, 0 when either is missing."""
        of_user = self.users.withColumnRenamed("vector", "_u")
        of_item = self.items.withColumnRenamed("vector", "_v")
        both = lookup(lookup(rows, of_user, "user_id"), of_item, "item_id")
        return both.withColumn("factor", F.coalesce(_product("_u", "_v"), F.lit(0.0))).drop("_u", "_v")


def _product(a: str, b: str) -> Column:
    return sum((F.get(a, F.lit(k)) * F.get(b, F.lit(k)) for k in range(1, RANK)), F.get(a, F.lit(0)) * F.get(b, F.lit(0)))


def residuals(model: EffectsModel, rows: DataFrame) -> DataFrame:
    """Rows with ``residual`` = rating - additive prediction (scored rows only)."""
    scored = model.predict(rows.select("user_id", "item_id", "genres", "year_diff", "rating"))
    return scored.filter(F.col("pred").isNotNull()).select(
        "user_id", "item_id", (F.col("rating") - F.col("pred")).alias("residual")
    )


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    upper = np.triu_indices(RANK)
    for sums in batches:
        squares = np.zeros((len(sums), RANK, RANK))
        squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = np.stack(sums["squares"]) if len(sums) else 0
        squares += SHRINK * sums["n"].to_numpy()[:, None, None] * np.eye(RANK)
        products = np.stack(sums["products"]) if len(sums) else np.zeros((0, RANK))
        yield pd.DataFrame({"id": sums["id"], "vector": list(np.linalg.solve(squares, products[:, :, None])[:, :, 0])})


def _fit_side(ratings: DataFrame, fixed: DataFrame, key: str, other: str) -> DataFrame:
    """Vectors of ``key`` that fit the residuals best while those of ``other`` stay as they are."""
    rows = lookup(ratings, fixed, other)
    v = [F.get("vector", F.lit(k)) for k in range(RANK)]
    squares = [F.sum(v[i] * v[j]) for i in range(RANK) for j in range(i, RANK)]
    products = [F.sum(x * F.col("residual")) for x in v]
    sums = rows.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*squares).alias("squares"), F.array(*products).alias("products")
    )
    return materialize(sums.mapInPandas(_solve, "id long, vector array<double>").withColumnRenamed("id", key))


def fit_factors(model: EffectsModel, rows: DataFrame, rounds: int = ROUNDS) -> FactorModel:
    """Fit to the residuals of ``rows``.

    Users come last, so a user's vector never fits that user's own ratings
    worse than no vector at all would, apart from the shrinkage it minimizes.
    """
    # A user's ratings lie together, so that a task's sums hold few users and all tasks' sums little more.
    ratings = materialize(residuals(model, rows).hint("rebalance", F.col("user_id")))
    # Start from small pseudo-random vectors made from the ids, the same in every run.
    start = [(F.pmod(F.xxhash64("item_id", F.lit(SEED + k)), F.lit(2001)) - 1000) / F.lit(5000.0) for k in range(RANK)]
    items = materialize(ratings.select("item_id").distinct().withColumn("vector", F.array(*start)))
    users = _fit_side(ratings, items, "user_id", "item_id")
    for _ in range(rounds):
        items = _fit_side(ratings, users, "item_id", "user_id")
        users = _fit_side(ratings, items, "user_id", "item_id")
    return FactorModel(users, items)


def factor_rmse(model: EffectsModel, factors: FactorModel, test: DataFrame) -> DataFrame:
    """Test error of the additive model alone and with the factor term, unclamped and clamped.

    The errors are over the rows the additive model can score; ``n_unscored``
    counts the others, so the two models are compared on the same rows.
    """
    scored = factors.with_factor_term(model.predict(test.select("user_id", "item_id", "genres", "year_diff", "rating")))
    combined = F.col("pred") + F.col("factor")
    parts = []
    for name, pred in (("additive", F.col("pred")), ("additive + factors", combined)):
        err = pred - F.col("rating")
        cerr = clamp(pred) - F.col("rating")
        parts.append(scored.agg(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(pred.isNull()).alias("n_unscored"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sqrt(F.avg(cerr * cerr)).alias("rmse_clamped"),
        ))
    return parts[0].unionByName(parts[1])


def recommend_with_factors(model: EffectsModel, factors: FactorModel, item_scores: DataFrame, facts: DataFrame,
                           top_n: int) -> DataFrame:
    """The best movies for every user by additive model plus factor term, ties kept.

    ``item_scores`` (item_id, s) lists the candidates, all of which compete
    for every user except those the user has rated.  Users are scored in
    batches against blocks of candidates; a block's best rows are a superset
    of its share in the result, so only those leave the task.
    """
    numbered = materialize(
        lookup(item_scores, factors.items, "item_id").withColumn("pos", F.row_number().over(Window.orderBy("item_id")) - 1)
    )
    rated = facts.join(numbered.select("item_id", "pos"), "item_id").groupBy("user_id").agg(F.collect_set("pos").alias("rated"))
    users = model.effects["user"].select("user_id", F.col("effect").alias("b_user"))
    users = materialize(lookup(users.join(rated, "user_id", "left"), factors.users, "user_id"))
    schema = "user_id long, item_id long, pred_additive double, pred double"
    best = facts.sparkSession.createDataFrame([], schema)
    for begin in range(0, numbered.count(), BLOCK_ITEMS):
        block = numbered.where(F.col("pos").between(begin, begin + BLOCK_ITEMS - 1)).orderBy("pos").toPandas()
        best = best.unionByName(users.mapInPandas(_block_scorer(model.mu, block, begin, top_n), schema))
    order = Window.partitionBy("user_id").orderBy(F.round("pred", RANK_DECIMALS).desc())
    return best.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= top_n)


def _vectors(column: pd.Series) -> np.ndarray:
    """A row for each vector; a missing one is 0."""
    return np.array([np.zeros(RANK) if v is None else v for v in column]).reshape(len(column), RANK)


def _block_scorer(mu: float, block: pd.DataFrame, begin: int, top_n: int):
    ids, shared, of_items = block["item_id"].to_numpy(), block["s"].to_numpy(), _vectors(block["vector"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at_once = max(1, BLOCK_SCORES // len(ids))
        for batch in batches:
            for k in range(0, len(batch), at_once):
                users = batch.iloc[k : k + at_once]
                additive = mu + users["b_user"].to_numpy()[:, None] + shared
                pred = np.clip(additive + _vectors(users["vector"]) @ of_items.T, 0.5, 5.0)
                compared = np.round(pred, RANK_DECIMALS)
                for row, rated in enumerate(users["rated"]):
                    if rated is not None:
                        seen = np.asarray(rated) - begin
                        compared[row, seen[(seen >= 0) & (seen < len(ids))]] = -np.inf
                cut = np.partition(compared, -top_n, axis=1)[:, -top_n] if len(ids) > top_n else np.full(len(users), 0.0)
                row, item = np.nonzero((compared >= cut[:, None]) & np.isfinite(compared))
                yield pd.DataFrame({
                    "user_id": users["user_id"].to_numpy()[row], "item_id": ids[item],
                    "pred_additive": np.clip(additive[row, item], 0.5, 5.0), "pred": pred[row, item],
                })

    return score


def rerank_sheets(model: EffectsModel, factors: FactorModel, rows: DataFrame) -> DataFrame:
    """Every scored sheet row with its rank by the additive model, and with the factor term added."""
    scored = factors.with_factor_term(model.predict(rows)).filter(F.col("pred").isNotNull())

    def rank(pred: Column) -> Column:
        return F.rank().over(Window.partitionBy("sheet_id").orderBy(F.round(clamp(pred), RANK_DECIMALS).desc()))

    total = F.col("pred") + F.col("factor")
    return scored.select(
        "sheet_id", "user_id", "item_id", "title", "rating", F.col("pred").alias("base_pred"),
        rank(F.col("pred")).alias("base_rank"), F.col("factor").alias("factor_part"), clamp(total).alias("pred"), rank(total).alias("rank"),
    )
