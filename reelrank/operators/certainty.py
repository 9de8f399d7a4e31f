"""How certain the gains between models are, by resampling the test users.

A gain compares the errors of two models on the same test ratings.  Had other
users come to rate, it would differ.  So the users are drawn again, with
replacement, thousands of times; the spread of the gains is their uncertainty.

Drawing a user k times counts that user's squared errors k times.  Every task
therefore draws the counts of its users for all repeats at once, from a hash of
user and repeat, and adds up the errors: one pass, and the same result whatever
the order of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 2000
#: Both ends of the interval leave this share outside.
OUTSIDE = 0.025
DECIMALS = 9
#: Users times repeats drawn at a time.
DRAWS = 2_000_000

#: Up to which share of all draws a user is drawn 0, 1, 2, ... times: the Poisson distribution with mean 1.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def _times_drawn(users: np.ndarray, repeats: int) -> np.ndarray:
    """How often each user (by a 64-bit hash) is drawn in each repeat."""
    x = users.view(np.uint64)[:, None] + np.arange(1, repeats + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.searchsorted(_DRAWN[:-1], (x >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def gain_intervals(errors: DataFrame, pairs: Sequence[tuple[str, str]], repeats: int = REPEATS) -> DataFrame:
    """95% intervals of the percent gain of one model over another: ``model``, ``low``, ``high``.

    ``errors`` has ``user_id`` and a column of squared errors for each model,
    with a row for each rating; ``pairs`` names two of these columns each,
    the better model's last.  A missing error counts as none, and without
    errors both ends are null.
    """
    names = sorted({name for pair in pairs for name in pair})
    sums = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in names]
    by_user = errors.groupBy("user_id").agg(*sums).select(F.xxhash64("user_id").alias("user"), *names)

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((repeats, len(names)))
        for batch in batches:
            users = batch["user"].to_numpy()
            squares = np.stack([batch[name].to_numpy() for name in names], axis=1)
            step = max(1, DRAWS // repeats)
            for k in range(0, len(users), step):
                totals += _times_drawn(users[k : k + step], repeats).T @ squares[k : k + step]
        yield pa.RecordBatch.from_pydict({"repeat": np.arange(repeats)} | dict(zip(names, totals.T, strict=True)))

    schema = ", ".join(["repeat long", *(f"`{name}` double" for name in names)])
    drawn = by_user.mapInArrow(resample, schema).groupBy("repeat").agg(*[F.sum(name).alias(name) for name in names])
    gains = [
        F.percentile(F.lit(100.0) * (F.lit(1.0) - F.sqrt(F.try_divide(F.col(model), F.col(base)))), [OUTSIDE, 1 - OUTSIDE]).alias(model)
        for base, model in pairs
    ]
    # One row for each pair.
    row = drawn.agg(*gains).first()
    found = [(model, *(round(end, DECIMALS) for end in row[model] or ())) if row[model] else (model, None, None) for _, model in pairs]
    return errors.sparkSession.createDataFrame(found, "model string, low double, high double")
