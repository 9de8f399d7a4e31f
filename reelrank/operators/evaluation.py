"""Error measures, baselines and the results table.

RMSE follows one rule everywhere: ``n`` rows, ``n_unscored`` of them with a
null prediction, and ``rmse = sqrt(mean((pred - rating)^2))`` that is null
as soon as one row is unscored.  Spark's ``avg`` would silently skip such
rows, so the count is kept beside the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import clamp, round_to_step


def rmse_columns(pred: Column, rating: Column, prefix: str = "") -> list[Column]:
    """Aggregate columns n, n_unscored and rmse for one prediction column."""
    err = pred - rating
    n_unscored = F.count_if(pred.isNull())
    rmse = F.when(n_unscored == 0, F.sqrt(F.avg(err * err)))
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        n_unscored.alias(f"{prefix}n_unscored"),
        rmse.alias(f"{prefix}rmse"),
    ]


def rmse_summary(scored: DataFrame, pred: str = "pred", rating: str = "rating") -> DataFrame:
    """One row: n, n_unscored, rmse."""
    return scored.agg(*rmse_columns(F.col(pred), F.col(rating)))


def clamped_summary(scored: DataFrame, pred: str = "pred") -> DataFrame:
    """Error before and after clamping to 0.5..5, with the unclamped range."""
    p = F.col(pred)
    r = F.col("rating")
    unscored = F.count_if(p.isNull())
    clamped_err = clamp(p) - r
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        unscored.alias("n_unscored"),
        F.min(p).alias("min_pred"),
        F.max(p).alias("max_pred"),
        F.when(unscored == 0, F.sqrt(F.avg((p - r) * (p - r)))).alias("rmse"),
        F.when(unscored == 0, F.sqrt(F.avg(clamped_err * clamped_err))).alias("rmse_clamped"),
    )


def rounded_summary(scored: DataFrame, pred: str = "pred") -> DataFrame:
    """Error after clamping and rounding to half stars (halves to even)."""
    p = F.col(pred)
    unscored = F.count_if(p.isNull())
    err = round_to_step(clamp(p)) - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        unscored.alias("n_unscored"),
        F.when(unscored == 0, F.sqrt(F.avg(err * err))).alias("rmse_rounded"),
    )


# Method labels of the results table, in step order.
LEADERBOARD_METHODS = (
    (1, 1, "Random"),
    (1, 2, "Mean"),
    (1, 3, "Movie Effekt"),
    (1, 4, "Movie + User Effekt"),
    (1, 5, "Movie + User + Genre Effekt"),
    (1, 6, "Movie + User + Genre + Time Effekt"),
    (2, 7, "Movie Effekt Reg"),
    (2, 8, "Movie + User Effekt Reg"),
    (2, 9, "Movie + User + Genre Effekt Reg"),
    (2, 10, "Movie + User + Genre + Time Effekt Reg"),
    (2, 11, "All Reg + Correction"),
)


def leaderboard(step_rmse: DataFrame) -> DataFrame:
    """Label (step, rmse) rows and add the percent gain over the previous step.

    The gain restarts in each block, so the first row of a block has none.
    """
    spark = step_rmse.sparkSession
    labels = spark.createDataFrame(list(LEADERBOARD_METHODS), "block int, step int, method string")
    joined = labels.join(step_rmse, "step", "left")
    prev = F.lag("rmse").over(Window.partitionBy("block").orderBy("step"))
    return joined.select(
        "block",
        "step",
        "method",
        "rmse",
        (F.lit(100.0) * (F.lit(1.0) - F.col("rmse") / prev)).alias("improvement"),
    ).orderBy("step")
