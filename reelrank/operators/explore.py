"""Exploration tables: per-key statistics, histograms, rankings and the age trend.

Charts of the analysis are produced as the small tables behind them.  All
inputs are aggregated first, so the windows here run over per-key tables
(movies, genre strings, ages), never over the rating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.student_t import t_quantile

RANK_DECIMALS = 9


def key_stats(rows: DataFrame, key: str) -> DataFrame:
    """(key, n, mean_rating) per key; a null key is a group of its own."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


def histogram(values: DataFrame, value_col: str = "x", bins: int = 30) -> DataFrame:
    """Equal-width histogram with bins centred on multiples of the width.

    w = (max - min) / (bins - 1); x falls in bin ceil(x / w - 0.5), covering
    ((b - 0.5) w, (b + 0.5) w].  Every bin from the lowest to the highest
    occupied one is returned, empty ones with count 0.  A constant column
    gives one bin 0 with lower = upper = the value.  Nulls are left out.
    The range is two scalars, so it is computed first and used as literals.
    """
    spark = values.sparkSession
    vals = values.select(F.col(value_col).alias("x")).filter(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).collect()[0]
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(lo)).alias("upper"), "count"
        )
    w = (hi - lo) / float(bins - 1)

    def bin_of(v: Column) -> Column:
        return F.ceil(v / F.lit(w) - F.lit(0.5)).cast("int")

    counted = vals.groupBy(bin_of(F.col("x")).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1).select(F.explode(F.sequence(bin_of(F.lit(lo)), bin_of(F.lit(hi)))).alias("bin"))
    out = all_bins.join(counted, "bin", "left")
    return out.select(
        "bin",
        ((F.col("bin") - F.lit(0.5)) * F.lit(w)).alias("lower"),
        ((F.col("bin") + F.lit(0.5)) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def log10_counts(rows: DataFrame, key: str) -> DataFrame:
    """x = log10(number of rows) per key."""
    return rows.groupBy(key).agg(F.log10(F.count(F.lit(1)).cast("double")).alias("x"))


def key_means(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.avg("rating").alias("x"))


def rank_with_ties(df: DataFrame, value: Column | str, k: int, descending: bool = True,
                   decimals: int | None = RANK_DECIMALS) -> DataFrame:
    """Rows whose rank (1 + rows strictly better) is at most ``k``, ties kept.

    Intended for per-key tables; Spark limits each partition to the top ranks
    before the window's single exchange.
    """
    v = F.col(value) if isinstance(value, str) else value
    if decimals is not None:
        v = F.round(v, decimals)
    order = v.desc() if descending else v.asc()
    ranked = df.withColumn("rank", F.rank().over(Window.orderBy(order)))
    return ranked.filter(F.col("rank") <= k)


def item_attributes(facts: DataFrame) -> DataFrame:
    """Genre string and release year per rated movie, with its number of ratings.

    Every fact row of a movie carries the same catalog values, so grouping by
    them too gives one row for each movie, by hash aggregation.
    """
    return facts.groupBy("item_id", "genres", "release_year").agg(F.count(F.lit(1)).alias("n_ratings"))


#: Genre strings that name no genre.
NO_GENRES = ("", "(no genres listed)")


def taste_profile(scored: DataFrame, penalty: float) -> DataFrame:
    """How much more each user likes each single genre than expected.

    ``scored`` has user_id, genres and ``residual``.  A rating counts fully
    for every name in its genre string; the sum is shrunk like an effect.
    """
    names = F.array_remove(F.array_distinct(F.split("genres", r"\|")), "")
    single = scored.filter(~F.col("genres").isin(*NO_GENRES)).select("user_id", F.explode(names).alias("genre"), "residual")
    n = F.count(F.lit(1))
    return single.groupBy("user_id", "genre").agg(n.alias("n"), (F.sum("residual") / (n + F.lit(penalty))).alias("taste"))


def linear_trend(points: DataFrame, x: str = "year_diff", y: str = "mean_rating",
                 level: float = 0.95) -> DataFrame:
    """Ordinary least squares of y on x, one row per point with its band.

    Each point counts once.  se_fit = s * sqrt(1/k + (x - mean x)^2 / Sxx)
    with s^2 = RSS / (k - 2); the band is fitted +/- t(df) * se_fit.  The fit
    is a handful of scalars, and the t quantile one more for the fit's
    degrees of freedom; they are computed once and used as literals.
    """
    pts = points.filter(F.col(x).isNotNull()).select(F.col(x), F.col(y))
    xd, yd = F.col(x).cast("double"), F.col(y)
    slope, intercept, k, sxx, avgx = pts.agg(
        F.regr_slope(yd, xd), F.regr_intercept(yd, xd), F.regr_count(yd, xd), F.regr_sxx(yd, xd), F.regr_avgx(yd, xd)
    ).collect()[0]
    k = int(k or 0)
    df_resid = k - 2
    fitted = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * xd
    with_fit = pts.withColumn("fitted", fitted)
    se = F.lit(None).cast("double")
    tq = None
    if k >= 3:
        rss = with_fit.agg(F.sum((F.col(y) - F.col("fitted")) * (F.col(y) - F.col("fitted")))).collect()[0][0]
        s = (rss / df_resid) ** 0.5
        tq = t_quantile(0.5 + level / 2.0, df_resid)
        se = F.lit(s) * F.sqrt(F.lit(1.0 / k) + (xd - F.lit(avgx)) * (xd - F.lit(avgx)) / F.lit(sxx))
    t_lit = F.lit(tq).cast("double")
    return with_fit.select(
        F.col(x),
        F.col(y),
        "fitted",
        se.alias("se_fit"),
        (F.col("fitted") - t_lit * se).alias("lower"),
        (F.col("fitted") + t_lit * se).alias("upper"),
        F.lit(df_resid).cast("bigint").alias("df"),
        F.lit(slope).cast("double").alias("slope"),
        F.lit(intercept).cast("double").alias("intercept"),
    ).orderBy(x)
