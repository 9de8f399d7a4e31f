"""Exact stratified holdouts: counts, independence of partitioning, coverage."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.selection import at_or_below_cutoff, kth_smallest_cutoffs
from reelrank.operators.split import exact_sample, holdout_quota, stratified_holdout, train_test_split, validation_split

SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at bigint"


def _ratings(spark, n=3000, values=None):
    rows = []
    for i in range(n):
        rating = values[i % len(values)] if values else 0.5 * (1 + (i * 7919) % 10)
        rows.append((i % 97, (i * 31) % 53, rating, 1_000_000 + i))
    return spark.createDataFrame(rows, SCHEMA)


def test_quota_is_exact_in_rational_arithmetic():
    assert holdout_quota(100, 0.07) == 7
    assert holdout_quota(101, 0.1) == 11
    assert holdout_quota(10, 0.2) == 2
    assert holdout_quota(0, 0.1) == 0
    assert holdout_quota(7, Fraction(1, 3)) == 3


def test_holdout_matches_brute_force_window_and_ignores_partitioning(spark):
    df = _ratings(spark)
    marked = stratified_holdout(df, 0.1, 1).select("user_id", "item_id", "rated_at", "stratum", "holdout")
    again = stratified_holdout(df.repartition(13, "rating"), 0.1, 1).select(
        "user_id", "item_id", "rated_at", "stratum", "holdout"
    )
    assert sorted(marked.collect()) == sorted(again.collect())
    text = F.concat_ws(":", F.lit("1"), "user_id", "item_id", "rated_at")
    w = Window.partitionBy("stratum").orderBy(F.md5(text), text)
    brute = (
        marked.withColumn("rn", F.row_number().over(w))
        .withColumn("m", F.count(F.lit(1)).over(Window.partitionBy("stratum")))
        .withColumn("expect", F.col("rn") <= F.ceil(F.col("m") / 10))
    )
    assert brute.filter(F.col("expect") != F.col("holdout")).count() == 0
    counts = {r.stratum: (r.m, r.h) for r in marked.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("m"), F.count_if("holdout").alias("h")).collect()}
    assert all(h == math.ceil(m / 10) for m, h in counts.values())


def test_deep_prefix_refinement_finds_the_same_cutoffs(spark):
    df = _ratings(spark, 2000).withColumn("_key_text", F.concat_ws(":", F.lit("5"), "user_id", "item_id", "rated_at"))
    df = df.withColumn("_digest", F.md5("_key_text")).withColumn("g", F.lit(1))
    shallow = kth_smallest_cutoffs(df, "g", {1: 777})
    deep = kth_smallest_cutoffs(df, "g", {1: 777}, max_ranked_rows=3)
    assert shallow == deep
    flag = at_or_below_cutoff("g", deep, "_digest", "_key_text")
    assert df.filter(flag).count() == 777


def test_equal_ratings_make_one_stratum(spark):
    marked = stratified_holdout(_ratings(spark, 200, [3.0]), 0.1, 1)
    assert {r.stratum for r in marked.select("stratum").distinct().collect()} == {1}
    assert marked.filter("holdout").count() == 20


def test_validation_split_returns_uncovered_rows_and_test_split_drops_them(spark):
    rows = [(1, 1, 4.0, 1), (1, 2, 3.0, 2), (2, 1, 5.0, 3), (2, 2, 2.0, 4), (3, 3, 1.0, 5)]
    rows += [(u, i, 0.5 * (1 + (u + i) % 10), 100 + u * 50 + i) for u in range(4, 30) for i in range(1, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    for split, held, other in ((validation_split(df, 0.5, 1), "validation", "development"),
                               (train_test_split(df, 0.5, 2), "test", "dropped")):
        labels = {(r.user_id, r.item_id, r.rated_at): r.split for r in split.collect()}
        assert len(labels) == df.count()
        # user 3 and item 3 have one row only: it can never be covered
        assert labels[(3, 3, 5)] in ("development", "train", "dropped")
        kept = split.filter(F.col("split").isin("development", "train"))
        held_rows = split.filter(F.col("split") == held)
        assert held_rows.join(kept.select("user_id").distinct(), "user_id", "left_anti").count() == 0
        assert held_rows.join(kept.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_exact_sample_size_and_no_repeats(spark):
    df = _ratings(spark, 1500)
    sample = exact_sample(df, 321, 4)
    assert sample.count() == 321
    assert sample.select("user_id", "item_id", "rated_at").distinct().count() == 321
    assert exact_sample(df, 5000, 4).count() == 1500


def test_quantiles_from_counts_match_spark_percentile(spark):
    from reelrank.operators.split import QUANTILES, quantiles_from_counts

    for values in ([1.0, 2.0, 3.5, 4.0, 5.0, 5.0], [3.0], [0.5, 5.0], [1.0, 1.0, 1.0, 2.0]):
        df = spark.createDataFrame([(v,) for v in values], "rating double")
        want = df.agg(F.percentile("rating", list(QUANTILES))).collect()[0][0]
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        got = quantiles_from_counts(counts)
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, want)), (values, got, want)
