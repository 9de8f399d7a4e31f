"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelrank.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_raters_within_bounds(spark, scale):
    source = data_dir(scale)
    facts = jobs.build_rating_facts(spark, source)
    exact = facts.groupBy("item_id").agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    est = jobs.approx_distinct_raters_per_item(spark, source)
    joined = exact.join(est, "item_id")
    assert joined.count() == exact.count() == est.count()
    assert joined.filter(F.col("n") != F.col("n_ratings")).count() == 0
    err = F.abs(F.col("est_users") - F.col("exact")) / F.col("exact")
    total = joined.count()
    assert joined.filter(err > 0.15).count() == 0
    assert joined.filter(err > 0.05).count() <= 0.05 * total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_lie_within_one_percent_of_rank(spark, scale):
    source = data_dir(scale)
    facts = jobs.build_rating_facts(spark, source)
    got = {r.genres: r for r in jobs.approx_rating_quantiles_by_genre(spark, source).collect()}
    ratings = facts.groupBy("genres").agg(F.sort_array(F.collect_list("rating")).alias("r")).collect()
    for row in ratings:
        values, n = row.r, len(row.r)
        summary = got[row.genres]
        assert summary.n == n
        for q, v in ((0.5, summary.p50), (0.9, summary.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (row.genres, q, v)
            # positions counted from 1; one position of slack covers counting from 0
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            assert any(lo <= p <= hi for p in positions), (row.genres, q, v, positions, n)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_heavy_items_bounds(spark, scale):
    source = data_dir(scale)
    facts = jobs.build_rating_facts(spark, source)
    total = facts.count()
    exact = {r.item_id: r["count"] for r in facts.groupBy("item_id").count().collect()}
    heavy = {r.item_id: r.est_n for r in jobs.approx_heavy_items(spark, source).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * total} <= set(heavy)
    assert all(exact[i] >= 0.009 * total for i in heavy)
    assert all(abs(heavy[i] - exact[i]) <= 0.001 * total for i in heavy)
