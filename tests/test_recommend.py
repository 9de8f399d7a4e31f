"""Recommendations against brute force, with ties at the cut."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.functions.columns import clamp
from reelrank.operators.effects import fit_effects
from reelrank.operators.explore import item_attributes
from reelrank.operators.ranking import dense_rank_distinct
from reelrank.operators.recommend import recommend_existing_users

FACTS = "user_id bigint, item_id bigint, rating double, rated_at bigint, genres string, release_year int, year_diff int"


def _facts(spark):
    rows = []
    for k in range(900):
        u, i = k % 30, (k * 13) % 41
        if (u == 7 and i % 3) or (u < 3 and i >= 20):
            continue
        if u < 3:
            rating = 5.0  # users 0-2 give 5 stars to movies others dislike
        elif i < 20:
            rating = 0.5 + 0.5 * ((u + k) % 2)
        else:
            rating = 3.0 + 0.5 * ((u * 7 + i * 3) % 4)
        rows.append((u, i, rating, k, "G" if i % 2 else None, 1990 + i % 5, 30 + (k % 3)))
    return spark.createDataFrame(rows, FACTS)


def _brute_force(spark, facts, model, popular, top_n, year):
    attrs = item_attributes(facts)
    users = model.effects["user"].select("user_id")
    pairs = users.crossJoin(popular).join(facts.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    rows = pairs.join(attrs, "item_id").withColumn("year_diff", F.lit(year) - F.col("release_year"))
    scored = model.predict(rows.select("user_id", "item_id", "genres", "year_diff"))
    scored = scored.withColumn("pred", clamp("pred")).filter(F.col("pred").isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy(F.round("pred", 9).desc())
    return scored.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top_n)


def test_top_n_for_existing_users_matches_all_pairs(spark):
    facts = _facts(spark)
    model = fit_effects(facts, (0.0, 0.0, 0.0, 0.0))
    counts = facts.groupBy("item_id").count()
    popular = counts.filter(F.col("count") > 15).select("item_id")
    fast = recommend_existing_users(facts, model, popular, item_attributes(facts), 2021, 4)
    slow = _brute_force(spark, facts, model, popular, 4, 2021)
    got = sorted((r.user_id, r.item_id, r.rank) for r in fast.collect())
    want = sorted((r.user_id, r.item_id, r.rank) for r in slow.collect())
    assert got == want
    # users who rate everything 5 clamp at 5 and tie: more rows than N come back
    per_user = {r.user_id: r["count"] for r in fast.groupBy("user_id").count().collect()}
    assert max(per_user[u] for u in (0, 1, 2)) > 4


def test_dense_rank_is_global_and_dense(spark):
    ids = spark.createDataFrame([(f"S{k:03d}",) for k in (5, 1, 1, 9, 3, 7, 5, 2)], "sheet_id string")
    ranks = {r.sheet_id: r.rank for r in dense_rank_distinct(ids, "sheet_id").collect()}
    assert ranks == {"S001": 1, "S002": 2, "S003": 3, "S005": 4, "S007": 5, "S009": 6}


def test_sheet_options_follow_the_chosen_behaviour(spark):
    from reelrank.operators.recommend import onboard_users, recommend_for_sheets, sheet_users

    facts = _facts(spark).withColumn("rating_year", F.lit(2020)).withColumn("title", F.lit("t"))
    # made-up sheet: one rated movie, two unrated ones
    sheet = spark.createDataFrame(
        [("S1", 21, 1, "x", 5.0), ("S1", 22, 2, "y", None), ("S1", 23, 3, "z", None)],
        "sheet_id string, item_id bigint, row_no int, title string, rating double",
    )
    attrs = item_attributes(facts)
    users = sheet_users(facts, sheet)
    plain = onboard_users(facts, sheet, attrs, users)
    literal = onboard_users(facts, sheet, attrs, users, history_time_effect=False)
    assert literal.filter("source = 'history' AND year_diff IS NOT NULL").count() == 0
    assert plain.filter("source = 'history' AND year_diff IS NULL").count() == 0
    model = fit_effects(plain, (2.0, 5.25, 4.0, 340.0))
    everything = {r.item_id for r in recommend_for_sheets(sheet, users, attrs, model, 2021, 10).collect()}
    unrated = {r.item_id for r in recommend_for_sheets(sheet, users, attrs, model, 2021, 10, include_rated=False).collect()}
    assert unrated <= {22, 23} and 21 not in unrated and everything >= unrated
