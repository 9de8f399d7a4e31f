"""New users, refits and recommendations.

New users return rating sheets.  Each sheet becomes a user numbered after
the highest existing user id, its rated rows join the rating history with a
fixed rating year, and one shared refit of the model serves every sheet.

Scores are ``clamp(mu + b_item + b_user + b_genre + b_time)``; a key without
an effect gives a null score, and null scores are never recommended.  Ranks
count candidates with a strictly higher score after rounding to 9 decimals,
so ties at the cut return more than N rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import clamp
from reelrank.operators.effects import STAGE_KEYS, EffectsModel
from reelrank.operators.evaluation import rmse_columns
from reelrank.operators.joins import bounded_broadcast, materialize
from reelrank.operators.ranking import dense_rank_distinct

RANK_DECIMALS = 9
DEFAULT_SHEET_YEAR = 2021
ONBOARD_COLUMNS = (
    "user_id", "item_id", "rated_at", "rating", "genres", "release_year",
    "rating_year", "year_diff", "source", "sheet_id",
)
ATTRIBUTE_BROADCAST_ROWS = 5_000_000


def sheet_users(facts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """(sheet_id, user_id): sheet k in code-point order gets max user id + k."""
    max_user = facts.agg(F.max("user_id")).collect()[0][0] or 0
    ranks = dense_rank_distinct(sheet_rows, "sheet_id", "_k")
    return ranks.select("sheet_id", (F.lit(int(max_user)) + F.col("_k")).alias("user_id"))


def attach_attributes(rows: DataFrame, attributes: DataFrame, year: int) -> DataFrame:
    attrs = bounded_broadcast(attributes.select("item_id", "genres", "release_year"), ATTRIBUTE_BROADCAST_ROWS)
    return (
        rows.join(attrs, "item_id", "left")
        .withColumn("rating_year", F.lit(year).cast("int"))
        .withColumn("year_diff", F.lit(year).cast("int") - F.col("release_year"))
    )


def rated_sheet_rows(sheet_rows: DataFrame, attributes: DataFrame, users: DataFrame,
                     year: int = DEFAULT_SHEET_YEAR) -> DataFrame:
    """Every rated sheet row as a row of the rating history, under its sheet's new user."""
    rated = sheet_rows.filter(F.col("rating").isNotNull()).join(users, "sheet_id")
    return attach_attributes(rated, attributes, year).select(
        "user_id", "item_id", F.lit(None).cast("bigint").alias("rated_at"), "rating", "genres",
        "release_year", "rating_year", "year_diff", F.lit("sheet").alias("source"), "sheet_id",
    )


def append_to_history(facts: DataFrame, new_rows: DataFrame, history_time_effect: bool = True) -> DataFrame:
    """The rating history with the new users' rows after it.

    History rows keep their own age (``year_diff``).  With
    ``history_time_effect=False`` they get none, as when only the new rows
    carry a rating year; age effects then come from the sheets alone.
    """
    history_age = F.col("year_diff") if history_time_effect else F.lit(None).cast("int")
    history = facts.select(
        "user_id", "item_id", "rated_at", "rating", "genres", "release_year", "rating_year",
        history_age.alias("year_diff"), F.lit("history").alias("source"), F.lit(None).cast("string").alias("sheet_id"),
    )
    return history.unionByName(new_rows)


def onboard_users(facts: DataFrame, sheet_rows: DataFrame, attributes: DataFrame,
                  users: DataFrame | None = None, year: int = DEFAULT_SHEET_YEAR,
                  history_time_effect: bool = True) -> DataFrame:
    """The rating history extended by every rated sheet row."""
    users = sheet_users(facts, sheet_rows) if users is None else users
    return append_to_history(facts, rated_sheet_rows(sheet_rows, attributes, users, year), history_time_effect)


def new_user_rmse(onboarded: DataFrame, users: DataFrame, model: EffectsModel) -> DataFrame:
    """In-sample, unclamped error on each new user's own rated rows.

    ``users`` holds (sheet_id, user_id) for every returned sheet, so sheets
    without a rating still get a row with n_rated = 0 and a null error.
    """
    rated = onboarded.filter(F.col("source") == "sheet")
    scored = model.predict(rated.select("sheet_id", *STAGE_KEYS.values(), "rating"))
    per_sheet = scored.groupBy("sheet_id").agg(*rmse_columns(F.col("pred"), F.col("rating")))
    joined = users.join(per_sheet, "sheet_id", "left")
    return joined.select(
        "sheet_id",
        "user_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rated"),
        F.coalesce(F.col("n_unscored"), F.lit(0)).cast("bigint").alias("n_unscored"),
        F.col("rmse"),
    )


def recommend_for_sheets(sheet_rows: DataFrame, users: DataFrame, attributes: DataFrame,
                         model: EffectsModel, year: int = DEFAULT_SHEET_YEAR, top_n: int = 10,
                         include_rated: bool = True) -> DataFrame:
    """Top-N clamped predictions among each sheet's listed movies, ties kept.

    Every listed movie is scored, rated or not; ``include_rated=False`` keeps
    only the movies the user left unrated.
    """
    listed = sheet_rows if include_rated else sheet_rows.filter(F.col("rating").isNull())
    rows = attach_attributes(listed.join(users, "sheet_id"), attributes, year)
    scored = model.predict(
        rows.select("sheet_id", "user_id", "item_id", "title", "rating", "genres", "year_diff")
    )
    kept = scored.withColumn("pred", clamp("pred")).filter(F.col("pred").isNotNull())
    order = Window.partitionBy("sheet_id").orderBy(F.round("pred", RANK_DECIMALS).desc())
    ranked = kept.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= top_n)
    return ranked.select("sheet_id", "user_id", "item_id", "title", "rating", "pred", "rank")


def item_scores(model: EffectsModel, items: DataFrame, year: int) -> DataFrame:
    """Per candidate movie, the user-independent part of the score.

    s = b_item + b_genre + b_time(year - release_year); null when any effect
    is missing.  ``items`` holds item_id, genres and release_year.
    """
    rows = items.withColumn("year_diff", F.lit(year).cast("int") - F.col("release_year"))
    with_b = model.with_effects(rows.select("item_id", "genres", "year_diff"), ["item", "genre", "time"])
    s = F.col("b_item") + F.col("b_genre") + F.col("b_time")
    return with_b.select("item_id", s.alias("s")).filter(F.col("s").isNotNull())


def recommend_existing_users(facts: DataFrame, model: EffectsModel, popular: DataFrame,
                             attributes: DataFrame, year: int = DEFAULT_SHEET_YEAR,
                             top_n: int = 10) -> DataFrame:
    """Top-N unrated popular movies for every user of the model, ties kept."""
    cand = popular.select("item_id").join(attributes.select("item_id", "genres", "release_year"), "item_id", "left")
    users = model.effects["user"].select("user_id", F.col("effect").alias("b_user"))
    return top_unrated(facts, users, item_scores(model, cand, year), clamp(F.lit(model.mu) + F.col("b_user") + F.col("s")), top_n)


def top_unrated(facts: DataFrame, users: DataFrame, scored_items: DataFrame, score: Column, top_n: int = 10) -> DataFrame:
    """The best unrated movies for each of ``users``, without a users x movies product.

    ``score`` is made of the columns of ``users`` (``user_id``, ``b_user``)
    and of ``scored_items`` (``item_id``, ``s``), and never falls when ``s``
    rises.  So every user ranks the candidates in the same global order of s.  A user's
    answer is a prefix of that order with the movies they rated removed: the
    first N unrated ones plus any further ones tied with the N-th.  Each user
    therefore scores only the first ``N + 1 + rated`` positions; users whose
    tie at the cut runs past that prefix are rescored with a doubled prefix
    until the tie ends or the list is exhausted.  The work is linear in users
    plus ratings, and the result is exact.
    """
    spark = facts.sparkSession
    ordered = materialize(
        scored_items.withColumn("pos", F.row_number().over(Window.orderBy(F.col("s").desc(), "item_id")))
    )
    n_items = ordered.count()
    nothing = spark.createDataFrame([], "user_id bigint, item_id bigint, pred double, rank int")
    if n_items == 0:
        return nothing
    by_pos = bounded_broadcast(ordered.select("pos", "item_id", "s"), ATTRIBUTE_BROADCAST_ROWS)
    by_item = bounded_broadcast(ordered.select("item_id", "pos"), ATTRIBUTE_BROADCAST_ROWS)
    rated = (
        facts.select("user_id", "item_id").join(by_item, "item_id")
        .groupBy("user_id").agg(F.array_sort(F.collect_set("pos")).alias("rated"))
    )
    pending = users.join(rated, "user_id", "left").select(
        "user_id", "b_user", F.coalesce(F.col("rated"), F.array().cast("array<int>")).alias("rated"),
    )
    pending = pending.withColumn("extra", F.lit(1))
    results = []
    while True:
        pending = materialize(pending.withColumn(
            "limit", F.least(F.lit(n_items), F.lit(top_n) + F.size("rated") + F.col("extra"))
        ))
        if pending.isEmpty():
            break
        cands = (
            pending.select("user_id", "b_user", "limit",
                           F.explode(F.array_except(F.sequence(F.lit(1), F.col("limit")), "rated")).alias("pos"))
            .join(by_pos, "pos")
            .withColumn("pred", score)
            .withColumn("_p", F.round("pred", RANK_DECIMALS))
        )
        in_order = Window.partitionBy("user_id").orderBy("pos")
        whole_user = Window.partitionBy("user_id")
        cands = cands.withColumn("_idx", F.row_number().over(in_order))
        cands = cands.withColumn("_cut", F.max(F.when(F.col("_idx") == top_n, F.col("_p"))).over(whole_user))
        cands = cands.withColumn(
            "_resolved",
            (F.count_if(F.col("_p") < F.col("_cut")).over(whole_user) > 0) | (F.col("limit") >= F.lit(n_items)),
        )
        cands = materialize(cands)
        ranked = (
            cands.filter("_resolved")
            .withColumn("rank", F.rank().over(Window.partitionBy("user_id").orderBy(F.col("_p").desc())))
            .filter(F.col("rank") <= top_n)
        )
        results.append(ranked.select("user_id", "item_id", "pred", "rank"))
        unresolved = cands.filter(~F.col("_resolved")).select("user_id").distinct()
        pending = (
            pending.join(unresolved, "user_id", "left_semi")
            .withColumn("extra", F.col("extra") * 2 + F.lit(1))
            .drop("limit")
        )
    out = results[0] if results else nothing
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def recommendation_quality(development: DataFrame, validation: DataFrame, model: EffectsModel, attributes: DataFrame,
                           popular_min: int, year: int = DEFAULT_SHEET_YEAR, top_n: int = 10) -> DataFrame:
    """How many of the recommended movies users went on to rate, for the model and for a list of the most-rated movies.

    Only users with ``validation`` rows get recommendations.  ``attributes``
    has the movies of ``development`` with ``n_ratings``; those with more than
    ``popular_min`` are candidates.  Both methods have a row even without any user.
    """
    users = materialize(validation.select("user_id").distinct())
    history = materialize(development.select("user_id", "item_id").join(users, "user_id", "left_semi").distinct())
    relevant = materialize(validation.select("user_id", "item_id").distinct().join(history, ["user_id", "item_id"], "left_anti"))
    candidates = attributes.where(F.col("n_ratings") > F.lit(popular_min))
    effects = model.effects["user"].select("user_id", F.col("effect").alias("b_user")).join(users, "user_id", "left_semi")
    by_count = candidates.select("item_id", F.col("n_ratings").cast("double").alias("s"))
    by_model = clamp(F.lit(model.mu) + F.col("b_user") + F.col("s"))
    methods = {
        "model": top_unrated(history, effects, item_scores(model, candidates, year), by_model, top_n),
        "popular": top_unrated(history, users.withColumn("b_user", F.lit(0.0)), by_count, F.col("s"), top_n),
    }
    n_users, n_relevant = users.count(), relevant.count()
    rows = None
    for method, recommended in methods.items():
        marked = recommended.join(relevant.withColumn("is_hit", F.lit(1)), ["user_id", "item_id"], "left")
        counts = marked.agg(
            F.lit(method).alias("method"), F.lit(n_users).cast("long").alias("users"), F.count(F.lit(1)).alias("recommended"),
            F.lit(n_relevant).cast("long").alias("relevant"), F.count("is_hit").alias("hits"), F.count_distinct("item_id").alias("movies"),
        )
        rows = counts if rows is None else rows.unionByName(counts)
    return rows.select(
        "method", "users", "recommended", "relevant", "hits", F.try_divide("hits", "recommended").alias("precision"),
        F.try_divide("hits", "relevant").alias("recall"), "movies",
    )
