"""The dense part of the ratings, in which every user and every movie has enough partners.

Factor models and similarities learn little from a user with two ratings.
Dropping such users leaves some movies with too few raters, and so on, until
nothing changes.  What is left is the largest such set, in whatever order rows go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

PARTNERS = 20


def dense_core(facts: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """The largest part of ``facts`` in which every user has rated ``partners`` different movies and every movie has as many raters.

    Repeated ratings of a movie by a user count once, but all of them stay.
    Each pass removes users and movies for good, so passes get cheaper.
    """
    pairs = materialize(facts.select("user_id", "item_id").distinct())
    before, left = None, pairs.count()
    while left != before:
        for side in ("user_id", "item_id"):
            enough = pairs.groupBy(side).agg(F.count("*").alias("n")).where(F.col("n") >= partners)
            pairs = pairs.join(enough, side, "left_semi")
        pairs = materialize(pairs)
        before, left = left, pairs.count()
    return facts.join(pairs, ["user_id", "item_id"], "left_semi").select(facts.columns)
