"""The typed rating feed: validation, quarantine and collapse of redeliveries.

A feed row is valid when its four rating fields are present, the rating is a
star value (0.5 to 5 in half steps; NaN is not) and the time lies after the
epoch and before 2100.  Invalid rows are quarantined with the first failing
reason.  Valid rows equal in all columns are one rating; valid rows sharing
(user_id, item_id, rated_at) resolve to the latest received, then the higher
rating.  Re-ratings of a pair at other times are separate ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import is_star_value, is_valid_epoch

RATING_KEY = ("user_id", "item_id", "rated_at")

RATING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def feed_rules() -> tuple[tuple[str, Column], ...]:
    """Validation rules in the order they are reported: (reason, the row fails)."""
    return (
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_item_id", F.col("item_id").isNull()),
        ("missing_rating", F.col("rating").isNull()),
        ("missing_rated_at", F.col("rated_at").isNull()),
        ("rating_not_a_star_value", ~is_star_value("rating")),
        ("rated_at_out_of_range", ~is_valid_epoch("rated_at")),
    )


def read_rating_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed with its declared schema (never inferred)."""
    return spark.read.schema(RATING_LOG_SCHEMA).parquet(path)


def rejection_reason() -> Column:
    """First failing rule, or null for a valid row."""
    reason = F.lit(None).cast("string")
    for name, fails in reversed(feed_rules()):
        reason = F.when(fails, F.lit(name)).otherwise(reason)
    return reason


def is_valid_feed_row() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_star_value("rating")
        & is_valid_epoch("rated_at")
    )


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(is_valid_feed_row())


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with the reason they were rejected."""
    return feed.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


# A valid rating is one of ten half-star steps, so twice the rating fits in
# four bits below the arrival time: one bigint orders rows by (received_at,
# rating), and a max over it is a fixed-width hash aggregate.
RATING_BITS = 16


def winner_order(received_at: str = "received_at", rating: str = "rating") -> Column:
    """received_at (microseconds) and rating packed into one sortable bigint."""
    return F.unix_micros(F.col(received_at)) * F.lit(RATING_BITS) + (F.col(rating) * F.lit(2)).cast("bigint")


def unpack_winner(packed: str) -> tuple[Column, Column]:
    """(rating, received_at) of a packed winner."""
    low = F.pmod(F.col(packed), F.lit(RATING_BITS))
    rating = low.cast("double") / F.lit(2.0)
    received = F.timestamp_micros(((F.col(packed) - low) / F.lit(RATING_BITS)).cast("bigint"))
    return rating, received
