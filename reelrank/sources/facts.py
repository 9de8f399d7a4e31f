"""The fact table: every clean rating joined to the catalog, with time features.

Ratings come from the clean feed and from the valid lines of the text drops.
Rows sharing (user_id, item_id, rated_at) count once: a feed row wins over a
line, and among lines the higher rating wins.  Unknown items keep null
catalog attributes.  The rating year is the UTC calendar year of
``rated_at``; ``year_diff`` is rating year minus release year, negative
values included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import utc_year
from reelrank.operators.joins import bounded_broadcast
from reelrank.sources.feed import RATING_KEY, unpack_winner, winner_order

FACT_COLUMNS = (
    "user_id",
    "item_id",
    "rating",
    "rated_at",
    "title",
    "genres",
    "release_year",
    "rating_year",
    "year_diff",
)

#: What splits keep of a fact. A title is looked up in the catalog when a result shows it.
SPLIT_COLUMNS = tuple(column for column in FACT_COLUMNS if column != "title")

# The catalog grows with the number of movies, not with the number of
# ratings, so it is broadcast when it stays under this many rows.
CATALOG_BROADCAST_ROWS = 5_000_000


#: Ratings that one task gathers by key at a time, whatever the length of the feed.
RATINGS_PER_TASK = 1_000_000


def keyed_ratings(valid_feed: DataFrame, line_ratings: DataFrame, n_rows: int = RATINGS_PER_TASK) -> DataFrame:
    """Every rating key with its feed winner and its best text-drop rating, in one shuffle.

    ``_feed`` is the packed feed winner (latest received, then higher rating;
    null when only lines have the key) and ``_line`` twice the highest line
    rating (null when no line has it).  Both the clean feed table and the fact
    ratings are projections of this one aggregate, so ingest shuffles the
    ratings once instead of once per output.

    Nearly every key is new, so nothing is gained by aggregating before the
    shuffle: a task would hold all keys of its files in memory.  Rows are dealt
    out first instead, into parts that follow from ``n_rows``, about the number of rows.
    """
    feed = valid_feed.select(
        *RATING_KEY, winner_order().alias("_feed"), F.lit(None).cast("int").alias("_line")
    )
    lines = line_ratings.select(
        *RATING_KEY, F.lit(None).cast("bigint").alias("_feed"), (F.col("rating") * 2).cast("int").alias("_line")
    )
    parts = -(-n_rows // RATINGS_PER_TASK) or 1
    return feed.unionByName(lines).repartition(parts, *RATING_KEY).groupBy(*RATING_KEY).agg(
        F.max("_feed").alias("_feed"), F.max("_line").alias("_line")
    )


def clean_from_keys(keys: DataFrame) -> DataFrame:
    """The clean feed table: keys the feed delivered, with their winning row."""
    rating, received = unpack_winner("_feed")
    return keys.filter(F.col("_feed").isNotNull()).select(
        "user_id", "item_id", rating.alias("rating"), "rated_at", received.alias("received_at")
    )


def ratings_from_keys(keys: DataFrame) -> DataFrame:
    """One rating per key: the feed's winner, else the highest line rating."""
    feed_rating, _ = unpack_winner("_feed")
    rating = F.when(F.col("_feed").isNotNull(), feed_rating).otherwise(F.col("_line").cast("double") / F.lit(2.0))
    return keys.select("user_id", "item_id", rating.alias("rating"), "rated_at")


def with_time_features(df: DataFrame, rating_year_col=None) -> DataFrame:
    """Add rating_year (UTC) and year_diff = rating_year - release_year."""
    year = utc_year("rated_at") if rating_year_col is None else rating_year_col
    return df.withColumn("rating_year", year).withColumn(
        "year_diff", F.col("rating_year") - F.col("release_year")
    )


def enrich(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join ratings to the catalog and add the time features."""
    dims = bounded_broadcast(
        catalog.select("item_id", "title", "genres", "release_year"), CATALOG_BROADCAST_ROWS
    )
    joined = ratings.join(dims, "item_id", "left")
    return with_time_features(joined).select(*FACT_COLUMNS)
