"""The current rating of every user for every movie, brought up to date file by file.

The table is dealt into buckets by user.  When a feed file arrives, its ratings
are merged into the buckets of their users, and only those are written anew.
Beside it lie all clean ratings in the same buckets: they tell a redelivery from
a further rating, so files may arrive in any order, or be merged twice after a
stop, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources.feed import RATING_KEY, read_rating_log, unpack_winner, valid_feed_rows, winner_order
from reelrank.sources.tables import input_files, list_dirs
from reelrank.streaming.feed_stream import CLEAN_SCHEMA, MonthlyTable, latest_version, write_batch

BUCKETS = 256
CURRENT_SCHEMA = "user_id long, item_id long, rating double, rated_at long, first_rated_at long, times_rated long"
FILES_SCHEMA = T.StructType([T.StructField("file", T.StringType())])


class CurrentRatings:
    """The table of one feed under ``root``.

    If a file that was merged has changed or gone, the table starts afresh in
    a folder of its own.
    """

    def __init__(self, spark: SparkSession, feed_path: str, root: str):
        self.spark, self.feed_path, self.root = spark, feed_path, root.rstrip("/")
        starts = list_dirs(spark, self.root)
        self._open(starts[-1] if starts else "start=000000")
        if self._merged - set(input_files(spark, feed_path)):
            self._open(f"start={len(starts):06d}")

    def _open(self, start: str) -> None:
        self._folder = f"{self.root}/{start}"
        # Kept like tables by month, with a bucket's number for the month.
        self.ratings = MonthlyTable(self.spark, f"{self._folder}/ratings", CLEAN_SCHEMA)
        self.current = MonthlyTable(self.spark, f"{self._folder}/current", CURRENT_SCHEMA)
        self._merged = {row["file"] for row in latest_version(self.spark, f"{self._folder}/files", FILES_SCHEMA).collect()}

    def update(self) -> DataFrame:
        """Merge the files that have arrived since the last call; the table as it is then."""
        new = [file for file in input_files(self.spark, self.feed_path) if file not in self._merged]
        if new:
            # A listing has path, size and time of each file.
            arrived = self.spark.read.schema(read_rating_log(self.spark, self.feed_path).schema).parquet(*[file.rsplit(" ", 2)[0] for file in new])
            self._merge(valid_feed_rows(arrived), len(list_dirs(self.spark, f"{self._folder}/files")))
            self._merged |= set(new)
            listing = self.spark.createDataFrame([(file,) for file in sorted(self._merged)], FILES_SCHEMA)
            write_batch(listing.coalesce(1), f"{self._folder}/files", len(list_dirs(self.spark, f"{self._folder}/files")))
        return self.current.read()

    def _merge(self, arrived: DataFrame, number: int) -> None:
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")
        touched = {row[0] for row in arrived.select(bucket).distinct().collect()}
        if not touched:
            return
        columns = [*RATING_KEY, "rating", "received_at"]
        both = self.ratings.read(touched, before=number).select(*columns).unionByName(arrived.select(*columns))
        winners = both.groupBy(*RATING_KEY).agg(F.max(winner_order()).alias("winner"))
        rating, received_at = unpack_winner("winner")
        merged = winners.select(*RATING_KEY, rating.alias("rating"), received_at.alias("received_at"), bucket.alias("month"))
        written = self.ratings.replace(merged, number)
        # A user's ratings of a movie differ in their times by now.
        latest = written.groupBy("month", "user_id", "item_id").agg(
            F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at"),
            F.min("rated_at").alias("first_rated_at"), F.count(F.lit(1)).alias("times_rated"),
        )
        self.current.replace(latest, number)
