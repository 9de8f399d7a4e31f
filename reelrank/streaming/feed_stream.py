"""Structured Streaming over the rating feed.

The feed is read as a file stream in arrival order (oldest files first).
Every job runs with a checkpoint, so a stop at any point resumes exactly
where the last committed micro-batch ended.

Exactly-once output without a transactional table format works like this:
each micro-batch writes its output under ``batch=<id>/<attempt>/`` and
Spark's ``_SUCCESS`` marker tells a complete attempt from a broken one.  A
replayed batch (after a crash between the write and the checkpoint commit)
starts from the versions before it and writes a new attempt beside the old
one; readers take the newest complete attempt.  Nothing is overwritten.

Tables that grow with the feed are kept by calendar month.  A micro-batch
merges its rows into the months they belong to and writes new versions of
those months alone; a small index says where each month's current version is.
Late rows are never dropped: they open an old month again.

Late rows can reach every month, so a micro-batch may write the whole table
anew.  Batches of a fixed size would make that work grow with the square of the
feed.  Catching up therefore takes larger batches the longer the feed is.

* The clean ratings table holds one row per rating key, by month of the rating.
* Users seen per hour are kept as distinct pairs, by month of arrival.
* Per-movie sums (and from them those per genre) follow from the old and new rating of each
  changed key; figures per day are counted anew for the months that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import utc_date
from reelrank.operators.joins import bounded_broadcast
from reelrank.sources.feed import (
    RATING_KEY,
    RATING_LOG_SCHEMA,
    is_valid_feed_row,
    quarantine_rows,
    unpack_winner,
    winner_order,
)
from reelrank.sources.tables import SUCCESS_MARKER, hadoop_path, input_files, list_dirs, new_build_id, path_exists

LATE_SECONDS = 86400
SECONDS_PER_HOUR = 3600
#: A micro-batch takes so many files, or half of all files of the feed if these are more.
FILES_PER_BATCH = 16


def utc_hour_start(ts: str) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def utc_month(seconds: Column) -> Column:
    """Month of a time as a number like 202412."""
    day = utc_date(seconds)
    return F.year(day) * 100 + F.month(day)


# -- batch-versioned storage -----------------------------------------------------

def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    path = f"{root}/batch={batch_id:012d}/{new_build_id()}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The newest complete attempt of one batch."""
    attempts = reversed(list_dirs(spark, batch_dir))
    return next((f"{batch_dir}/{a}" for a in attempts if path_exists(spark, f"{batch_dir}/{a}/{SUCCESS_MARKER}")), None)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of the newest complete attempt of every batch (empty if none)."""
    found = [_complete_attempt(spark, f"{root}/{entry}") for entry in list_dirs(spark, root)]
    paths = [path for path in found if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete version of a merged table, written before batch ``before``."""
    for entry in reversed(list_dirs(spark, root)):
        if before is None or int(entry.split("=", 1)[1]) < before:
            path = _complete_attempt(spark, f"{root}/{entry}")
            if path:
                return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class MonthlyTable:
    """A table of which each micro-batch replaces the months it touches."""

    INDEX = "month int, path string"

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def _paths(self, before: int | None = None) -> dict[int, str]:
        index = latest_version(self.spark, f"{self.root}/index", T.StructType.fromDDL(self.INDEX), before)
        return {row["month"]: row["path"] for row in index.collect()}

    def read(self, months: set[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of some months or of all, as they were before batch ``before``."""
        paths = [path for month, path in self._paths(before).items() if months is None or month in months]
        schema = T.StructType.fromDDL(self.schema)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write new versions of the months in ``rows`` (column ``month``); returns what was written."""
        # Gathered by month, a month has as many files as its size asks for, not one from every task.
        path = write_batch(rows.hint("rebalance", F.col("month")), f"{self.root}/months", batch_id, ("month",))
        written = {int(name.split("=", 1)[1]): f"{path}/{name}" for name in list_dirs(self.spark, path) if name.startswith("month=")}
        # A row for each month of the feed's history.
        index = self.spark.createDataFrame(sorted((self._paths(batch_id) | written).items()), self.INDEX)
        write_batch(index.coalesce(1), f"{self.root}/index", batch_id)
        return self.spark.read.schema(rows.schema).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob naming one file."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The rating feed as a stream, oldest files first, with the declared schema."""
    return (
        spark.readStream.schema(RATING_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(stream_path(spark, path))
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- the jobs ---------------------------------------------------------------------------

CLEAN_SCHEMA = "user_id long, item_id long, rated_at long, rating double, received_at timestamp"
SEEN_SCHEMA = "window_start timestamp, user_id long"
DAY_SCHEMA = "day date, n_ratings long, n_users long, n_items long, mean_rating double"
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)
HOUR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_day", T.DateType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_seconds", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(RATING_LOG_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def _merge_sum(prev: DataFrame, deltas: DataFrame, keys: list[str], sums: list[str], maxes: list[str] = ()) -> DataFrame:
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxes]
    return prev.unionByName(deltas).groupBy(*keys).agg(*aggs)


def merge_winners(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """The clean ratings after more valid rows have arrived, with each key's rating before them.

    One hash aggregate holds both: the winning row of all, and the one of
    ``before``.  ``old_rating`` is null for a key that is new.
    """
    rows = before.withColumn("_old", winner_order()).unionByName(arrived.withColumn("_old", F.lit(None).cast("long")))
    merged = rows.groupBy(*RATING_KEY).agg(F.max(winner_order()).alias("_new"), F.max("_old").alias("_old"))
    (rating, received), (old_rating, _) = unpack_winner("_new"), unpack_winner("_old")
    return merged.select(
        *RATING_KEY, rating.alias("rating"), received.alias("received_at"), old_rating.alias("old_rating"),
        utc_month(F.col("rated_at")).alias("month"),
    )


class FeedStreams:
    """Streaming jobs of one feed; checkpoints and outputs live under ``root``.

    ``run_arrivals`` watches the raw rows and ``run_ratings`` keeps the clean
    table and its views; ``run`` does both.  Each processes whatever has
    arrived since its last run and stops; calling it again later continues
    from the checkpoint.
    """

    def __init__(self, spark: SparkSession, feed_path: str, root: str, catalog: DataFrame | None = None,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.feed_path = feed_path
        self.root = root.rstrip("/")
        self.catalog = catalog
        self.files_per_batch = files_per_batch
        self.clean = MonthlyTable(spark, self._dir("clean_ratings"), CLEAN_SCHEMA)
        self.days = MonthlyTable(spark, self._dir("day_stats"), DAY_SCHEMA)
        self.seen = MonthlyTable(spark, self._dir("hour_users"), SEEN_SCHEMA)

    def _dir(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _previous(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return latest_version(self.spark, self._dir(name), schema, before=batch_id)

    def _write(self, df: DataFrame, name: str, schema: T.StructType, batch_id: int) -> None:
        write_batch(df.select(*schema.fieldNames()), self._dir(name), batch_id)

    def _run(self, name: str, per_batch) -> None:
        half = -(-len(input_files(self.spark, self.feed_path)) // 2)
        feed = read_feed_stream(self.spark, self.feed_path, self.files_per_batch or max(FILES_PER_BATCH, half))
        run_until_caught_up(feed.writeStream.foreachBatch(per_batch), self._dir("checkpoints", name))

    def run(self) -> None:
        self.run_arrivals()
        self.run_ratings()

    def run_arrivals(self) -> None:
        """Volume per hour and late rows per day."""
        self._run("arrivals", self._take_arrivals)

    def run_ratings(self) -> None:
        """The clean table with its figures per movie, genre and day, and the quarantine of invalid rows."""
        self._run("ratings", self._take_ratings)

    def _take_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        valid = is_valid_feed_row()
        delay_us = F.unix_micros("received_at") - F.col("rated_at") * 1_000_000
        batch = batch.persist()
        marked = batch.select(
            "user_id",
            utc_hour_start("received_at").alias("window_start"),
            F.unix_seconds("received_at").alias("_received"),
            valid.alias("_valid"),
            F.when(valid, F.unix_seconds("received_at") - F.col("rated_at")).alias("_delay"),
            (valid & (delay_us > LATE_SECONDS * 1_000_000)).alias("_late"),
        )
        hours = marked.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_valid").alias("valid"), F.count_if("_late").alias("late")
        )
        prev = self._previous("hour_stats", HOUR_SCHEMA, batch_id)
        self._write(_merge_sum(prev, hours, ["window_start"], ["rows", "valid", "late"]), "hour_stats", HOUR_SCHEMA, batch_id)
        days = marked.filter("_valid").groupBy(utc_date(F.col("_received")).alias("arrival_day")).agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("_delay") > F.lit(LATE_SECONDS)).alias("n_late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
        prev = self._previous("late_stats", LATE_SCHEMA, batch_id)
        merged = _merge_sum(prev, days, ["arrival_day"], ["n_valid", "n_late"], ["max_delay_seconds"])
        self._write(merged, "late_stats", LATE_SCHEMA, batch_id)

        users = marked.filter("_valid").select("window_start", "user_id")
        month = utc_month(F.unix_seconds("window_start"))
        months = {row[0] for row in users.select(month).distinct().collect()}
        if months:
            seen = self.seen.read(months, before=batch_id).unionByName(users).distinct()
            self.seen.replace(seen.withColumn("month", month), batch_id)
        batch.unpersist()

    def _take_ratings(self, batch: DataFrame, batch_id: int) -> None:
        self._write(quarantine_rows(batch), "quarantine", QUARANTINE_SCHEMA, batch_id)
        arrived = batch.filter(is_valid_feed_row()).select(*RATING_KEY, "rating", "received_at")
        months = {row[0] for row in arrived.select(utc_month(F.col("rated_at"))).distinct().collect()}
        if not months:
            return
        merged = self.clean.replace(merge_winners(self.clean.read(months, before=batch_id), arrived), batch_id)
        days = merged.groupBy("month", utc_date("rated_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("mean_rating"),
        )
        self.days.replace(days, batch_id)

        # ``received_at`` alone can change too: the sums then stay and the latest arrival moves.
        sums = merged.groupBy("item_id").agg(
            F.count_if(F.col("old_rating").isNull()).alias("n"),
            F.sum(F.col("rating") - F.coalesce("old_rating", F.lit(0.0))).alias("rating_sum"),
            F.max("received_at").alias("last_received_at"),
        )
        prev = self._previous("item_stats", ITEM_SCHEMA, batch_id)
        self._write(_merge_sum(prev, sums, ["item_id"], ["n", "rating_sum"], ["last_received_at"]), "item_stats", ITEM_SCHEMA, batch_id)

    # views -------------------------------------------------------------------------------
    def _current(self, name: str, schema: T.StructType) -> DataFrame:
        return latest_version(self.spark, self._dir(name), schema)

    def clean_ratings(self) -> DataFrame:
        """The clean ratings table as it is now."""
        return self.clean.read()

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self._dir("quarantine"), QUARANTINE_SCHEMA)

    def item_running_stats(self) -> DataFrame:
        cur = self._current("item_stats", ITEM_SCHEMA)
        return cur.select("item_id", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"), "last_received_at")

    def genre_running_mean(self) -> DataFrame:
        """Sums per movie, gathered by the catalog's genre strings as they are now."""
        catalog = bounded_broadcast(self.catalog.select("item_id", "genres"))
        sums = self._current("item_stats", ITEM_SCHEMA).join(catalog, "item_id", "left").groupBy("genres")
        total = sums.agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
        return total.select("genres", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))

    def daily_activity(self) -> DataFrame:
        return self.days.read()

    def hourly_volume(self) -> DataFrame:
        users = self.seen.read().groupBy("window_start").agg(F.count(F.lit(1)).alias("users"))
        return self._current("hour_stats", HOUR_SCHEMA).join(users, "window_start", "left").select(
            "window_start", "rows", "valid", "late", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
        )

    def late_arrivals(self) -> DataFrame:
        return self._current("late_stats", LATE_SCHEMA)
