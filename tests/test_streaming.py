"""Streaming jobs end with the same tables as the batch jobs, across a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import clean_feed, data_dir
from reelrank.functions.columns import utc_date
from reelrank.plans import jobs
from reelrank.plans.project import RatingProject
from reelrank.sources.catalog import parse_movie_catalog, read_movie_lines
from reelrank.sources.feed import is_valid_feed_row, quarantine_rows, read_rating_log
from reelrank.streaming.feed_stream import FeedStreams, utc_month
from result_compare import compare


def test_streams_match_batch_after_restart(spark, scratch_dir):
    source = data_dir("sf0.001")
    table = pq.read_table(os.path.join(source, "rating_log.parquet"))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    half = table.num_rows // 2
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))
    catalog = parse_movie_catalog(read_movie_lines(spark, os.path.join(source, "movie_lines.parquet")))
    root = os.path.join(scratch_dir, "streams")

    FeedStreams(spark, landing, root, catalog).run()
    # A later file arrives; a new job object resumes from the checkpoints.
    pq.write_table(table.slice(half), os.path.join(landing, "part-1.parquet"))
    streams = FeedStreams(spark, landing, root, catalog)
    streams.run()
    streams.run()  # nothing new: no change
    # A stop between writing a batch and committing it: the batch runs again.
    for job in ("arrivals", "ratings"):
        commits = os.path.join(root, "checkpoints", job, "commits")
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        os.remove(os.path.join(commits, last))
        os.remove(os.path.join(commits, f".{last}.crc"))
    streams = FeedStreams(spark, landing, root, catalog)
    streams.run()

    feed = read_rating_log(spark, landing)
    clean = clean_feed(feed)
    assert not compare(streams.clean_ratings().select(*clean.columns), clean.toPandas())
    expected_quarantine = quarantine_rows(feed).select("user_id", "item_id", "rated_at", "reason")
    assert not compare(streams.quarantine().select(*expected_quarantine.columns), expected_quarantine.toPandas())

    items = clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"), F.max("received_at").alias("last_received_at")
    )
    assert not compare(streams.item_running_stats(), items.toPandas())

    genres = clean.join(catalog.select("item_id", "genres"), "item_id", "left").groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    assert not compare(streams.genre_running_mean(), genres.toPandas())

    days = clean.groupBy(utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("mean_rating"),
    )
    assert not compare(streams.daily_activity(), days.toPandas())

    valid = is_valid_feed_row()
    late = valid & (F.unix_micros("received_at") - F.col("rated_at") * 1_000_000 > 86_400_000_000)
    hours = feed.groupBy(F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"), F.count_if(late).alias("late"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
    )
    assert not compare(streams.hourly_volume(), hours.toPandas())

    delay = F.unix_seconds("received_at") - F.col("rated_at")
    arrivals = feed.filter(valid).groupBy(utc_date(F.unix_seconds("received_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_valid"), F.count_if(delay > 86400).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )
    assert not compare(streams.late_arrivals(), arrivals.toPandas())


def test_a_fraction_of_a_second_makes_an_arrival_late(spark, scratch_dir):
    rows = [(1, 10, 4.0, 1_000_000_000, "2001-09-10 01:46:40"), (2, 10, 4.0, 1_000_000_000, "2001-09-10 01:46:40.5")]
    feed = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long, received_at string")
    landing = os.path.join(scratch_dir, "landing")
    feed.withColumn("received_at", F.to_timestamp("received_at")).write.parquet(landing)
    streams = FeedStreams(spark, landing, os.path.join(scratch_dir, "streams"))
    streams.run_arrivals()
    (hour,) = streams.hourly_volume().collect()
    assert (hour.rows, hour.valid, hour.late, hour.users) == (2, 2, 1, 2)


def test_ingest_job_keeps_clean_rows_and_quarantine(spark):
    """The job by itself leaves both tables as the batch ingest does, with few files for each month."""
    source = data_dir("sf0.001")
    clean = jobs.stream_ingest_rating_feed(spark, source)
    project = RatingProject.open(spark, source)
    streams = FeedStreams(spark, project.source_path("rating_log"), project.stream_folder)
    for kept, batch in ((clean, jobs.ingest_rating_feed(spark, source)), (streams.quarantine(), jobs.feed_quarantine(spark, source))):
        assert batch.count() > 0
        assert sorted(map(str, kept.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))
    months = clean.select(utc_month(F.col("rated_at"))).distinct().count()
    assert len(clean.inputFiles()) <= 2 * months


def test_a_long_feed_is_taken_in_few_batches(spark, scratch_dir):
    """Each batch may write the table anew, so their number must not grow with the feed."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "rating_log.parquet")).slice(0, 400)
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "streams")
    os.makedirs(landing)
    for k in range(40):
        pq.write_table(table.slice(k * 10, 10), os.path.join(landing, f"part-{k:02d}.parquet"))
    streams = FeedStreams(spark, landing, root)
    streams.run_ratings()
    assert len([name for name in os.listdir(os.path.join(root, "clean_ratings", "months")) if name.startswith("batch=")]) == 2
    assert streams.clean_ratings().count() == clean_feed(read_rating_log(spark, landing)).count()
