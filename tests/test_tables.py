"""Stored tables: complete builds are reused, interrupted ones are ignored."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from reelrank.sources.tables import SUCCESS_MARKER, complete_build, input_files, load_or_build, write_table


def test_interrupted_build_is_ignored_and_rebuilt(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ws")
    # an interrupted earlier write: files but no success marker
    broken = os.path.join(root, "facts", "20000101T000000000000-deadbeef")
    os.makedirs(broken)
    spark.range(5).write.parquet(os.path.join(broken, "part"))
    assert complete_build(spark, root, "facts") is None

    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = load_or_build(spark, root, "facts", build)
    second = load_or_build(spark, root, "facts", build)
    assert first.count() == 3 and second.count() == 3
    assert len(calls) == 1
    assert os.path.exists(broken)  # left in place, never deleted
    assert os.path.exists(os.path.join(complete_build(spark, root, "facts"), SUCCESS_MARKER))


def test_newest_complete_build_wins(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ws")
    write_table(spark.range(1), root, "t")
    newest = write_table(spark.range(2), root, "t")
    assert complete_build(spark, root, "t") == newest
    assert load_or_build(spark, root, "t", lambda: spark.range(9)).count() == 2


def test_stages_follow_the_input_files(spark, scratch_dir):
    from reelrank.plans.project import RatingProject

    row = "1L user_id, 10L item_id, 4.0D rating, 1000000000L rated_at, timestamp'2001-09-10 00:00:00' received_at"
    log = os.path.join(scratch_dir, "rating_log.parquet")
    spark.sql(f"SELECT {row}").write.parquet(log)
    first = RatingProject.open(spark, scratch_dir)
    assert first.feed_quarantine().count() == 0
    assert RatingProject.open(spark, scratch_dir + "/") is first
    spark.sql(f"SELECT {row.replace('4.0D', '9.0D')}").write.mode("append").parquet(log)
    second = RatingProject.open(spark, scratch_dir)
    assert second.workspace != first.workspace
    assert second.feed_quarantine().count() == 1
    # Streams go on in the same folder when files arrive.
    assert second.stream_folder == first.stream_folder


def test_a_table_is_counted_again_for_a_higher_broadcast_limit(spark):
    from reelrank.operators.joins import bounded_broadcast

    def is_broadcast(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    table = spark.range(1000)
    assert [is_broadcast(bounded_broadcast(table, n)) for n in (10, 100, 999, 1000, 10)] == [False, False, False, True, False]


def test_folders_are_written_without_sorting_rows_first(spark, scratch_dir):
    """Tasks may keep several folders open, and the session's own setting comes back."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    setting = F.udf(lambda _: TaskContext.get().getLocalProperty(name))
    rows = spark.range(20).withColumn("part", F.col("id") % 3).withColumn("setting", setting("id"))
    written = spark.read.parquet(write_table(rows, scratch_dir, "parts", ("part",)))
    assert {int(row.setting or 0) >= 3 for row in written.collect()} == {True} and written.count() == 20
    assert spark.conf.get(name) == before


def test_repeated_ids_and_titles_take_little_space(spark, scratch_dir):
    """Also when there are too many of them for a dictionary of the usual length."""
    rows = spark.range(400_000, numPartitions=1).select(F.md5((F.xxhash64("id") % 20_000).cast("string")).alias("title"))
    rows.write.option("compression", "zstd").parquet(f"{scratch_dir}/usual")

    def size(path: str) -> int:
        return sum(int(file.split()[-2]) for file in input_files(spark, path))

    assert 2 * size(write_table(rows, scratch_dir, "titles")) < size(f"{scratch_dir}/usual")
