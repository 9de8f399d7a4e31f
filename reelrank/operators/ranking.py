"""Distributed dense ranking of distinct values.

Numbering new users by the sorted order of their sheet ids needs a global
dense rank.  A window with no partition would sort every id on one task.
Here the distinct ids are range-partitioned and sorted within partitions,
materialized (so the partition contents are fixed), counted per partition,
and each id's rank is its partition's offset plus its position inside the
partition.  Only one count per partition reaches the Spark driver.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize


def dense_rank_distinct(df: DataFrame, column: str, rank_col: str = "rank") -> DataFrame:
    """(column, rank) for every distinct non-null value, rank 1 for the smallest."""
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .repartitionByRange(n_parts, column)
        .sortWithinPartitions(column)
        .withColumn("_part", F.spark_partition_id())
    )
    ids = materialize(ids)
    counts = sorted(
        (r["_part"], r["n"]) for r in ids.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = {}
    running = 0
    for part, n in counts:
        offsets[part] = running
        running += n
    offset_map = F.create_map(*chain.from_iterable((F.lit(p), F.lit(o)) for p, o in offsets.items())) \
        if offsets else F.create_map()
    within = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return ids.select(
        column, (F.element_at(offset_map, F.col("_part")) + within).cast("bigint").alias(rank_col)
    )
