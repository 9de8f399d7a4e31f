"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import checkpoint_base, new_build_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    This cuts the lineage: a lost executor, or a second use of the table,
    starts from the files instead of repeating the work behind them.  The
    files are compressed and later readers take only the columns they need,
    unlike a row checkpoint.
    """
    spark = df.sparkSession
    path = f"{checkpoint_base(spark)}/text/{name}/{new_build_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sum_before(parts: DataFrame, order: str, total: str, within: list[str] | None = None) -> DataFrame:
    """``parts`` with ``before``: the sum of ``total`` over the parts ahead in ``order``.

    ``parts`` has a row for each partition of a large table (or each group in
    one), so this second pass of a distributed prefix sum is a small window.
    """
    ahead = Window.partitionBy(*(within or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum(total).over(ahead), F.lit(0)).cast("long"))
