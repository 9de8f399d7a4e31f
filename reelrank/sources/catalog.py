"""The raw ``movie::title::genres`` catalog.

Each line is split on ``::`` into at most three fields; the third keeps the
rest of the line, missing fields are empty strings, and every field is
trimmed of spaces.  The genre string is one opaque key and is never split on
``|``.  When an id is listed more than once, its lowest line wins.  The
release year is the first four-digit number in parentheses in the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import parse_integer, release_year, strip_line

MOVIE_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)


def read_movie_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MOVIE_LINES_SCHEMA).parquet(path)


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.coalesce(F.get(parts, i), F.lit("")))


def split_catalog_lines(lines: DataFrame) -> DataFrame:
    parts = F.split(strip_line("line"), "::", 3)
    return lines.select(
        "line_no",
        "line",
        parse_integer(_field(parts, 0)).alias("item_id"),
        _field(parts, 1).alias("title"),
        _field(parts, 2).alias("genres"),
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Lines whose first field is not an integer id."""
    return (
        split_catalog_lines(lines)
        .filter(F.col("item_id").isNull())
        .select("line_no", "line", F.lit("no_integer_id").alias("reason"))
    )


def parse_movie_catalog(lines: DataFrame) -> DataFrame:
    """One row per distinct item_id: title, genres and release year."""
    fields = split_catalog_lines(lines).filter(F.col("item_id").isNotNull())
    first = F.min(F.struct("line_no", "title", "genres")).alias("first")
    return (
        fields.groupBy("item_id")
        .agg(first)
        .select(
            "item_id",
            F.col("first.title").alias("title"),
            F.col("first.genres").alias("genres"),
            release_year(F.col("first.title")).alias("release_year"),
        )
    )
