"""Raw ``user::movie::rating::seconds`` text drops of the legacy export.

Lines are read as plain text (never as quoted CSV).  A line is valid only
with exactly four ``::`` fields that, after trimming spaces, are an integer
user id, an integer item id, a plain decimal star value and a time in range.
Commas, tabs, NaN, blank and comment lines are rejected with their file and
line number.  Repeated identical lines each give a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import is_valid_epoch, parse_integer, parse_stars, strip_line

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FIELD_SEPARATOR = "::"


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATING_LINES_SCHEMA).parquet(path)


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Split each line and type its fields; invalid parts become null."""
    parts = F.split(strip_line("line"), FIELD_SEPARATOR, -1)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_n_fields"),
        parse_integer(_field(parts, 0)).alias("user_id"),
        parse_integer(_field(parts, 1)).alias("item_id"),
        parse_stars(_field(parts, 2)).alias("rating"),
        parse_integer(_field(parts, 3)).alias("rated_at"),
    )
    reason = (
        F.when(F.col("_n_fields") != 4, F.lit("not_four_fields"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("item_id").isNull(), F.lit("bad_item_id"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .when(~is_valid_epoch("rated_at"), F.lit("bad_rated_at"))
    )
    return parsed.withColumn("reason", reason).drop("_n_fields")


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (ratings, rejects) parsed from raw rating lines."""
    parsed = parse_fields(lines)
    ratings = parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "rated_at"
    )
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return ratings, rejects
