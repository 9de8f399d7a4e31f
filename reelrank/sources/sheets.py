"""Rating sheets: the list a new user fills in, and the sheets that come back.

A sheet row's typed rating counts only when, trimmed of spaces, it is a plain
decimal star value; anything else (blank, ``4,5``, ``five``, ``NaN``, ``6``,
``0``) means unrated.  Non-blank entries that could not be read are reported
with their sheet and row.  Blank rows (no item) are dropped, and an item
listed twice on one sheet keeps its lowest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import parse_stars

RATING_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)


def read_rating_sheets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATING_SHEETS_SCHEMA).parquet(path)


def _typed(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("rating_text", F.trim(F.col("rating"))).withColumn(
        "stars", parse_stars(F.col("rating_text"))
    )


def parse_rating_sheets(sheets: DataFrame) -> DataFrame:
    """One row per (sheet_id, item_id) with the rating as a star value or null."""
    typed = _typed(sheets.filter(F.col("item_id").isNotNull()))
    first = F.min(F.struct("row_no", "title", "stars", "submitted_at")).alias("first")
    return (
        typed.groupBy("sheet_id", "item_id")
        .agg(first)
        .select(
            "sheet_id",
            "item_id",
            F.col("first.row_no").alias("row_no"),
            F.col("first.title").alias("title"),
            F.col("first.stars").alias("rating"),
            F.col("first.submitted_at").alias("submitted_at"),
        )
    )


def unreadable_sheet_ratings(sheets: DataFrame) -> DataFrame:
    """Non-blank typed ratings that are not star values, with sheet and row."""
    typed = _typed(sheets)
    return typed.filter(
        F.col("rating_text").isNotNull()
        & (F.col("rating_text") != F.lit(""))
        & F.col("stars").isNull()
    ).select("sheet_id", "row_no", "item_id", F.col("rating").alias("typed_rating"))


def blank_rating_sheet(item_counts: DataFrame, catalog: DataFrame, min_ratings: int = 1000) -> DataFrame:
    """Movies with more than ``min_ratings`` ratings, titled, with an empty rating.

    ``item_counts`` holds (item_id, n); the catalog lookup is a left join so an
    unknown item keeps a null title.
    """
    popular = item_counts.filter(F.col("n") > F.lit(min_ratings)).select("item_id")
    return popular.join(catalog.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", F.lit(None).cast("string").alias("rating")
    )


def write_sheet_csv(sheet: DataFrame, path: str) -> str:
    """Write the sheet as one CSV file with a header, the form a person fills in.

    Quotes inside titles are doubled, as spreadsheet programs expect.  The
    sheet lists popular movies only, so one task writes it.
    """
    one = sheet.coalesce(1).sortWithinPartitions("item_id")
    one.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path
