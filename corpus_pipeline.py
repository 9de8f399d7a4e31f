"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is written as Parquet before the next stage reads it.  A stopped run loses at
most the stage it was in, and no stage's plan carries those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, mixing, ngram_join, packing, quality
from reelrank.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that are not prose, and documents with too little left."""
    return quality.keep_good(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with similar sets of five-word shingles."""
    return ngram_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources' words have the target proportions."""
    words = F.size(quality.words_of(F.coalesce(F.col("text"), F.lit("")))).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "document_sizes")
    return mixing.mix(docs, mixing.plan_sources(sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Concatenate all token ids and cut them into training sequences."""
    return packing.pack(packing.encode_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("ngram_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
