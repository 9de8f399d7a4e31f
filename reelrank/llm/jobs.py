"""The text operators applied to the tables in a source folder.

Each job takes ``(spark, source_dir)``, reads the whole table it is about and
returns a DataFrame with one row for each document (or page, or piece).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    exact_dedup,
    line_dedup,
    merkle_manifest,
    mixing,
    ngram_join,
    packing,
    passage_dedup,
    personal_data,
    quality,
    sharding,
    site_labels,
    token_alignment,
    token_files,
    url_filter,
)
from reelrank.llm.stored import stored
from reelrank.operators.joins import lookup
from reelrank.sources.tables import checkpoint_base, new_build_id

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: One document in so many is altered to try out the manifest.
ALTERED_ONE_IN = 5

URL_RULES = (
    url_filter.Rule("net", "/", allow=False),
    url_filter.Rule("example.net", "/en/", allow=True),
    url_filter.Rule("example.com", "/de/", allow=False),
    url_filter.Rule("org", "/fr/", allow=True),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat an earlier line of any document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    removed = line_dedup.repeated_lines(docs)
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return counted.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether the line rules keep it."""
    judged = quality.judge(_table(spark, source_dir, "documents").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(
        "doc_id", *(F.col(f"quality.{name}") for name in fields), F.length("quality.clean_text").alias("clean_chars")
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text: the latest, by id."""
    found = exact_dedup.find_copies(_table(spark, source_dir, "documents"), keep="largest")
    return found.withColumnRenamed("digest", "text_sha256")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the first of those it is linked with by nearly equal sets of four-word shingles."""
    return ngram_join.similar_documents(_table(spark, source_dir, "documents"), words=4, percent=85)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow each page's address: by rule, else by a model of labelled sites."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, site_labels.labelled_sites(spark)).drop("url")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans with the tagger's."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of the ids found there."""
    sequences = packing.pack(packing.encode_documents(_table(spark, source_dir, "documents")))
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    own_ids = F.substring(F.col("ids"), F.col("piece.offset").cast("int") * 4 + 1, F.col("piece.length").cast("int") * 4)
    return pieces.select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        F.crc32(own_ids).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document: near equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.assign_shards(rows, group="text_hash", size="size", order="doc_id", shards=SHARDS)
    return placed.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as read back from the token files written for the whole table."""
    docs = _table(spark, source_dir, "documents")
    folder = f"{checkpoint_base(spark)}/text/token_files/{new_build_id()}"
    manifest = token_files.write_token_files(docs, folder)
    return token_files.read_token_files(spark, manifest, docs.schema["doc_id"].dataType)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, beside its source's size and target."""
    docs = _table(spark, source_dir, "documents")
    sizes = stored(
        docs.select("doc_id", "source", F.size(quality.words_of(F.coalesce(F.col("text"), F.lit("")))).cast("long").alias("size")),
        "document_sizes",
    )
    plan = mixing.plan_sources(sizes)
    by_source = plan.select("source", "source_size", "target")
    counted = lookup(mixing.with_copies(sizes, plan), by_source, "source")
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof that it is in the table's manifest, tried on a copy in which some texts have lost their capitals."""
    docs = _table(spark, source_dir, "documents")
    fixed = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.leaf_digest(*fixed, F.col("text"))
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    is_altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_ONE_IN == 0
    presented = F.when(is_altered, merkle_manifest.leaf_digest(*fixed, small)).otherwise(leaf)
    proofs = merkle_manifest.with_proofs(docs.select("doc_id", "source", leaf.alias("leaf"), presented.alias("presented")))
    folded = proofs.withColumn("folded_root", merkle_manifest.folded_root("presented", "path"))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest("path").alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )


def token_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in every document, and how common these links are in all."""
    return token_alignment.align_documents(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document lie in passages that occur earlier, and a digest of the others."""
    found = passage_dedup.repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("passages.kept")).alias("n_removed"),
        F.size("passages.begins").cast("long").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )
