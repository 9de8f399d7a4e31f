"""Exact deduplication by merging sorted runs of digests in a tree.

Every input partition forms a run: its documents' digests, sorted, with one
surviving identifier per digest.  Groups of runs merge into larger runs,
round by round, until one run is left; each merge combines equal digests and
keeps the winning identifier.  The answers then travel back down the same
tree.

A text with a million copies therefore never meets in one task: each merge
sees it at most once per run, and a way back down reaches only the copies of
one partition.  A single grouping by digest would count as well, but giving
every copy its answer would join a million rows on one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored

#: Runs that merge into one in each round.
FAN_IN = 16

#: Two texts are equal when digest, length and a second, unrelated hash all agree.
IDENTITY = ("digest", "length", "second_hash")


def _survivor(identifier: Column, keep: str) -> Column:
    if keep == "smallest":
        return F.min(identifier)
    if keep == "largest":
        return F.max(identifier)
    raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")


def _merge(runs: DataFrame, keep: str) -> DataFrame:
    return runs.groupBy("run", *IDENTITY).agg(
        _survivor(F.col("survivor"), keep).alias("survivor"), F.sum("copies").alias("copies")
    )


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: ``doc_id``, ``keep_id`` (the document that stays), ``group_size``
    (rows with this text), ``kept``, and ``digest`` (SHA-256 of the UTF-8
    text, lowercase hex).

    A null text equals an empty one.  A row that repeats another one, id
    included, counts as a copy, and exactly one of them is kept.  A row
    without id stays only if none of its copies has one.  Other columns are
    not looked at, and an empty table gives an empty table.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    has_id = F.col(doc_id).isNotNull()
    # Ids first, rows after them: the row number decides between rows that repeat an id.
    identifier = F.struct(
        (has_id if keep == "largest" else ~has_id).alias("rank"),
        F.col(doc_id).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = stored(
        docs.select(
            F.spark_partition_id().cast("long").alias("run"),
            F.sha2(body, 256).alias("digest"),
            F.octet_length(body).alias("length"),
            F.xxhash64(body).alias("second_hash"),
            identifier.alias("survivor"),
            F.lit(1).cast("long").alias("copies"),
        ),
        "digests",
    )
    last_run = leaves.agg(F.max("run")).first()[0] or 0

    levels = [stored(_merge(leaves, keep), "digest_runs")]
    while last_run > 0:
        last_run //= FAN_IN
        above = levels[-1].withColumn("run", F.expr(f"run div {FAN_IN}"))
        levels.append(stored(_merge(above, keep), "digest_runs"))

    answers = levels.pop()
    while levels:
        answers = _answer(levels.pop(), answers, F.expr(f"run div {FAN_IN}"))
    answered = _answer(leaves.withColumn("own", F.col("survivor")), answers, F.col("run"), "own")
    return answered.select(
        F.col("own.id").alias("doc_id"),
        F.col("survivor.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("own.row") == F.col("survivor.row")).alias("kept"),
        "digest",
    )


def _answer(runs: DataFrame, answers: DataFrame, parent: Column, *more: str) -> DataFrame:
    """``runs`` with the survivor and the number of copies that the run above has found."""
    return (
        runs.drop("survivor", "copies")
        .withColumn("parent", parent)
        .join(answers.withColumnRenamed("run", "parent"), ["parent", *IDENTITY])
        .select("run", *IDENTITY, *more, "survivor", "copies")
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text; same columns as ``docs``."""
    kept = find_copies(docs, doc_id, text, keep).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("digest").alias("__digest")
    )
    keyed = docs.withColumn("__digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    same = keyed[doc_id].eqNullSafe(kept["__id"]) & (keyed["__digest"] == kept["__digest"])
    # Rows that repeat both id and text all match; one of them stays.
    return keyed.join(kept, same, "left_semi").dropDuplicates([doc_id, "__digest"]).drop("__digest")
