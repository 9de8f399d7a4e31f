"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a share of all tokens by its weight.  Its repetition rate is
target over size: a document is taken ``floor(rate)`` times, and once more
with the remaining fraction as probability.  The draw is a hash of the
document's id, so reruns agree whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.stored import stored
from reelrank.operators.joins import lookup

#: No document is taken more often than this.
MOST_COPIES = 3
#: Weights of the sources in their order, beginning again after the last.
WEIGHTS = (1, 2, 3)
#: Seeds tried for each source; the one whose draw comes closest to the target is used.
SEEDS = 32


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target of each source, from a table of ``source`` and ``source_size``.

    Sources are ordered by code point, null last.  A target stops at
    ``most_copies`` times the source's size, and what is left is shared among
    the others by weight until none is above.  Sources with the least room for
    their weight reach the limit first; in that order, the share for a unit of
    weight grows with each limited source and falls after the last, so its
    maximum is the final share.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size"))
    everything = Window.partitionBy()
    ahead = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(ahead), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))
    shared = limited.withColumn("share", left / weight_left)
    target = F.least(F.col("limit").cast("double"), F.max("share").over(everything) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    # The lowest 52 bits of the hash as a number from 0 to 1.
    draw = F.xxhash64(doc_id, seed).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """How often to take the documents of each source.

    Columns: ``source``, ``source_size``, ``target``, ``rate``, ``seed``.
    ``size`` names a column with each document's tokens (or words); null
    counts as 0.  A null source is a source of its own.  An empty table gives
    an empty plan.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = stored(targets(sizes).withColumn("rate", rate), "source_rates")
    drawn = lookup(rows, rates.select("source", "rate"), "source").groupBy("source").agg(
        *(F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS))
    )
    misses = lookup(drawn, rates, "source").withColumn(
        "best", F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS))))
    )
    return stored(misses.select("source", "source_size", "target", "rate", F.col("best.seed").alias("seed")), "source_plan")


def with_copies(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source", into: str = "copies") -> DataFrame:
    """``docs`` with the number of times the mix takes each document."""
    rule = plan.select(F.col("source").alias(source), F.struct("rate", "seed").alias("__rule"))
    return lookup(docs, rule, source).withColumn(into, _copies(F.col("__rule.rate"), F.col(doc_id), F.col("__rule.seed"))).drop("__rule")


def mix(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as planned; same columns as ``docs``."""
    counted = with_copies(docs, plan, doc_id, source, into="__copies")
    return counted.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), F.col("__copies").cast("int")))).drop("__copies", "__copy")
