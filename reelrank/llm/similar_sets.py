"""Connecting similar sets that share buckets, without comparing all pairs of a bucket.

Only what is connected matters, not each link.  So every set is first compared
with one reference, the most central set near it.  In a family of thousands of
copies that is the same one for nearly all, and most are connected by one
comparison each.

A bucket in which some sets are still apart then gets a common reference.  How
two sets differ from it bounds what they can have in common with each other;
only pairs within that bound are compared, again first one for each set.  No
link between sets that are apart is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.stored import stored

#: What a comparison of ``a`` with ``b`` tells: the sizes of both and of their overlap, and in ``relation`` anything from
#: which the overlap of two sets can be bounded that were both compared with the same ``b``.
COMPARED = ("a", "b", "n_a", "n_b", "overlap", "relation")


def reaches(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether an overlap is enough for two sets of these sizes: at least ``percent`` per cent of their union."""
    return (100 + percent) * overlap >= percent * (n_a + n_b)


def _links(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(reaches(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _with_references(buckets: DataFrame) -> DataFrame:
    """``buckets`` with ``reference``: of all sets that lead a bucket of this one, the one with the most company."""
    company = buckets.groupBy("bucket").agg(F.count("*").alias("n"))
    central = buckets.join(company, "bucket").groupBy("node").agg((-F.sum("n")).alias("company"))
    ranked = stored(buckets.join(central, "node").select("bucket", "node", F.struct("company", "node").alias("rank")), "ranked_sets")
    leaders = ranked.groupBy("bucket").agg(F.min("rank").alias("leader"))
    references = ranked.join(leaders, "bucket").groupBy("node").agg(F.min("leader").alias("reference"))
    return stored(ranked.drop("rank").join(references, "node"), "set_references")


def _split_buckets(placed: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``placed`` in buckets that hold several components, with ``component`` and the bucket's ``common`` reference."""
    groups = components(links)
    found = placed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = found.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("split"), F.min("reference").alias("common")
    )
    return stored(found.join(split.where("split").drop("split"), "bucket"), "split_buckets")


def connect(
    buckets: DataFrame, compare: Callable[[DataFrame], DataFrame], most_shared: Callable[[Column, Column], Column], percent: int
) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another one.

    ``buckets`` (``node``, ``bucket``, no row twice) says which sets may be
    similar.  ``compare`` takes pairs (``a``, ``b``) and gives the columns of
    ``COMPARED``; it may leave out pairs that have nothing in common.
    ``most_shared`` bounds the overlap of two sets from above by their
    relations to a third.
    """
    placed = _with_references(buckets)
    pairs = placed.select(F.col("node").alias("a"), F.col("reference.node").alias("b")).where("a != b").distinct()
    compared = stored(compare(pairs).select(*COMPARED), "compared_sets")
    links = _links(compared, percent)

    apart = _split_buckets(placed, links)
    others = apart.where("reference != common and node != common.node").select(F.col("node").alias("a"), F.col("common.node").alias("b"))
    compared = compared.unionByName(stored(compare(others.distinct()).select(*COMPARED), "compared_sets"))
    links = _links(compared, percent)

    rest = _split_buckets(placed, links).where("node != common.node")
    in_buckets = rest.groupBy("node").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    known = compared.select(F.col("a").alias("node"), F.col("b").alias("with"), F.col("n_a").alias("n"), "relation")
    measured = rest.withColumn("with", F.col("common.node")).join(known, ["node", "with"]).join(in_buckets, "node")
    measured = stored(measured.select("bucket", "node", "component", "n", "relation", "buckets"), "unconnected_sets")
    possible = stored(_possible_pairs(measured, most_shared, percent).distinct(), "possible_pairs")
    near = stored(_links(compare(_nearest(possible)), percent), "near_links")
    more = _links(compare(_still_apart(possible, near)), percent)
    return components(links.unionByName(near).unionByName(more))


def _nearest(possible: DataFrame) -> DataFrame:
    """One pair for each set and side, with the same partner for all sets of a dense family: that connects most of it."""
    to_b, to_a = possible.groupBy("a").agg(F.min("b").alias("b")), possible.groupBy("b").agg(F.min("a").alias("a"))
    return to_b.unionByName(to_a).distinct()


def _still_apart(possible: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs of ``possible`` that ``links`` between such pairs did not connect."""
    between = possible.join(links, ["a", "b"], "left_semi").select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    joined = stored(components(between), "joined_components")
    for side in "ab":
        group = joined.select(F.col("node").alias(f"component_{side}"), F.col("component").alias(f"group_{side}"))
        possible = possible.join(group, f"component_{side}", "left")
    groups = [F.coalesce(f"group_{side}", f"component_{side}") for side in "ab"]
    return possible.where(groups[0] != groups[1]).select("a", "b")


def _possible_pairs(sets: DataFrame, most_shared: Callable[[Column, Column], Column], percent: int) -> DataFrame:
    """Pairs in a common bucket, but in different components, whose bound allows a link; each from its first common bucket."""
    x, y = sets.alias("x"), sets.alias("y")
    most = most_shared(F.col("x.relation"), F.col("y.relation"))
    is_first = F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.bucket")
    possible = reaches(most, F.col("x.n"), F.col("y.n"), percent) & is_first
    found = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component")) & possible)
    return found.select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.component").alias("component_a"), F.col("y.component").alias("component_b")
    )
