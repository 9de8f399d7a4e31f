"""A Merkle manifest of a table of documents: one digest vouches for every row.

Each document is a leaf.  The leaves of a group (a source, say) form a tree in
the order of their ids: every 16 neighbours make one node above them.  The
groups' roots form a last tree, whose root stands for the whole table.  A
document with the digests beside its path proves that it belongs to the table,
unchanged, without any other document.

No sort puts the leaves in order.  The ids of each group form a bitmap of
which only the words that hold ids are kept, with a directory of how many ids
lie before each part.  The rank of an id in it is the place of its leaf.  Leaves
and nodes are then gathered in arrays of 16 slots, keyed by place, and each
round of that makes one level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.stored import stored
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dense_rank_distinct

#: Neighbours that form a node of the next level.
FAN_OUT = 16
#: An id's last bits are its place in a word of the bitmap.
WORD_BITS = 6
#: Each level of the directory counts the ids of 2 ** DIRECTORY_BITS entries of the level below.
DIRECTORY_BITS = 10

#: Trees whose ends are sent to all tasks; an end with its way to the root takes some kilobytes.
BROADCAST_TREES = 10_000

#: The digests to the left and right of each node on the way up.
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in a row, each as its length in bytes, a colon and its text; a null is a dash."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all digests beside a leaf's path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def folded_root(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def _sorted_side(table: DataFrame) -> DataFrame:
    """``table`` as the side of a join that is never broadcast.

    Neighbours share most digests, and bitmaps are regular, so the files of
    such a table are many times smaller than its rows in memory.  By their
    size it would pass for a small one and fill the driver.
    """
    return table.hint("merge")


def _of_tree(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``ends``, which has a row for each ``tree``."""
    few = ends.limit(BROADCAST_TREES + 1).count() <= BROADCAST_TREES
    return rows.join(F.broadcast(ends) if few else _sorted_side(ends), "tree", "left")


# -- places of the leaves ---------------------------------------------------------

def _bitmaps(leaves: DataFrame) -> DataFrame:
    """``tree``, ``word`` and ``bits``: the ids of each tree, 64 in a word; words without ids are left out."""
    bit = F.expr(f"shiftleft(1L, cast(id & {(1 << WORD_BITS) - 1} as int))")
    return leaves.groupBy("tree", F.shiftright("id", WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _with_ids_before(words: DataFrame) -> DataFrame:
    """``words`` with ``before``, the number of ids of the tree in earlier words.

    The directory is a tree too: an entry counts the ids of at most 1024
    entries below, so no window holds more, however the ids are spread.
    """
    level = words.select("tree", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("n"))
    low, high = level.agg(F.min("key"), F.max("key")).first()
    levels = []
    while low is not None and high - low >= 1 << DIRECTORY_BITS:
        levels.append(level.withColumn("parent", F.shiftright("key", DIRECTORY_BITS)))
        level = levels[-1].groupBy("tree", F.col("parent").alias("key")).agg(F.sum("n").alias("n"))
        low, high = low >> DIRECTORY_BITS, high >> DIRECTORY_BITS

    def before(rows: DataFrame, *within: str) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    counted = before(level, "tree").select("tree", "key", "before")
    for below in reversed(levels):
        above = counted.select("tree", F.col("key").alias("parent"), F.col("before").alias("above"))
        inside = before(below, "tree", "parent").join(above, ["tree", "parent"])
        counted = inside.select("tree", "key", (F.col("before") + F.col("above")).alias("before"))
    return words.join(counted.withColumnRenamed("key", "word"), ["tree", "word"])


def _places(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with ``at``, the place in its tree, and ``n``, the tree's size; and the sizes alone."""
    words = stored(_with_ids_before(_bitmaps(leaves)), "id_bitmaps")
    sizes = words.groupBy("tree").agg(F.sum(F.bit_count("bits")).cast("long").alias("n"))
    smaller = F.expr(f"~shiftleft(-1L, cast(id & {(1 << WORD_BITS) - 1} as int))")
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    ranked = leaves.withColumn("word", F.shiftright("id", WORD_BITS)).join(_sorted_side(words), ["tree", "word"])
    return lookup(ranked.withColumn("at", rank).drop("word", "bits", "before"), sizes, "tree"), sizes


# -- levels -----------------------------------------------------------------------

def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``tree``, ``n``, ``at``, ``digest``), and each tree's root.

    A level has a row for each run of neighbours: ``tree``, ``n`` (nodes of
    the tree in this level), ``run`` and ``slots`` (their digests in order).
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    slot = F.col("at") % FAN_OUT
    slots = F.array(*[F.min(F.when(slot == k, F.col("digest"))) for k in range(FAN_OUT)])
    levels, roots = [], nodes.where("n = 1").select("tree", "digest")
    while most > 1:
        runs = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"at div {FAN_OUT}").alias("run")).agg(slots.alias("slots"))
        levels.append(stored(runs, "tree_levels"))
        nodes = levels[-1].select(
            "tree",
            F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"),
            F.col("run").alias("at"),
            F.sha2(F.array_join("slots", ""), 256).alias("digest"),
        )
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // FAN_OUT)
    return levels, roots.groupBy("tree").agg(F.min("digest").alias("digest"))


def _beside(slots: str, slot: Column) -> Column:
    """The digests on either side of a slot, joined."""
    left, right = F.slice(slots, F.lit(1), slot), F.slice(slots, slot + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame | None:
    """The lowest level's runs with ``path``, the way from each run to the top.

    ``tops`` (``tree``, ``path``) says what lies beside the way from each
    tree's root on.  None if no tree has more than one node.
    """
    placed = None
    for runs in reversed(levels):
        # Runs that end in the root of their tree, and those below other nodes.
        found = runs.where(F.col("n") <= FAN_OUT).join(_sorted_side(tops), "tree")
        if placed is not None:
            below = runs.where(F.col("n") > FAN_OUT).join(_sorted_side(_children(placed)), ["tree", "run"])
            found = found.unionByName(below, allowMissingColumns=True)
        placed = stored(found.select("tree", "run", "slots", "path"), "tree_paths")
    return placed


def _children(runs: DataFrame) -> DataFrame:
    """``tree``, ``run`` (a node's place) and ``path`` of every node in ``runs``."""
    nodes = runs.select("tree", "run", "slots", "path", F.posexplode("slots").alias("slot", "digest")).where("digest is not null")
    return nodes.select(
        "tree",
        (F.col("run") * FAN_OUT + F.col("slot")).alias("run"),
        F.concat(F.array(_beside("slots", F.col("slot"))), "path").alias("path"),
    )


def with_proofs(leaves: DataFrame, doc_id: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the digests beside each leaf's way to the root.

    Groups are ordered by the bytes of their names, and rows without a group
    form the first one.  ``folded_root`` of a leaf and its path gives the root.

    Rows that repeat a group and an id are one leaf: the one with the smallest
    digest.  If the others differ from it, their fold does not give the root.
    Rows without id are not in the manifest; their path is null.  Other columns
    are kept, but for those named like the three new ones.  An empty table
    gives an empty table.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "path")]
    rows = stored(
        leaves.select(
            F.col(group).cast("string").alias("group"), F.col(doc_id).cast("long").alias("id"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")
        ),
        "leaves",
    )
    named = dense_rank_distinct(rows, "group", "tree")
    trees = named.unionByName(rows.where("group is null").select("group", F.lit(0).cast("long").alias("tree")).limit(1))
    has_unnamed = rows.where("group is null").limit(1).count()
    # Trees count from 0, whether or not one of them has no name.
    trees = trees.withColumn("tree", F.col("tree") - (1 - has_unnamed))
    placed, sizes = _places(lookup(rows.where("id is not null"), trees, "group"))
    placed = stored(placed, "leaf_places")

    levels, subroots = _levels(placed.select("tree", "n", "at", "digest"))
    subroots = stored(subroots, "subroots")
    forest = subroots.select(F.lit(0).alias("tree"), F.lit(subroots.count()).cast("long").alias("n"), F.col("tree").alias("at"), "digest")
    top_levels, roots = _levels(forest)
    no_path = F.array().cast(PATH)
    top = _paths(top_levels, roots.select("tree", no_path.alias("path")))
    tops = subroots.select("tree", no_path.alias("path")) if top is None else _children(top).select(F.col("run").alias("tree"), "path")
    tops = stored(tops, "subroot_paths")

    root = roots.first()
    ends = subroots.select("tree", F.col("digest").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"))
    ends = _of_tree(ends, tops.withColumnRenamed("path", "top"))
    with_ends = _of_tree(placed.withColumn("run", F.expr(f"at div {FAN_OUT}")), ends)
    runs = _paths(levels, tops)
    if runs is None:
        found = with_ends.withColumn("path", F.col("top"))
    else:
        own = F.array(_beside("slots", (F.col("at") % FAN_OUT).cast("int")))
        found = with_ends.join(_sorted_side(runs), ["tree", "run"], "left").withColumn("path", F.when(F.col("slots").isNull(), F.col("top")).otherwise(F.concat(own, "path")))
    found = found.select("row.*", "subroot", "root", "path")
    unplaced = rows.where("id is null").select(
        "row.*", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("root"), F.lit(None).cast(PATH).alias("path")
    )
    return found.unionByName(unplaced)


def check_documents(docs: DataFrame, columns: Sequence[str], altered: DataFrame, doc_id: str = "doc_id", group: str = "source") -> DataFrame:
    """For every document of ``altered``, whether it is in the manifest of ``docs`` as it stands: ``doc_id`` and ``verified``.

    Ids tell the documents of both tables apart.  A document that ``docs``
    does not have is not verified.
    """
    proofs = with_proofs(docs.select(doc_id, group, leaf_digest(*map(F.col, columns)).alias("leaf")), doc_id, group)
    presented = altered.select(doc_id, leaf_digest(*map(F.col, columns)).alias("presented"))
    both = presented.join(proofs.select(doc_id, "root", "path"), doc_id, "left")
    return both.select(doc_id, F.coalesce(folded_root("presented", "path") == F.col("root"), F.lit(False)).alias("verified"))
