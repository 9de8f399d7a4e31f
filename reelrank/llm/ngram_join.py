"""Similarity join of documents on word shingles, by vertical partitioning.

The shingles of all documents have one global order (their hashes), which is
cut into fragments.  A document's set falls into one segment for each
fragment; two documents' overlap is counted in each fragment separately, and
the counts are summed for each pair.  So no task needs two whole sets, and a
document that is compared with many others is spread over the fragments.

Only pairs that can reach the threshold are counted:

- Equal sets form a class, and one document stands for each.
- Sketches put similar sets into common buckets; documents alone in all their
  buckets are done.  (A pair at the threshold escapes with a probability of
  about one in a thousand million.)
- A shingle that only one of the remaining documents has is in no overlap, so
  the number of the others bounds the similarity of a pair from above.  This
  removes most pairs inside a family of edited copies.
- A document is first compared with one reference near it.  What is connected
  by then needs no further count (see ``similar_sets``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import similar_sets, text_bytes
from reelrank.llm.shingles import Sketcher, shingle_sets
from reelrank.llm.stored import stored

#: The order of shingles is cut into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 4
FRAGMENTS = range(1 << FRAGMENT_BITS)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_digest`` and ``buckets`` of every document; the last two null if empty."""
    sketcher = Sketcher(percent / 100)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_bytes.slices(batch["text"]):
                sets = shingle_sets(texts, words)
                lengths = np.array([len(s) for s in sets if len(s)], np.int64)
                keys = iter(sketcher.keys(np.concatenate(sets), np.cumsum(lengths) - lengths).tolist())
                columns = {
                    "doc_id": batch["doc_id"].slice(row, len(texts)),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "shingles": pa.array([s.tobytes() if len(s) else None for s in sets], pa.binary()),
                    "buckets": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_shingles long, shingles binary, buckets array<long>"
    return docs.mapInArrow(sketch, schema).select(
        "doc_id", "n_shingles", F.sha2("shingles", 256).alias("set_digest"), "buckets"
    )


def _segments(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``fragment`` and ``shingles`` for every fragment in which a document has any."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for batch in batches:
            for row, texts in text_bytes.slices(batch["text"]):
                ids, fragments, segments = [], [], []
                for doc, whole in zip(batch["doc_id"].slice(row, len(texts)).to_pylist(), shingle_sets(texts, words), strict=True):
                    for fragment, segment in enumerate(np.split(whole.view(np.int64), np.searchsorted(whole, borders))):
                        if len(segment):
                            ids.append(doc)
                            fragments.append(fragment)
                            segments.append(segment)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(ids, pa.int64()), "fragment": pa.array(fragments, pa.int32()), "shingles": pa.array(segments, pa.list_(pa.int64()))}
                )

    return docs.mapInArrow(cut, "doc_id long, fragment int, shingles array<long>")


def _total(counts: str | Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda so_far, n: so_far + n)


def _most_shared(x: Column, y: Column) -> Column:
    """Two documents share at most the lesser of their counts in each fragment, inside a third one and outside it."""
    return sum(_total(F.zip_with(x[side], y[side], lambda a, b: F.least(a, b))) for side in ("inside", "outside"))


def _comparison(segments: DataFrame, sizes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Counts overlaps of pairs: in each fragment separately, then summed for the pair."""
    of_a = segments.select(F.col("doc_id").alias("a"), "fragment", F.col("shingles").alias("in_a"))
    of_b = segments.select(F.col("doc_id").alias("b"), "fragment", F.col("shingles").alias("in_b"))
    n_a = sizes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), "shared")
    n_b = sizes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"))
    part = F.size(F.array_intersect("in_a", "in_b"))
    parts = [F.sum(F.when(F.col("fragment") == k, part).otherwise(0)) for k in FRAGMENTS]

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        counted = pairs.join(of_a, "a").join(of_b, ["b", "fragment"]).groupBy("a", "b").agg(F.array(*parts).alias("inside"))
        # Shingles that no other set has are in no overlap, so they don't count as outside.
        relation = F.struct("inside", F.array(F.col("shared") - F.col("overlap")).alias("outside")).alias("relation")
        both = counted.withColumn("overlap", _total("inside")).join(n_a, "a").join(n_b, "b")
        return both.select("a", "b", "n_a", "n_b", "overlap", relation)

    return compare


def connect(buckets: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another one.

    ``buckets`` (``doc_id``, ``bucket``) says which sets may be similar,
    ``segments`` (``doc_id``, ``fragment``, ``shingles``) has their members.
    A set that is linked with none is not listed.
    """
    own = (
        segments.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    sizes = segments.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("n_shingles")).join(own, "doc_id", "left")
    sizes = sizes.withColumn("shared", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    able = stored(sizes.where(100 * F.col("shared") >= percent * F.col("n_shingles")).drop("own"), "candidates")
    members = buckets.join(able, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "bucket").distinct()
    return similar_sets.connect(stored(members, "candidate_buckets"), _comparison(segments, able), _most_shared, percent)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar sets of ``words``-word shingles.

    Two documents are linked when their overlap is at least ``percent`` per
    cent of their union.  Words are divided by white space, and A to Z count
    as lower case.

    Columns: ``doc_id`` (long), ``n_shingles``, ``component_id`` (the smallest
    id reachable by links, the document itself included).  A text with fewer
    words than a shingle counts as one shingle; a text without words, or null,
    is linked with nothing.  Rows that repeat an id with the same text are
    linked like any other equal texts.  Other columns are not looked at.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs, words, percent), "shingle_sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    ones = sketches.join(classes.select(F.col("first_id").alias("doc_id"), "set_digest"), ["doc_id", "set_digest"])
    buckets = stored(ones.dropDuplicates(["doc_id"]).select("doc_id", F.explode("buckets").alias("bucket")), "buckets")

    shared_buckets = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    open_buckets = stored(buckets.join(shared_buckets, "bucket"), "shared_buckets")
    open_docs = docs.join(open_buckets.select("doc_id").distinct(), "doc_id", "left_semi")
    # A repeated row would count twice in sizes and overlaps.
    segments = stored(_segments(open_docs.dropDuplicates(["doc_id"]), words), "segments")
    groups = connect(open_buckets, segments, percent)

    # From documents to the one that stands for their set, and on to its component.
    return (
        sketches.select("doc_id", "n_shingles", "set_digest")
        .join(classes, "set_digest", "left")
        .join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; same columns as ``docs``."""
    groups = similar_documents(docs, doc_id, text, words, percent)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col(doc_id).cast("long") == F.col("__gone"), "left_anti")
