"""Removing lines that other documents have too, also with small changes.

Equal lines are one from the start.  Different lines are compared by their
sets of character shingles: MinHash signatures put similar ones into common
buckets, the exact Jaccard similarity of the candidates decides, and
union-find over the links gives groups.  The first occurrence of each group
stays, by document id and line number; all others go.  Lines shorter than a
shingle are compared as a whole, and blank lines stay.

A line with thousands of variants does not cost millions of comparisons, and
no link between lines of a bucket is lost (see ``similar_sets``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import similar_sets, text_bytes
from reelrank.llm.shingles import Sketcher, character_shingles
from reelrank.llm.stored import stored
from reelrank.operators.joins import bounded_broadcast

SHINGLE_CHARACTERS = 10
PERCENT = 80
#: Text taken at a time; the arrays made from it then stay in a processor's cache.
BLOCK_BYTES = 500_000
#: The shingles in which a line differs from a reference are marked in a map of 64 times so many bits.
MAP_WORDS = 8
#: Share of pairs at the threshold that no bucket brings together.
MISS = 0.005


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    numbered = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return numbered.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64(F.lower("line")))


def _buckets(lines: DataFrame) -> DataFrame:
    """``key`` and ``bucket`` of every line that has shingles; a line that recurs nearby is given once."""
    sketcher = Sketcher(PERCENT / 100, MISS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_bytes.slices(batch["line"]):
                keys, first = np.unique(batch["key"].slice(row, len(texts)).to_numpy(), return_index=True)
                for at, block in text_bytes.slices(texts.take(pa.array(first)), BLOCK_BYTES):
                    members, begin = character_shingles(block.to_pylist(), SHINGLE_CHARACTERS)
                    buckets = sketcher.keys(members, begin[:-1])
                    of_line = np.repeat(keys[at : at + len(block)], sketcher.bands)
                    yield pa.RecordBatch.from_pydict({"key": of_line, "bucket": buckets.ravel()})

    return lines.where(F.length("line") >= SHINGLE_CHARACTERS).select("key", "line").mapInArrow(sketch, "key long, bucket long")


def _compared(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How the lines of each pair differ, for all pairs at once."""
    n, found = batch.num_rows, []
    # One sort does for all: a number holds the pair, then its shingle's hash as far as there is room, and at last the side.
    pair_bits = n.bit_length()
    for side, column in enumerate(("line_a", "line_b")):
        shingles, begin = character_shingles(batch[column].to_pylist(), SHINGLE_CHARACTERS)
        pairs = np.repeat(np.arange(n, dtype=np.uint64), np.diff(begin)) << np.uint64(64 - pair_bits)
        found.append(np.sort(pairs | (shingles >> np.uint64(pair_bits + 1) << np.uint64(1)) | np.uint64(side)))
        found[side] = found[side][np.diff(found[side], prepend=np.uint64(1 - side)) != 0]
    members = np.sort(np.concatenate(found))
    again = np.append(members[1:] >> np.uint64(1) == members[:-1] >> np.uint64(1), False)[: len(members)]
    # 1 is a shingle of the line alone, 2 one of the reference alone, 3 one of both.
    found_in = np.where(again, 3, 1 + (members & np.uint64(1)).astype(np.int64))
    first = np.append(True, ~again[:-1])[: len(members)]
    members, found_in = members[first] >> np.uint64(1), found_in[first]
    pairs = (members >> np.uint64(63 - pair_bits)).astype(np.int64)
    extra, missing, overlap = (np.bincount(pairs[found_in == k], minlength=n) for k in (1, 2, 3))
    columns = {"a": batch["a"], "b": batch["b"], "n_a": extra + overlap, "n_b": missing + overlap, "overlap": overlap}
    for k, name, count in ((1, "extra", extra), (2, "missing", missing)):
        marked = np.zeros((n, 64 * MAP_WORDS), bool)
        marked[pairs[found_in == k], (members[found_in == k] % np.uint64(64 * MAP_WORDS)).astype(np.int64)] = True
        words = np.packbits(marked, axis=1).view(np.int64)
        columns |= {name: count, f"{name}_unmarked": count - marked.sum(axis=1)}
        columns[f"{name}_map"] = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * MAP_WORDS, words.ravel())
    return pa.RecordBatch.from_pydict(columns)


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the number of shingles of either line, that of common ones, and in which others they differ."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lines in text_bytes.slices(batch["line_a"], BLOCK_BYTES):
                for part, others in text_bytes.slices(batch["line_b"].slice(row, len(lines)), BLOCK_BYTES):
                    yield _compared(batch.slice(row + part, len(others)))

    of_a, of_b = (texts.select(F.col("key").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "line_a", "line_b")
    differences = [f"{side}{part}" for side in ("extra", "missing") for part in (" long", "_unmarked long", "_map array<long>")]
    counted = both.mapInArrow(compare, ", ".join(["a long, b long, n_a long, n_b long, overlap long", *differences]))
    return counted.withColumn("relation", F.struct("n_b", *[name.split()[0] for name in differences]))


def _most_shared(x: Column, y: Column) -> Column:
    """The most shingles two lines can share, by what each has beyond the same third line and what each lacks of it."""

    def common(side: str) -> Column:
        marked = sum(F.bit_count(F.get(x[f"{side}_map"], F.lit(k)).bitwiseAND(F.get(y[f"{side}_map"], F.lit(k)))) for k in range(MAP_WORDS))
        # Shingles that fell on a mark of another one are not counted by the map.
        return F.least(x[side], y[side], marked + F.least(x[f"{side}_unmarked"], y[f"{side}_unmarked"]))

    return x["n_b"] - x["missing"] - y["missing"] + common("missing") + common("extra")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier one, in any document.

    Columns: ``doc_id`` and ``removed``, the numbers of those lines from 0.
    Documents without such lines, null texts and rows without id are not
    listed.  Rows that repeat a document are one document.
    """
    lines = _lines(docs, doc_id, text)
    in_bucket = Window.partitionBy("bucket")
    found = _buckets(lines).withColumn("others", F.min("key").over(in_bucket) < F.max("key").over(in_bucket))
    buckets = stored(found.where("others").select("key", "bucket").distinct(), "line_buckets")
    candidates = bounded_broadcast(buckets.select("key").distinct())
    some = lines.select("key", "line").join(candidates, "key", "left_semi")
    texts = stored(some.groupBy("key").agg(F.min("line").alias("line")), "line_texts")
    groups = similar_sets.connect(buckets.withColumnRenamed("key", "node"), lambda pairs: _compare(pairs, texts), _most_shared, PERCENT)
    groups = groups.withColumnRenamed("node", "key")

    places = lines.where("doc_id is not null").select("doc_id", "line_no", "key")
    grouped = stored(
        places.join(groups, "key", "left").select(
            F.struct("doc_id", "line_no").alias("place"), F.coalesce("component", "key").alias("component")
        ),
        "line_places",
    )
    firsts = grouped.groupBy("component").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    later = grouped.join(firsts.select("component", "first"), "component").where("place != first")
    return later.groupBy("place.doc_id").agg(F.array_sort(F.collect_set("place.line_no")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; same columns and rows as ``docs``."""
    removed = repeated_lines(docs, doc_id, text).select(F.col("doc_id").alias("__id"), F.col("removed").alias("__removed"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("__removed", i)), "\n")
    cleaned = F.when(F.col("__removed").isNull(), F.col(text)).otherwise(left)
    return docs.join(removed, F.col(doc_id) == F.col("__id"), "left").withColumn(text, cleaned).select(*docs.columns)
