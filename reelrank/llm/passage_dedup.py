"""Removing passages that occur earlier in the corpus, to the byte.

Of each string of 100 bytes only the first occurrence stays; where such
strings overlap, longer passages go as a whole.  The repeats are found like
neighbours in a suffix array by prefix doubling: positions are sorted by the
rank of the string that begins there, then by pairs of ranks, one of them an
offset further on, so that each round compares longer strings.  A position
leaves as soon as its string is unique or long enough.

Two things keep the sorts small:

- Ranks need not count from letters.  A text names its strings of up to 50
  bytes by doubling within itself, and equal strings have equal names
  everywhere.  Spark sorts from there on.
- The first sort takes few positions.  In every string of 100 bytes one position is
  chosen by what the string holds, so copies have theirs at the same place.
  A position stands for all strings that chose it, which lie next to each other.

The first sort thus compares the surroundings of chosen positions.  Unique ones
are done, and so are those that equal an earlier one as a whole.  What is left are
the borders of repeated passages.  There the second sort takes every position
with its pair of names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import text_bytes
from reelrank.llm.shingles import mix
from reelrank.llm.stored import stored

LENGTH = 100
#: Longer texts are read in pieces, which overlap so that no string is missed.
PIECE_BYTES = 1 << 20
#: Text that a task names at a time.
SLICE_BYTES = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_NAMES = np.random.default_rng(22).integers(0, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
#: Where a text lies: its id and, should an id recur with another text, a hash of the text.
PLACE = ("doc_id", "version")
#: Starts of repeated strings: all from ``first`` to ``last``.
STARTS = "doc_id long, version int, first int, last int"


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes at every position, made from the names of shorter ones."""
    names, known = _BYTE_NAMES[data], 1
    for bit in bin(length)[3:]:
        names, known = names[: max(0, len(names) - known)] * np.uint64(pow(_FACTOR, known, 1 << 64)) + names[known:], 2 * known
        if bit == "1":
            names, known = names[:-1] * np.uint64(_FACTOR) + _BYTE_NAMES[data[known:]], known + 1
    return names


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every position on."""
    known = 1
    while 2 * known <= width:
        values, known = np.minimum(values[:-known], values[known:]), 2 * known
    return np.minimum(values[: len(values) - (width - known)], values[width - known :]) if width > known else values


class _Slice:
    """Some pieces of text with the names of their strings."""

    def __init__(self, part: pa.RecordBatch, length: int):
        self.length, self.half = length, (length + 1) // 2
        self.gap = length - self.half
        pieces = part["piece"].to_pylist()
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces], dtype=np.int64)
        self.begins = ends - np.diff(ends, prepend=0)
        self.ends, self._part = ends, part
        self.offsets = part["offset"].to_numpy()
        self.names = string_names(self.data, self.half) if len(self.data) >= length else np.zeros(0, np.uint64)
        # Texts in their order; rows that repeat a text share a rank.
        ids = part["doc_id"]
        order = pd.DataFrame({"known": pc.is_valid(ids).to_numpy(zero_copy_only=False), "id": pc.fill_null(ids, 0).to_numpy(), "version": part["version"].to_numpy()})
        self.ranks = order.groupby(list(order.columns)).ngroup().to_numpy()

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def table(self, first: np.ndarray, last: np.ndarray, **keys: np.ndarray | None) -> pa.RecordBatch:
        """Rows for the strings that begin between ``first`` and ``last``; without keys they are known to be repeats."""
        rows = self.rows_of(first)
        shift = self.offsets[rows] - self.begins[rows]
        columns = {name: self._part[name].take(pa.array(rows)) for name in PLACE}
        columns |= {"first": pa.array(first + shift, pa.int32()), "last": pa.array(last + shift, pa.int32())}
        columns |= {name: pa.nulls(len(rows), pa.int64()) if key is None else pa.array(key.view(np.int64)) for name, key in keys.items()}
        return pa.RecordBatch.from_pydict(columns)

    def earliest(self, first: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of rows with equal keys, the one that comes first, and all that come later."""
        rows = self.rows_of(first)
        place = self.ranks[rows].astype(np.int64) << 32 | (first - self.begins[rows] + self.offsets[rows])
        order = np.lexsort((place, *keys))
        same = np.ones(max(0, len(order) - 1), bool)
        for key in keys:
            same &= key[order[1:]] == key[order[:-1]]
        is_first = np.concatenate([[True], ~same])[: len(order)]
        group_place = place[order][np.flatnonzero(is_first)][np.cumsum(is_first) - 1] if len(order) else place
        return order[is_first], np.sort(order[~is_first & (place[order] != group_place)])

    def joined(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in order, with those that touch taken together."""
        apart = np.concatenate([[True], (first[1:] > last[:-1] + 1) | (self.rows_of(first[1:]) != self.rows_of(first[:-1]))])[: len(first)]
        return first[apart], last[np.concatenate([apart[1:], [True]])[: len(last)]]


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, _Slice]]:
    for batch in batches:
        for row, pieces in text_bytes.slices(batch["piece"], SLICE_BYTES):
            part = batch.slice(row, len(pieces))
            yield part, _Slice(part, length)


def _chosen(text: _Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen positions, and the first and last string that chose each."""
    if not len(text.names):
        return (np.zeros(0, np.int64),) * 3
    # The position is the smallest name's; of equal ones, the first.
    lots = (mix(text.names) & ~_LOW) | np.arange(len(text.names), dtype=np.uint64)
    choice = (_smallest(lots, text.gap + 1) & _LOW).astype(np.int64)
    starts = np.arange(len(choice))
    starts = starts[starts + text.length <= np.repeat(text.ends, text.ends - text.begins)[: len(choice)]]
    choice = choice[starts]
    new = np.concatenate([[True], choice[1:] != choice[:-1]])[: len(choice)]
    return choice[new], starts[new], starts[np.concatenate([new[1:], [True]])[: len(choice)]]


def _surroundings(pieces: DataFrame, length: int) -> DataFrame:
    """Every chosen position by the ``name`` of its string and of all strings ``around`` it; known repeats without the latter."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in _slices(batches, length):
            at, first, last = _chosen(text)
            around = mix(text.names[first] + (at - first).astype(np.uint64))
            for more in (text.names[first + text.gap], text.names[last + text.gap] + (last - first).astype(np.uint64)):
                around = mix(around * np.uint64(_FACTOR) + more)
            new, later = text.earliest(first, around)
            yield text.table(first[new], last[new], name=text.names[at[new]], around=around[new])
            begin, end = text.joined(first[later], last[later])
            # Any name will do for known repeats; these spread over all tasks.
            yield text.table(begin, end, name=mix(begin.astype(np.uint64)), around=None)

    return pieces.mapInArrow(name, f"{STARTS}, name long, around long")


def _single_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The strings that begin in the ``ranges`` of each piece by their pair of names; known repeats without it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in _slices(batches, length):
            ranges = part["ranges"].combine_chunks() if isinstance(part["ranges"], pa.ChunkedArray) else part["ranges"]
            rows, bounds = pc.list_parent_indices(ranges).to_numpy(), pc.list_flatten(ranges)
            first, last = (bounds.field(side).to_numpy() + text.begins[rows] - text.offsets[rows] for side in ("first", "last"))
            counts = last - first + 1
            at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            pair = text.names[at], text.names[at + text.gap]
            new, later = text.earliest(at, *pair)
            yield text.table(at[new], at[new], name=pair[0][new], next_name=pair[1][new])
            later = np.sort(at[later])
            begin, end = text.joined(later, later)
            yield text.table(begin, end, name=mix(begin.astype(np.uint64)), next_name=None)

    return pieces.mapInArrow(name, f"{STARTS}, name long, next_name long")


def _pieces(docs: DataFrame, length: int, *more: Column) -> DataFrame:
    """Every text as pieces of bounded size, each with the starts of its own strings and their whole length."""
    body = F.col("text").cast("binary")
    offsets = F.sequence(F.lit(0), F.greatest(F.octet_length("text") - length, F.lit(0)), F.lit(PIECE_BYTES))
    cut = docs.select("*", F.explode(offsets).alias("offset"))
    return cut.select(*PLACE, "offset", F.substring(body, F.col("offset") + 1, F.lit(PIECE_BYTES + length - 1)).alias("piece"), *more)


def _same_text(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["__id"]) & (docs["version"] == found["__version"])


def _by_text(starts: DataFrame) -> DataFrame:
    ranges = F.collect_list(F.struct("first", "last")).alias("ranges")
    return starts.groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(ranges)


def _repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Where strings begin that occur earlier, as ranges."""
    order = Window.partitionBy("name").orderBy("around", *PLACE, "first")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_around = F.lag("around").over(order) == F.col("around")
    # A row that repeats a text is no earlier text.
    is_other = ~F.lag(F.struct(*PLACE, "first")).over(order).eqNullSafe(F.struct(*PLACE, "first"))
    sorted_once = _surroundings(_pieces(docs, length), length).select(
        *PLACE, "first", "last",
        (F.col("around").isNull() | F.coalesce(same_around & is_other, F.lit(False))).alias("repeated"),
        (F.min("around").over(whole) < F.max("around").over(whole)).alias("differs"),
    )
    found = stored(sorted_once.where("repeated or differs").drop("differs"), "repeated_surroundings")

    borders = _by_text(found.where("not repeated"))
    own = F.filter("ranges", lambda r: (r["first"] >= F.col("offset")) & (r["first"] < F.col("offset") + PIECE_BYTES)).alias("ranges")
    pieces = _pieces(docs.join(borders, _same_text(docs, borders)).drop("__id", "__version"), length, own)
    earlier = Window.partitionBy("name", "next_name").orderBy(*PLACE, "first")
    sorted_twice = _single_strings(pieces, length).withColumn("rank", F.rank().over(earlier))
    singles = stored(sorted_twice.where("next_name is null or rank > 1").select(*PLACE, "first", "last"), "repeated_strings")
    return found.where("repeated").drop("repeated").unionByName(singles)


def _cutter(length: int):
    @F.pandas_udf("begins array<int>, ends array<int>, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, ranges, strict=True):
            if starts is None or not len(starts):
                rows.append(([], [], text))
                continue
            first, last = np.array([(start["first"], start["last"]) for start in starts]).T
            order = np.argsort(first, kind="stable")
            first, end = first[order], np.maximum.accumulate(last[order] + length)
            # Passages that touch are one.
            new = np.concatenate([[True], first[1:] > end[:-1]])
            begins, ends = first[new], end[np.concatenate([new[1:], [True]])]
            kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)], strict=True))
            rows.append((begins, ends, kept))
        return pd.DataFrame(rows, columns=["begins", "ends", "kept"])

    return cut


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, into: str = "passages") -> DataFrame:
    """``docs`` with ``passages`` (or another column name): where each text holds strings of ``length`` bytes that occur earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same text; both copies may overlap.  No string reaches from one text into
    another.  ``passages`` has the fields ``begins`` and ``ends`` (offsets in
    bytes, in order, with gaps between them) and ``kept``, the bytes outside.

    A null text counts as an empty one, and a text shorter than ``length`` has
    no passages.  Rows without id come before all others.  Rows that repeat an id
    with the same text are one document; with other texts they are ordered by
    a hash.  All other columns stay, but for one named like the new one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    place = [F.col(doc_id).cast("long").alias("doc_id"), F.hash(body).alias("version")]
    texts = docs.select(*place, body.alias("text"))
    starts = _by_text(_repeated_starts(texts, length))
    rows = docs.drop(into).select(F.struct("*").alias("row"), *place, body.cast("binary").alias("body"))
    joined = rows.join(starts, _same_text(rows, starts), "left")
    return joined.select("row.*", _cutter(length)("body", "ranges").alias(into))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without the passages that occur earlier; same columns and rows.

    A character that loses some of its bytes goes as a whole.
    """

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda part: part.decode("utf-8", "ignore"))

    found = repeated_passages(docs, doc_id, text, length, into="__passages")
    cleaned = F.when(F.size("__passages.begins") > 0, readable("__passages.kept")).otherwise(F.col(text))
    return found.withColumn(text, cleaned).select(*docs.columns)
