"""Packing token streams into fixed windows: concatenate and cut.

All documents' tokens form one long stream, in the order of the input, and
every ``length`` tokens of it are a sequence.  No document is moved to fit, so
only the very last sequence can be short.

Where a document begins in the stream follows from two passes of prefix sums:
each partition numbers its own tokens while it encodes them, and the totals of
the partitions then shift those numbers.  Windows that lie inside one task are
final at once; the boundary records, windows that two or more tasks share, are
put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm import text_bytes
from reelrank.llm.stored import stored, sum_before
from reelrank.llm.tokens import ID, tokenizer_definition, worker_encoder

END_OF_DOCUMENT = 0


def encode_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """The token ids of each document, with the id ``end`` after them.

    Columns: ``run`` (the partition), ``start`` (ids before the document in
    its run), ``doc_id``, ``ids`` (unsigned little-endian 32-bit integers in a
    row).  A null text has the id ``end`` alone.
    """
    definition = tokenizer_definition(tokenizer)
    schema = T.StructType(
        [
            T.StructField("run", T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, start = worker_encoder(definition), TaskContext.get().partitionId(), 0
        tail = np.array(end, ID).tobytes()
        for batch in batches:
            for row, texts in text_bytes.slices(batch.column(1)):
                ids, begin = encoder.encode(texts)
                # Each document before this one in the slice has an end id as well.
                starts = start + begin[:-1] + np.arange(len(texts))
                start += len(ids) + len(texts)
                packed = [ids[a:b].tobytes() + tail for a, b in zip(begin, begin[1:])]
                columns = [np.full(len(texts), run), starts, batch.column(0).slice(row, len(texts)), packed]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c.cast(t) for c, t in zip(columns, arrow.types)], schema=arrow)

    return docs.select(doc_id, text).mapInArrow(encode, schema)


def _fragments_schema(doc_id: T.DataType) -> T.StructType:
    piece = T.StructType(
        [
            T.StructField("doc_id", doc_id),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    return T.StructType(
        [
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("pieces", T.ArrayType(piece)),
        ]
    )


def pack(encoded: DataFrame, length: int = 1024) -> DataFrame:
    """The sequences made from a table of ``encode_documents``.

    Columns: ``sequence_id``; ``ids`` (binary, ``length`` ids, fewer in the
    last sequence); ``pieces``, in order: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens`` (ids of the whole
    document) and ``offset`` (place in the sequence).  An empty table gives no
    sequences.
    """
    encoded = stored(encoded, "token_ids")
    totals = encoded.groupBy("run").agg(F.sum(F.octet_length("ids")).alias("bytes"))
    # A row for each partition of the input: small whatever the input's size.
    placed = encoded.join(F.broadcast(sum_before(totals, "run", "bytes").drop("bytes")), "run").select(
        (F.expr(f"before div {ID.itemsize}") + F.col("start")).alias("at"), "doc_id", "ids"
    )
    schema = _fragments_schema(encoded.schema["doc_id"].dataType)
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        window, parts, pieces, following = None, [], [], None

        def close() -> None:
            if pieces:
                done.append(window | {"ids": b"".join(parts), "pieces": pieces[:]})
            parts.clear()
            pieces.clear()

        for batch in batches:
            for at, doc_id, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != following:
                    close()
                tokens, start = len(ids) // ID.itemsize, 0
                while start < tokens:
                    sequence, offset = divmod(at + start, length)
                    if not pieces:
                        window = {"sequence_id": sequence, "offset": offset}
                    taken = min(length - offset, tokens - start)
                    parts.append(ids[start * ID.itemsize : (start + taken) * ID.itemsize])
                    pieces.append({"doc_id": doc_id, "start": start, "length": taken, "doc_tokens": tokens, "offset": offset})
                    start += taken
                    if offset + taken == length:
                        close()
                following = at + tokens
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_pylist(done, schema=arrow)
                    done.clear()
        close()
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    fragments = stored(placed.mapInArrow(cut, schema), "windows")
    is_whole = F.octet_length("ids") == length * ID.itemsize
    # The parts of a shared window hold ``length`` ids together, so a group is small.
    shared = fragments.where(~is_whole).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts")
    )
    joined = shared.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )
    return fragments.where(is_whole).select("sequence_id", "ids", "pieces").unionByName(joined)
