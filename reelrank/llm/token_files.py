"""Token ids in seekable compressed files.

A file is a row of independent Zstandard frames, each holding the ids of some
documents as unsigned little-endian 32-bit integers.  Two skippable frames
close it: an index of the documents and the seek table of the public
"seekable format", which has each frame's sizes and checksum.  Any Zstandard
tool can decompress the file, and a reader that wants one document fetches the
two tables and one frame.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm import text_bytes
from reelrank.llm.stored import stored, sum_before
from reelrank.llm.tokens import ID, tokenizer_definition, worker_encoder

# Numbers that the format fixes.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
SEEK_ENTRY = struct.Struct("<III")
SEEK_FOOTER = struct.Struct("<IBI")

#: Ids after which a frame ends; a longer document has a frame of its own size.
FRAME_IDS = 65_536


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents, in the order given, to a binary stream."""

    def __init__(self, out: BinaryIO, doc_id_type: pa.DataType):
        self._out = out
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []
        self._index: dict[str, list] = {"doc_id": [], "n_tokens": [], "frame": []}
        self._doc_id_type = doc_id_type
        self._waiting: list[bytes] = []
        self._waiting_bytes = 0

    def add(self, doc_id: Any, ids: bytes) -> None:
        for column, value in zip(self._index.values(), (doc_id, len(ids) // ID.itemsize, len(self._entries)), strict=True):
            column.append(value)
        self._waiting.append(ids)
        self._waiting_bytes += len(ids)
        if self._waiting_bytes >= FRAME_IDS * ID.itemsize:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self._waiting)
        frame = self._compressor.compress(data)
        self._out.write(frame)
        self._entries.append((len(frame), len(data), _checksum(data)))
        self._waiting, self._waiting_bytes = [], 0

    def close(self) -> tuple[int, int]:
        """Write the two tables; the number of documents and of ids in the file."""
        if self._waiting:
            self._end_frame()
        table = pa.table(self._index, schema=pa.schema({"doc_id": self._doc_id_type, "n_tokens": pa.int64(), "frame": pa.int64()}))
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, table.schema) as stream:
            stream.write_table(table)
        index = buffer.getvalue().to_pybytes()
        self._out.write(SKIPPABLE_HEADER.pack(INDEX_MAGIC, len(index)) + index)
        self._entries.append((SKIPPABLE_HEADER.size + len(index), 0, _checksum(b"")))
        entries = b"".join(SEEK_ENTRY.pack(*entry) for entry in self._entries)
        footer = SEEK_FOOTER.pack(len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._out.write(SKIPPABLE_HEADER.pack(SEEK_TABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        return table.num_rows, sum(self._index["n_tokens"])


class TokenFileReader:
    """Reads documents from a seekable stream, decompressing only the frames they are in."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        file.seek(size - SEEK_FOOTER.size)
        n, flags, magic = SEEK_FOOTER.unpack(file.read(SEEK_FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file")
        file.seek(size - SEEK_FOOTER.size - n * SEEK_ENTRY.size)
        self._entries = list(SEEK_ENTRY.iter_unpack(file.read(n * SEEK_ENTRY.size)))
        self._begins = np.concatenate([[0], np.cumsum([entry[0] for entry in self._entries])]).tolist()
        file.seek(self._begins[n - 1])
        self.index = pa.ipc.open_stream(file.read(self._entries[-1][0])[SKIPPABLE_HEADER.size :]).read_all()
        frames, n_tokens = self.index["frame"].to_numpy(), self.index["n_tokens"].to_numpy()
        ends = np.cumsum(n_tokens)
        frame_begins = np.concatenate([[0], np.cumsum([entry[1] for entry in self._entries])]) // ID.itemsize
        self._places = np.stack([frames, ends - n_tokens - frame_begins[frames], n_tokens], axis=1) if len(frames) else np.zeros((0, 3), int)
        self._open: tuple[int, bytes] = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self._open[0] != k:
            self._file.seek(self._begins[k])
            data = zstandard.ZstdDecompressor().decompress(self._file.read(self._entries[k][0]))
            if _checksum(data) != self._entries[k][2]:
                raise ValueError(f"frame {k} is damaged")
            self._open = (k, data)
        return self._open[1]

    def ids(self, row: int) -> bytes:
        """The packed ids of the document in this row of ``index``."""
        frame, begin, n = self._places[row].tolist()
        return self._frame(frame)[begin * ID.itemsize : (begin + n) * ID.itemsize]


def write_token_files(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 0
) -> DataFrame:
    """Write all documents to ``folder``, ordered by id across and within files.

    Returns the manifest: ``run`` (order of the files), ``path``, ``docs``,
    ``tokens``.  Only files in the manifest count: a task that is repeated
    writes another file, and the one left behind is in no manifest.  A null
    text has the id ``end`` alone; rows without id come first; an empty table
    has no files.  ``folder`` must be one that all executors reach.
    """
    definition = tokenizer_definition(tokenizer)
    doc_id_type = to_arrow_schema(T.StructType([T.StructField("id", docs.schema[doc_id].dataType)])).types[0]
    schema = "run long, path string, docs long, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, out, writer = TaskContext.get().partitionId(), None, None
        encoder, tail = worker_encoder(definition), np.array(end, ID).tobytes()
        filesystem, root = fs.FileSystem.from_uri(folder)
        name = f"{run:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for row, texts in text_bytes.slices(batch.column(1)):
                if writer is None:
                    filesystem.create_dir(root, recursive=True)
                    out = filesystem.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(out, doc_id_type)
                ids, begin = encoder.encode(texts)
                for doc, a, b in zip(batch.column(0).slice(row, len(texts)).to_pylist(), begin, begin[1:], strict=False):
                    writer.add(doc, ids[a:b].tobytes() + tail)
        if writer:
            n_docs, n_tokens = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"run": [run], "path": [f"{folder}/{name}"], "docs": [n_docs], "tokens": [n_tokens]})

    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    return stored(ordered.mapInArrow(write, schema), "token_manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame, doc_id_type: T.DataType | None = None) -> DataFrame:
    """All documents of the files in ``manifest``, a task for each file.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the packed ids).
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", doc_id_type or T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                filesystem, name = fs.FileSystem.from_uri(path)
                with filesystem.open_input_file(name) as file:
                    reader = TokenFileReader(file, file.size())
                    n_tokens = reader.index["n_tokens"].to_numpy()
                    starts = before + np.cumsum(n_tokens) - n_tokens
                    sums = [zlib.crc32(reader.ids(row)) for row in range(len(n_tokens))]
                    columns = [reader.index["doc_id"].combine_chunks(), pa.array(starts), pa.array(n_tokens), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    files = sum_before(manifest, "run", "tokens").select("path", "before")
    return files.repartitionByRange(max(1, manifest.count()), "path").mapInArrow(read, schema)
