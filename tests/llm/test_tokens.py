"""Token ids, packing and token files against encoding whole texts one by one."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from reelrank.llm import packing, text_bytes, token_files, tokens

TEXTS = [
    None,
    "",
    " ",
    "a  b \n\n c",
    "The film's score, it's <|endoftext|> 3.5/5!",
    "été 漢字の 🎬　wide\xa0blank",
    "word " * 5000,
    "x" * 3000,
    "one",
    "one",
]


@pytest.fixture(scope="module")
def tokenizer():
    whole = Tokenizer.from_str(tokens.tokenizer_definition())
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i * 3, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, run long").repartition(4)


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    choose = random.Random(5)
    letters = "ab'sS1 \n\t  \x85\xa0　 \x1c,.é漢​'llreの🎬    "
    texts = ["".join(choose.choices(letters, k=choose.randint(0, 14))) for _ in range(20_000)] + TEXTS
    encoder = tokens.WordEncoder(tokens.tokenizer_definition())
    got = []
    for _, part in text_bytes.slices(pa.array(texts), 50_000):
        ids, begin = encoder.encode(part)
        got += [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert got == [tokenizer(text) for text in texts]


@pytest.mark.parametrize("length", [7, 1024])
def test_pieces_join_to_the_documents_without_gaps(docs, tokenizer, length):
    sequences = packing.pack(packing.encode_documents(docs), length).collect()
    found: dict[int, dict[int, list[int]]] = {}
    for sequence in sequences:
        ids = np.frombuffer(bytes(sequence.ids), tokens.ID).tolist()
        at = 0
        for piece in sequence.pieces:
            assert piece.offset == at
            found.setdefault(piece.doc_id, {})[piece.start] = ids[at : at + piece.length]
            at += piece.length
        assert at == len(ids)
    want = {i * 3: tokenizer(text) + [0] for i, text in enumerate(TEXTS)}
    assert {i: sum((part for _, part in sorted(parts.items())), []) for i, parts in found.items()} == want
    total = sum(map(len, want.values()))
    by_id = sorted(sequences, key=lambda s: s.sequence_id)
    assert [s.sequence_id for s in by_id] == list(range(-(-total // length)))
    assert all(len(s.ids) == 4 * length for s in by_id[:-1])


def test_token_files_round_trip(spark, docs, tokenizer, scratch_dir):
    manifest = token_files.write_token_files(docs, scratch_dir)
    got = token_files.read_token_files(spark, manifest).orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(got, enumerate(TEXTS), strict=True):
        ids = np.array(tokenizer(text) + [0], tokens.ID)
        assert tuple(row) == (i * 3, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_reader_decompresses_one_frame_and_notices_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, pa.int64())
    ids = [np.arange(n, dtype=tokens.ID).tobytes() for n in (5, token_files.FRAME_IDS, 0, 9)]
    for i, packed in enumerate(ids):
        writer.add(i, packed)
    assert writer.close() == (4, 14 + token_files.FRAME_IDS)
    data = out.getvalue()
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    assert [reader.ids(k) for k in (3, 0, 2, 1)] == [ids[k] for k in (3, 0, 2, 1)]
    # Any decompressor reads the frames in a row.
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(ids)
    damaged = bytearray(data)
    damaged[20] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFileReader(io.BytesIO(bytes(damaged)), len(data)).ids(0)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.encode_documents(docs)).count() == 0
    manifest = token_files.write_token_files(docs, scratch_dir)
    assert token_files.read_token_files(spark, manifest).count() == 0
