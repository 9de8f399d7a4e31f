"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes.  Where both end a token, a group ends, and
all tokens of a group are linked with each other.  A pair of ids that many
documents link is a good translation from one vocabulary to the other.

The corpus is read twice.  The first pass collects the distinct pairs, which a
minimal perfect hash numbers; every task then counts in one dense vector, and
the vectors are summed in a tree.  The second pass aligns the documents again
and looks up what the corpus says about their links.  Pairs are numbered some
millions at a time, so no table in memory grows with the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reelrank.llm import text_bytes
from reelrank.llm.perfect_hash import PerfectHash
from reelrank.llm.stored import stored
from reelrank.llm.tokens import ID, LONGEST_REMEMBERED, tokenizer_definition, worker_encoder

#: Distinct pairs numbered and counted at a time, some 20 bytes each.
PAIRS_AT_ONCE = 8_000_000
#: Counts in a row while vectors are summed, and vectors summed by a task.
BLOCK_COUNTS = 1 << 17
FAN_IN = 16

#: Bytes of packed ids aligned at a time, and of text encoded at a time.
SLICE_IDS_BYTES = 1_000_000
#: In a group of more tokens, equal neighbours are taken together.
LONG_GROUP = 64
SLICE_TEXT_BYTES = 4_000_000
#: Words whose pieces a worker process remembers; beyond that it starts afresh.
MEMORY_WORDS = 100_000

_BLANK = 0x20
_SPACE_MARK = "▁"


# -- tokens and their bytes ---------------------------------------------------------

class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._begins = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        lengths = self.lengths[ids]
        shift = self._begins[ids] - (np.cumsum(lengths) - lengths)
        return self._bytes[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


def byte_level_spelling(definition: str) -> Spelling:
    """Of a byte-level vocabulary, in whose names each character stands for a byte."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    byte_of = {mark: ord(mark) for mark in alphabet if ord(mark) < 256}
    # Bytes that cannot be shown have the characters after these, in order.
    byte_of |= dict(zip([mark for mark in alphabet if ord(mark) >= 256], sorted(set(range(256)) - set(byte_of.values())), strict=True))
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for name, token in vocabulary.items():
        tokens[token] = bytes(byte_of[mark] for mark in name)
    return Spelling(tokens)


def piece_spelling(model: bytes) -> Spelling:
    """Of a sentencepiece vocabulary with bytes for rare characters."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spell(token: int) -> bytes:
        name = pieces.id_to_piece(token)
        return bytes([int(name[3:-1], 16)]) if pieces.is_byte(token) else name.replace(_SPACE_MARK, " ").encode()

    return Spelling([spell(token) for token in range(pieces.get_piece_size())])


class PieceEncoder:
    """Encodes texts with a sentencepiece model, each distinct word once.

    In such a model a blank only begins a piece, so the pieces of a text are
    those of its words in a row, each word with the blanks before it.
    """

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self._pieces.id_to_piece, range(self._pieces.get_piece_size()))
        if any(_SPACE_MARK in name.lstrip(_SPACE_MARK) for name in names):
            raise ValueError("the model has pieces of several words")
        # The model gives no pieces for a text without characters, so it cannot be asked for a blank alone.
        self._blank = {" ": array("I", [self._pieces.piece_to_id(_SPACE_MARK)]).tobytes()}
        self._known = dict(self._blank)

    def encode(self, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data``, each with a blank before it, and where each text's begin (with the end last)."""
        blank = data == _BLANK
        starts = blank & ~np.concatenate([[False], blank])[: len(blank)]
        starts[begin[:-1]] = True
        cuts = np.append(np.flatnonzero(starts), len(data))
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self._known) > MEMORY_WORDS:
            self._known = dict(self._blank)
        fresh = [word for word in distinct if word not in self._known]
        # The model puts the first blank there itself.
        encoded = self._pieces.encode([word[1:] for word in fresh], num_threads=1)
        learned = {word: array("I", ids).tobytes() for word, ids in zip(fresh, encoded, strict=True)}
        each = [learned[word] if word in learned else self._known[word] for word in distinct]
        order = words.indices.to_numpy()
        # New words never end, but most occur once: those that recur are worth remembering.
        recurring = np.flatnonzero(np.bincount(order, minlength=len(distinct)) > 1).tolist()
        self._known.update((distinct[k], each[k]) for k in recurring if len(distinct[k]) <= LONGEST_REMEMBERED)
        lengths = np.fromiter(map(len, each), np.int64, len(each))[order] // ID.itemsize
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.frombuffer(b"".join(map(each.__getitem__, order.tolist())), ID), ends[np.searchsorted(cuts, begin)]


@functools.lru_cache(maxsize=1)
def _worker_pieces(model: bytes) -> PieceEncoder:
    """The encoder of this worker process, kept between tasks so that its memory pays."""
    return PieceEncoder(model)


def _spells(spelling: Spelling, ids: np.ndarray, begin: np.ndarray, data: np.ndarray, text_begin: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' bytes are those of the text."""
    ends = np.concatenate([[0], np.cumsum(spelling.lengths[ids])])[begin]
    same = np.diff(ends) == np.diff(text_begin)
    joined = spelling.join(ids)
    if same.all():
        different = np.flatnonzero(joined != data)
        same[np.searchsorted(text_begin, different, side="right") - 1] = False
    else:
        for k in np.flatnonzero(same):
            same[k] = np.array_equal(joined[ends[k] : ends[k + 1]], data[text_begin[k] : text_begin[k + 1]])
    return same


def _packing(lengths_a: np.ndarray, lengths_b: np.ndarray) -> np.dtype:
    return np.min_scalar_type(max(len(lengths_a), len(lengths_b)) - 1)


@dataclass
class Tokenizers:
    """A byte-level tokenizer and a sentencepiece one, as the contents of their files."""

    byte_level: str
    pieces: bytes

    def __post_init__(self):
        # Without one, a byte-level tokenizer spells every text.
        if Tokenizer.from_str(self.byte_level).normalizer is not None:
            raise ValueError("the byte-level tokenizer changes texts before it cuts them")

    @classmethod
    def from_files(cls, byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
        """From two files, by default those in the folder that TOKENIZER_DIR names."""
        with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            return cls(tokenizer_definition(byte_level), file.read())


def encode_both(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` of a blank and the text, both empty where they do not spell the text.

    Ids are packed in as few bytes as the larger vocabulary needs.
    """
    spelling = piece_spelling(tokenizers.pieces)
    packing = _packing(byte_level_spelling(tokenizers.byte_level).lengths, spelling.lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = worker_encoder(tokenizers.byte_level), _worker_pieces(tokenizers.pieces)
        for batch in batches:
            for row, texts in text_bytes.slices(batch["text"], SLICE_TEXT_BYTES):
                spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
                data, text_begin = text_bytes.flat(spaced)
                a, begin_a = encoder.encode(spaced)
                b, begin_b = pieces.encode(data, text_begin)
                good = _spells(spelling, b, begin_b, data, text_begin) & (np.diff(text_begin) > 1)
                packed = {
                    name: pa.array([ids[x:y].astype(packing).tobytes() if ok else b"" for ok, x, y in zip(good, begin, begin[1:], strict=False)], pa.binary())
                    for name, ids, begin in (("a", a, begin_a), ("b", b, begin_b))
                }
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(row, len(texts)), **packed})

    return docs.mapInArrow(encode, "doc_id long, a binary, b binary")


# -- alignment ------------------------------------------------------------------------

def _equal_runs(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` and ``groups`` with equal neighbours taken together, and how many they are."""
    starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (groups[1:] != groups[:-1])])[: len(ids)])
    return ids[starts], groups[starts], np.diff(starts, append=len(ids))


@functools.lru_cache(maxsize=1)
def _numerals(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``most``, right-aligned with one place after them, and which and how many of these places are used."""
    width = len(str(most))
    digits = np.arange(most + 1)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    used = np.concatenate([digits > 0, np.ones((most + 1, 1), bool)], axis=1)
    used[0, -2] = True
    return np.pad(digits % 10 + ord("0"), ((0, 0), (0, 1))).astype(np.uint8), used, used.sum(axis=1)


class Alignment:
    """The groups and links of some documents at once, from their packed ids."""

    def __init__(self, a: pa.Array, b: pa.Array, lengths_a: np.ndarray, lengths_b: np.ndarray):
        packing = _packing(lengths_a, lengths_b)
        self._a, self._begin_a = self._unpack(a, packing)
        self._b, self._begin_b = self._unpack(b, packing)
        ends_a, ends_b = np.cumsum(lengths_a[self._a]), np.cumsum(lengths_b[self._b])
        ending = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.uint8)
        ending[ends_a] += 1
        ending[ends_b] += 1
        self._last_a, self._last_b = ending[ends_a] == 2, ending[ends_b] == 2
        self._group_a = np.cumsum(self._last_a) - self._last_a
        self._group_b = np.cumsum(self._last_b) - self._last_b
        self._most = max(len(lengths_a), len(lengths_b))
        #: Where each document's groups begin (with the end last).
        self.groups = np.concatenate([[0], np.cumsum(self._last_a)])[self._begin_a]

    @staticmethod
    def _unpack(column: pa.Array, packing: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.binary_length(column).to_numpy(zero_copy_only=False) // packing.itemsize
        return np.frombuffer(b"".join(column.to_pylist()), packing), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    def sizes(self) -> dict[str, np.ndarray]:
        """Each document's numbers of tokens, groups and links."""
        sizes = np.bincount(self._group_a, minlength=self.groups[-1]) * np.bincount(self._group_b, minlength=self.groups[-1])
        links = np.concatenate([[0], np.cumsum(sizes)])[self.groups]
        columns = {"n_a": self._begin_a, "n_b": self._begin_b, "n_groups": self.groups, "n_links": links}
        return {name: np.diff(before) for name, before in columns.items()}

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs (``a`` in the upper half), how many links each stands for, and its document.

        In a long group a run of one token is taken together, so two such runs
        do not give the product of their lengths.
        """
        a, group_a, times = self._a, self._group_a, None
        b, group_b = self._b, self._group_b
        partners = np.bincount(group_b, minlength=self.groups[-1])
        if max(partners.max(initial=0), np.bincount(group_a).max(initial=0)) > LONG_GROUP:
            (a, group_a, times_a), (b, group_b, times_b) = _equal_runs(a, group_a), _equal_runs(b, group_b)
            times, partners = (times_a, times_b), np.bincount(group_b, minlength=self.groups[-1])
        first = np.cumsum(partners) - partners
        each = partners[group_a]
        of_b = np.arange(each.sum()) + np.repeat(first[group_a] - (np.cumsum(each) - each), each)
        pairs = np.repeat(a.astype(np.uint64) << np.uint64(32), each) | b[of_b]
        document = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))[group_a]
        weights = np.repeat(times[0], each) * times[1][of_b] if times else np.ones(len(pairs), np.int64)
        return pairs, weights, np.repeat(document, each)

    def texts(self) -> list[bytes]:
        """Each document's groups written out, like ``a1,a2|b1;a3|b2,b3``."""
        # A group's tokens lie together, those of ``a`` first.
        at_a = np.arange(len(self._a)) + np.concatenate([[0], np.cumsum(np.bincount(self._group_b))])[self._group_a]
        at_b = np.arange(len(self._b)) + np.cumsum(np.bincount(self._group_a))[self._group_b]
        ids = np.zeros(len(at_a) + len(at_b), np.int64)
        marks = np.full(len(ids), ord(","), np.uint8)
        ids[at_a], ids[at_b] = self._a, self._b
        marks[at_a[self._last_a]], marks[at_b[self._last_b]] = ord("|"), ord(";")
        digits, used, sizes = _numerals(self._most)
        written, shown = digits[ids], used[ids]
        written[:, -1] = marks
        written = written[shown]
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[self._begin_a + self._begin_b]
        # The last group of a document has no mark after it.
        return [written[x : max(x, y - 1)].tobytes() for x, y in zip(ends, ends[1:], strict=False)]


def _alignments(batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in batches:
        for row, a in text_bytes.slices(batch["a"], SLICE_IDS_BYTES):
            part = batch.slice(row, len(a))
            yield part, Alignment(part["a"], part["b"], *lengths)


# -- counts over the corpus ---------------------------------------------------------------

def _distinct_pairs(tokens: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in _alignments(batches, lengths):
            yield pa.RecordBatch.from_pydict({"pair": np.unique(aligned.links()[0]).view(np.int64)})

    return tokens.mapInArrow(collect, "pair long").distinct()


def _summed(vectors: DataFrame) -> DataFrame:
    """One vector of ``vectors`` (``task``, ``block``, ``counts``), from sums of a few at a time."""

    def add(block: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(counts, np.int64) for counts in block["counts"].to_pylist()], axis=0)
        return pa.table({"task": block["task"][:1], "block": block["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    last = vectors.agg(F.max("task")).first()[0] or 0
    while last > 0:
        last //= FAN_IN
        vectors = vectors.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy("task", "block").applyInArrow(add, vectors.schema)
    return vectors


def _documents_with(tokens: DataFrame, hashed, lengths: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """In how many documents each pair of a perfect hash is linked, by its number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(hashed.value) // BLOCK_COUNTS) * BLOCK_COUNTS, np.int64)
        for _, aligned in _alignments(batches, lengths):
            pairs, _, document = aligned.links()
            # Both ids fit in 24 bits each, and so do the documents of a slice in the rest.
            once = np.unique(document.astype(np.uint64) << np.uint64(48) | pairs >> np.uint64(32) << np.uint64(24) | pairs & np.uint64(0xFFFFFF))
            numbers = hashed.value.number((once >> np.uint64(24) & np.uint64(0xFFFFFF)) << np.uint64(32) | once & np.uint64(0xFFFFFF))
            np.add.at(counts, numbers[numbers >= 0], 1)
        for block, part in enumerate(counts.reshape(-1, BLOCK_COUNTS)):
            row = {"task": [TaskContext.get().partitionId()], "block": [block], "counts": [part.tobytes()]}
            yield pa.RecordBatch.from_pydict(row, pa.schema({"task": pa.int64(), "block": pa.int64(), "counts": pa.binary()}))

    # Each task has a vector of its own, so there are as many as the cluster can fill, not as the corpus has parts.
    tasks = 2 * tokens.sparkSession.sparkContext.defaultParallelism
    vectors = stored(tokens.coalesce(tasks).mapInArrow(count, "task long, block long, counts binary"), "pair_count_vectors")
    blocks = _summed(vectors).orderBy("block").select("counts").collect()
    return np.frombuffer(b"".join(row["counts"] for row in blocks), np.int64)[: len(hashed.value)]


@dataclass
class PairCounts:
    """Some of the corpus's pairs, and the highest count among all pairs of each ``a``."""

    hashed: PerfectHash
    counts: np.ndarray
    best: np.ndarray


def align_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizers: Tokenizers | None = None, pairs_at_once: int = PAIRS_AT_ONCE
) -> DataFrame:
    """What links the two tokenizations of every document, and how common these links are.

    Columns: ``doc_id`` (long), ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that no other partner of their first token beats),
    ``count_sum`` (over the links, in how many documents the pair is linked)
    and ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    A text that is null or empty, or that one of the tokenizers does not spell
    byte for byte, has no tokens: all numbers are 0 and the digest is empty.
    Rows that repeat a document count as further documents.  Other columns are
    not looked at, and an empty table gives an empty table.
    """
    spark, tokenizers = docs.sparkSession, tokenizers or Tokenizers.from_files()
    lengths = (byte_level_spelling(tokenizers.byte_level).lengths, piece_spelling(tokenizers.pieces).lengths)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = stored(encode_both(plain, tokenizers).withColumn("row", F.monotonically_increasing_id()), "token_pairs")

    pairs = stored(_distinct_pairs(tokens, lengths), "linked_pairs")
    parts = max(1, -(-pairs.count() // pairs_at_once))
    tables, best = [], np.zeros(len(lengths[0]), np.int64)
    for part in range(parts):
        mine = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()["pair"].to_numpy()
        hashed = spark.sparkContext.broadcast(PerfectHash(mine.view(np.uint64)))
        counts = _documents_with(tokens, hashed, lengths)
        np.maximum.at(best, (hashed.value.keys >> np.uint64(32)).astype(np.int64), counts)
        tables.append((hashed, counts))

    found = [_looked_up(tokens, spark.sparkContext.broadcast(PairCounts(hashed.value, counts, best)), lengths) for hashed, counts in tables]
    result = found[0]
    if parts > 1:
        for more in found[1:]:
            result = result.unionByName(more)
        summed = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
        same = [F.max(name).alias(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
        result = result.groupBy("row").agg(*same, *summed)
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _looked_up(tokens: DataFrame, table, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for part, aligned in _alignments(batches, lengths):
            pairs, times, document = aligned.links()
            numbers = known.hashed.number(pairs)
            here = numbers >= 0
            pairs, times, document, counts = pairs[here], times[here], document[here], known.counts[numbers[here]]
            totals = np.zeros((2, len(part)), np.int64)
            np.add.at(totals[0], document, times * (counts == known.best[pairs >> np.uint64(32)]))
            np.add.at(totals[1], document, times * counts)
            digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in aligned.texts()]
            columns = {"n_best": totals[0], "count_sum": totals[1], "groups_sha256": digests}
            yield pa.RecordBatch.from_pydict({"row": part["row"], "doc_id": part["doc_id"], **aligned.sizes(), **columns})

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return tokens.mapInArrow(look_up, schema)
