"""Token ids of whole texts, encoded once for each distinct word.

A byte-level BPE tokenizer first splits a text at word borders and never joins
across them, so the ids of a text are those of its words in a row.  Words
repeat: each distinct one goes through the tokenizer once, and the rest is
array work on a batch of texts.  The result equals encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelrank.llm import text_bytes

#: An id as it is stored: an unsigned little-endian 32-bit integer.
ID = np.dtype("<u4")
#: Words that one worker process remembers; beyond that it starts afresh.
MEMORY_WORDS = 1_000_000
#: Longer stretches without a border are encoded each time they occur.
LONGEST_REMEMBERED = 64
_WORDS_IN_A_ROW = 500

_BLANK = 0x20
_IS_ASCII_SPACE = np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, _BLANK])
_IS_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
# The apostrophe can belong to the letters after it ('s, 're).
_IS_MARK = np.array([32 < i < 127 and not chr(i).isalnum() and i != ord("'") for i in range(256)])
# First bytes of the characters among which Unicode has further white space.
_MAY_BEGIN_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the byte-level one in the folder TOKENIZER_DIR names.

    It has a few megabytes at most.  Tasks carry it along, so that workers
    need no file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def word_borders(data: np.ndarray) -> np.ndarray:
    """Marks the places in UTF-8 ``data`` where the tokenizer surely splits.

    That is before a single blank between two visible characters, on both
    sides of any other single white space there, and between letters or digits
    and punctuation.  Where longer white space may be involved, there is no
    border: the words there stay together.
    """
    at = np.flatnonzero(_IS_ASCII_SPACE[data[1:-1]]) + 1 if len(data) > 2 else np.zeros(0, np.int64)
    before_is_visible = ~_IS_ASCII_SPACE[data[at - 1]]
    for back in (2, 3):
        # The character before may be white space of two or three bytes.
        lead = data[np.maximum(at - back, 0)]
        before_is_visible &= (data[at - 1] < 0x80) | (lead < 0xC0) | ~_MAY_BEGIN_SPACE[lead]
    at = at[before_is_visible & ~_MAY_BEGIN_SPACE[data[at + 1]]]
    borders = np.zeros(len(data) + 1, bool)
    borders[at] = True
    borders[at[data[at] != _BLANK] + 1] = True
    alnum, mark = _IS_ALNUM[data], _IS_MARK[data]
    borders[1:-1] |= (alnum[:-1] & mark[1:]) | (mark[:-1] & alnum[1:])
    return borders


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that takes a blank into the word after it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # A special token's name inside a text is ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        # In a byte-level vocabulary every character of a token's name stands for one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._id_bytes[list(vocabulary.values())] = [len(name) for name in vocabulary]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word.

        Words of a blank and letters never merge with each other.  They are
        encoded in a row, a few hundred at a time, which is faster; every id
        stands for a known number of bytes, so the row can be taken apart.
        """
        plain = [word for word in words if word[0] == " " and word[1:].isalnum()]
        learned = {}
        rows = [plain[k : k + _WORDS_IN_A_ROW] for k in range(0, len(plain), _WORDS_IN_A_ROW)]
        for row, encoded in zip(rows, self._encode(["".join(row) for row in rows]), strict=True):
            ids = np.array(encoded, ID)
            ends = np.cumsum([len(word.encode()) for word in row])
            cuts = ((np.searchsorted(np.cumsum(self._id_bytes[ids]), ends) + 1) * ID.itemsize).tolist()
            packed = ids.tobytes()
            learned.update((word, packed[a:b]) for word, a, b in zip(row, [0, *cuts], cuts, strict=False))
        others = [word for word in words if word not in learned]
        learned.update((word, np.array(ids, ID).tobytes()) for word, ids in zip(others, self._encode(others), strict=True))
        return learned

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [encoded.ids for encoded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > MEMORY_WORDS:
            self._known = {}
        known = self._known
        fresh = self._learn([word for word in words if word not in known])
        known.update((word, ids) for word, ids in fresh.items() if len(word) <= LONGEST_REMEMBERED)
        return [known[word] if word in known else fresh[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's ids begin (with the end last).

        A null text counts as an empty one and has no ids.
        """
        data, begin = text_bytes.flat(texts)
        if not len(data):
            return np.zeros(0, ID), np.zeros(len(begin), np.int64)
        borders = word_borders(data)
        borders[begin] = True
        cuts = np.flatnonzero(borders)
        words = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        each = self._word_ids(words.dictionary.to_pylist())
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // ID.itemsize
        ids = np.frombuffer(b"".join(each), ID)
        # Every word's ids lie in a row in ``ids``; fetch them in the order of the words.
        order = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        shift = (np.cumsum(lengths) - lengths)[order] - ends[:-1]
        taken = ids[np.arange(ends[-1]) + np.repeat(shift, lengths[order])]
        return taken, ends[np.searchsorted(cuts, begin)]


_encoders: dict[str, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks so that its memory pays."""
    # Spark runs a task on each core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
