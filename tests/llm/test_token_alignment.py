"""Token links against a plain loop over both tokenizers' output."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelrank.llm import token_alignment as alignment
from reelrank.llm.perfect_hash import PerfectHash

# Made-up texts with characters of one to four bytes, long white space, runs and names of special tokens.
TEXTS = [
    None,
    "",
    " ",
    "Plain words, twice. Plain words!",
    "café 你好 \U0001f600 naïve\ttab\r\n\n  two  blanks ",
    "<|endoftext|> <s> </s> <0x41>",
    "a▁b is not spelled by both",
    " " * 3000 + "x" + "=" * 2000,
    "\x00 　odd spaces",
    "Plain words, twice. Plain words!",
]


def by_hand(texts):
    """The expected row of each text, from lists of ids and byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    lengths = alignment.byte_level_spelling(first.to_str()).lengths
    aligned, documents = [], collections.Counter()
    for text in texts:
        groups = []
        if text and "▁" not in text:
            ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            pieces = [second.id_to_piece(token) for token in ids[1]]
            sizes = [lengths[token] for token in ids[0]], [1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]
            ends = [list(itertools.accumulate(side)) for side in sizes]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                begin = groups[-1][0] if groups else 0
                groups.append((cut, *([t for t, e in zip(i, side, strict=True) if begin < e <= cut] for i, side in zip(ids, ends, strict=True))))
        aligned.append(groups)
        documents.update({pair for _, a, b in groups for pair in itertools.product(a, b)})
    best = collections.Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    for groups in aligned:
        links = [pair for _, a, b in groups for pair in itertools.product(a, b)]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for _, a, b in groups)
        yield (
            sum(len(a) for _, a, _ in groups), sum(len(b) for _, _, b in groups), len(groups), len(links),
            sum(documents[pair] == best[pair[0]] for pair in links), sum(documents[pair] for pair in links),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_equals_a_plain_loop(spark, pairs_at_once):
    docs = spark.createDataFrame([(k, text, "kept out") for k, text in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(4)
    found = alignment.align_documents(docs, pairs_at_once=pairs_at_once).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == list(by_hand(TEXTS))


def test_empty_table_and_table_without_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(empty).count() == 0
    (row,) = alignment.align_documents(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000])
def test_perfect_hash_numbers_its_keys_and_no_others(n):
    keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
    numbered = PerfectHash(keys)
    assert sorted(numbered.number(keys)) == list(range(n))
    assert (numbered.number(keys + np.uint64(1)) == -1).all()
