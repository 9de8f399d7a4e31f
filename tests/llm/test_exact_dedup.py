"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from reelrank.llm import exact_dedup

ROWS = [
    (5, "same", 1),
    (3, "same", 2),
    (9, "same", 3),
    (4, "Same", 4),
    (7, "", 5),
    (8, None, 6),
    (2, "été 漢字", 7),
    (1, "same ", 8),
    *[(100 + i, "hot", i) for i in range(300)],
]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("partitions", [1, 37])
def test_one_document_stays_for_each_text(spark, keep, choose, partitions):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest long").repartition(partitions)
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    want = {
        (i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = exact_dedup.find_copies(docs, keep=keep).collect()
    assert len(got) == len(ROWS)
    assert {tuple(r) for r in got} == want


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = exact_dedup.find_copies(docs)
    assert found.where("kept").count() == 4
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, "a"), (None, "b"), (2, "c"), (2, "d")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
