"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import merkle_manifest as manifest

COLUMNS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    texts = [None if value is None else str(value) for value in row]
    return digest(*("-" if text is None else f"{len(text.encode())}:{text}" for text in texts))


def tree_of(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests beside its way to it."""
    nodes, below, beside = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for k in runs:
            for own in range(k, min(k + 16, len(nodes))):
                for leaf in below[own]:
                    beside[leaf] += nodes[k:own] + nodes[own + 1 : k + 16]
        below = [sum(below[k : k + 16], []) for k in runs]
        nodes = [digest(*nodes[k : k + 16]) for k in runs]
    return nodes[0], beside


def expected(rows) -> dict:
    """By id: subroot, root and the digest of the proof."""
    names = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = [sorted(row for row in rows if row[1] == name) for name in names]
    trees = [tree_of([leaf_of(row) for row in group]) for group in groups]
    root, above = tree_of([subroot for subroot, _ in trees])
    return {
        row[0]: (subroot, root, digest(*own, *way))
        for group, (subroot, beside), way in zip(groups, trees, above, strict=True)
        for row, own in zip(group, beside, strict=True)
    }


def proofs(spark, rows, schema=SCHEMA):
    docs = spark.createDataFrame(rows, schema)
    return manifest.with_proofs(docs.withColumn("leaf", manifest.leaf_digest(*map(F.col, COLUMNS))))


@pytest.mark.parametrize("spread", [1, 10**15])
def test_equals_trees_built_one_by_one(spark, spread):
    # Made-up rows: one group of 300, a few small ones, a single leaf, no group; ids dense or far apart and below 0.
    random.seed(3)
    ids = random.sample(range(-200, 400), 360)
    names = ["hot"] * 300 + ["é"] * 17 + ["b"] * 16 + [None] * 20 + ["alone"] + ["z"] * 6
    rows = [(i * spread, name, random.choice([None, "", "Text", "é" * i])) for i, name in zip(ids, names, strict=True)]
    found = proofs(spark, rows).select("doc_id", "subroot", "root", manifest.proof_digest("path"), manifest.folded_root("leaf", "path")).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    assert all(tuple(row)[1:4] == want[row[0]] and row[4] == row[2] for row in found)


def test_one_document_is_its_own_root(spark):
    (row,) = proofs(spark, [(5, None, "only")]).collect()
    assert row.root == row.subroot == row.leaf == leaf_of((5, None, "only")) and row.path == []


def test_empty_table_repeated_rows_missing_ids_and_other_columns(spark):
    assert proofs(spark, []).count() == 0
    rows = [(1, "a", "x", "1"), (1, "a", "x", "2"), (2, "a", "y", "3"), (2, "a", "other", "4"), (None, "a", "z", "5")]
    found = proofs(spark, rows, SCHEMA + ", tree string").collect()
    fits = {row.tree: row for row in found}
    assert len(found) == 5 and fits["1"].root == fits["2"].root and fits["1"].path == fits["2"].path
    assert fits["5"].path is None and fits["5"].root is None
    root = digest(leaf_of((1, "a", "x")), min(leaf_of((2, "a", "y")), leaf_of((2, "a", "other"))))
    assert fits["3"].root == root


def test_altered_and_foreign_documents_are_found_out(spark):
    rows = [(k, f"s{k % 3}", f"Text {k}") for k in range(40)]
    changed = [(k, source, text.lower() if k == 7 else text) for k, source, text in rows] + [(99, "s0", "new")]
    tables = [spark.createDataFrame(table, SCHEMA) for table in (rows, changed)]
    checked = manifest.check_documents(tables[0], COLUMNS, tables[1]).collect()
    assert {row.doc_id for row in checked if not row.verified} == {7, 99} and len(checked) == 41


def test_no_way_to_the_root_is_sent_to_all_tasks(spark):
    # Made-up rows: two levels of nodes in one group.
    plan = proofs(spark, [(k, "a", f"Text {k}") for k in range(300)])._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "run" in line]
    assert joins and not any("Broadcast" in line for line in joins)
