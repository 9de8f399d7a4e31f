"""The similarity join against comparing every pair of documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from reelrank.llm import ngram_join
from reelrank.llm.components import components


def shingles(text: str | None, n: int) -> set:
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(words: list[str], edits: int, choose: random.Random) -> str:
    """A copy with some words replaced by made-up ones."""
    words = words[:]
    for at in choose.sample(range(len(words)), edits):
        words[at] = f"edit{choose.randint(0, 10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    choose = random.Random(n)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A B\tC D", "a b c d e", "é É", "É É"]
    passage = [f"common{i}" for i in range(60)]
    for family in range(6):
        base = [f"w{family}x{choose.randint(0, 400)}" for _ in range(choose.choice([30, 90, 200, 700]))]
        texts += [edited(base, min(len(base), choose.randint(0, 1 + len(base) // 25)), choose) for _ in range(25)]
        texts += [edited(base, 0, choose)] * 2 + [" ".join(passage + base[:20])]
    # A chain: each text is close to the next one only.
    chain = [f"c{i}" for i in range(150)]
    texts += [" ".join(chain[k * 8 : k * 8 + 100]) for k in range(6)]
    ids = [*range(7, 7 + len(texts))]
    choose.shuffle(ids)
    sets = {i: shingles(t, n) for i, t in zip(ids, texts, strict=True)}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, bucket string")
    got = ngram_join.similar_documents(docs.repartition(6), words=n, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(got) == len(texts)
    left = ngram_join.drop_similar(docs, words=n, percent=percent)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (5, "A b c d e f"), (9, None)], "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_documents(docs).collect()))
    assert got == [(2, 2, 2), (2, 2, 2), (5, 2, 2), (9, 0, 9)]
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    choose = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    edges += [(choose.randint(1000, 1300), choose.randint(1000, 1300)) for _ in range(180)]
    choose.shuffle(edges)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, [e for e in edges if e[0] != e[1]])
    assert len(got) == len(nodes)


def test_repeated_rows_count_once(spark):
    words = [f"w{k}" for k in range(400)]
    near = [*words[:390], *(f"n{k}" for k in range(10))]
    related = [[*(f"r{k}" for k in range(400)), *(f"{side}{k}" for k in range(200))] for side in "xy"]
    rows = [(1, " ".join(words))] * 2 + [(2, " ".join(near))]
    rows += [(3, " ".join(related[0]))] * 2 + [(4, " ".join(related[1]))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs, words=4, percent=85).collect()}
    assert got == {(1, 1), (2, 1), (3, 3), (4, 4)}
