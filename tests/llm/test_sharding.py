"""Capacities against trying every partition; slots without gaps; groups in one shard."""

from __future__ import annotations

import random
from itertools import combinations

from reelrank.llm import sharding


def test_smallest_capacity_equals_trying_every_cut():
    choose = random.Random(3)
    for _ in range(200):
        sizes = [choose.choice([0, 1, 2, 3, 20]) for _ in range(choose.randint(1, 8))]
        shards = choose.randint(1, 5)
        ways = (
            max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
            for cuts in combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1)
        )
        best = min(ways)
        begins = sharding.cut(sizes, shards)
        assert len(begins) == shards - 1 and begins == sorted(begins)
        assert max(sum(sizes[a:b]) for a, b in zip((0, *begins), (*begins, len(sizes)))) == best
        assert sharding.smallest_capacity(sizes, shards) == best


def test_shards_are_even_and_groups_stay_together(spark):
    rows = [(i, f"g{i // 2}", 100 + i % 7, i) for i in range(4000)] + [(10_000 + i, "hot", 50, 0) for i in range(900)]
    rows += [(20_000, None, None, 0), (20_001, None, 3, 0), (5, "g2", 105, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, word string, size long, slots long").repartition(9)
    got = sharding.assign_shards(docs, "word", "size", "doc_id", 10).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    shards_of, slots, sizes = {}, {}, {}
    for r in got:
        shards_of.setdefault(r.word, set()).add(r.shard)
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id))
        sizes[r.shard] = sizes.get(r.shard, 0) + (r.size or 0)
    assert all(len(s) == 1 for s in shards_of.values())
    assert set(slots) == set(range(10))
    for numbered in slots.values():
        assert [s for s, _ in sorted(numbered)] == list(range(len(numbered)))
        assert [d for _, d in sorted(numbered)] == sorted(d for _, d in numbered)
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 10
    assert sharding.assign_shards(docs.limit(0), "word", "size", "doc_id", 10).count() == 0


def test_a_large_group_leaves_the_other_shards_even(spark):
    for hot in range(3):
        rows = [(i, f"g{i}", 100) for i in range(4000)] + [(10_000 + i, f"hot{hot}", 200) for i in range(1000)]
        docs = spark.createDataFrame(rows, "doc_id long, word string, size long")
        got = sharding.assign_shards(docs, "word", "size", "doc_id", 13).groupBy("shard").sum("size").collect()
        sizes = sorted(row[1] for row in got)
        assert len(sizes) == 13 and sum(sizes) == 600_000
        assert sizes[-1] < 201_000 and sizes[0] > 0.95 * 400_000 / 12 and sizes[-2] < 1.05 * 400_000 / 12


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(k, f"t{k % 5}", 10, "b", 99, 98) for k in range(30)], "id long, text string, size long, before string, shard int, slot int")
    placed = sharding.assign_shards(rows, group="text", size="size", order="id", shards=3)
    assert sorted(placed.columns) == sorted(rows.columns) and {row.before for row in placed.collect()} == {"b"}
    assert {row.shard for row in placed.collect()} <= {0, 1, 2}
