"""Source targets against step-by-step sharing, and the mix against its plan."""

from __future__ import annotations

from fractions import Fraction

import pytest

from reelrank.llm import mixing


def shared_step_by_step(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Give every source its share by weight; whoever is above three times its size stops there."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    limited: dict[str | None, Fraction] = {}
    while True:
        free = [s for s in order if s not in limited]
        left = Fraction(sum(sizes.values())) - sum(limited.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: Fraction(3 * sizes[s]) for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return {s: float(x) for s, x in (limited | share).items()}
        limited |= above


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1, "b": 2, "c": 3, "d": 10_000, None: 5},
        {"Z": 50, "a": 7, "é": 900, "漢": 0, None: 40, "b": 3},
        {None: 12},
    ],
)
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(table).collect()}
    assert got == pytest.approx(shared_step_by_step(sizes))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 7}", 10 + i % 90, i) for i in range(6000)]
    rows += [(9_000, None, None, None, 1), (9_001, "", None, 5, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, copies long")
    plan = mixing.plan_sources(docs)
    taken = mixing.mix(docs.repartition(7), plan)
    assert taken.columns == docs.columns
    sums = {r[0]: r[1] for r in taken.groupBy("source").sum("size").collect()}
    for row in plan.where("source is not null").collect():
        assert sums[row.source] == pytest.approx(row.target, rel=0.02)
    counts = {r[0]: r[1] for r in taken.groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 3
    again = mixing.mix(docs.repartition(3), mixing.plan_sources(docs.repartition(5)))
    assert {r[0]: r[1] for r in again.groupBy("doc_id").count().collect()} == counts
    assert mixing.mix(docs.limit(0), mixing.plan_sources(docs.limit(0))).count() == 0
