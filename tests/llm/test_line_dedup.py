"""Repeated lines against comparing every pair of lines."""

from __future__ import annotations

import random

from reelrank.llm import line_dedup


def shingles(line: str) -> set[str]:
    n = line_dedup.SHINGLE_CHARACTERS
    return {line.lower()[k : k + n] for k in range(max(1, len(line) - n + 1))}


def expected(docs: list[tuple]) -> dict[int, list[int]]:
    places = [(i, k, line) for i, text, *_ in docs for k, line in enumerate((text or "").split("\n")) if line.strip()]
    sets = [shingles(line) for *_, line in places]
    group = list(range(len(places)))
    for a in range(len(places)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= line_dedup.PERCENT * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    removed: dict[int, list[int]] = {}
    first = {g: min(places[k][:2] for k in range(len(places)) if group[k] == g) for g in set(group)}
    for (i, k, _), g in zip(places, group, strict=True):
        if (i, k) != first[g]:
            removed.setdefault(i, []).append(k)
    return removed


def test_repeated_lines_equal_those_of_all_pairs(spark):
    choose = random.Random(2)

    def line() -> str:
        return " ".join("".join(choose.choices("abcdefghéijklm漢", k=7)) for _ in range(choose.randint(4, 40)))

    shared = [line() for _ in range(8)]

    def variant(text: str) -> str:
        # Made-up misprints, few enough for some variants to stay close.
        for _ in range(choose.randint(0, 2)):
            at = choose.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        return text

    rows = [(i, "\n".join(choose.choice([line(), variant(choose.choice(shared)), "short", ""]) for _ in range(6)), i) for i in range(40, 0, -1)]
    rows += [(50, None, 1), (51, "", 1), (52, "A LINE IN CAPITALS THAT RECURS\nA line in capitals that recurs", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line long").repartition(5)
    want = expected(rows)
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    texts = {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want.get(i, [])) for i, t, _ in rows}
    assert {r.doc_id: r.text for r in cleaned.collect()} == texts


def test_short_lines_that_recur_go_and_blank_ones_stay(spark):
    rows = [(1, "Menu\n\nAll rights reserved.\n \t"), (2, "MENU\n\nOther\nAll rights reserved.\n \t"), (3, "Menus\nall rights reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == {2: [0, 3], 3: [1]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0


def test_lines_around_a_common_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    choose = random.Random(5)

    def text(words: int) -> str:
        return " ".join("".join(choose.choices("abcdefghijklm", k=7)) for _ in range(words))

    # Made-up lines: a passage that all have, and a fifth of each line is its own.
    passage = text(40)
    docs = spark.createDataFrame([(i, f"{text(10)} {passage}") for i in range(80)], "doc_id long, text string")
    compared, compare = [], line_dedup._compare

    def counted(pairs, texts):
        compared.append(pairs.count())
        return compare(pairs, texts)

    monkeypatch.setattr(line_dedup, "_compare", counted)
    assert line_dedup.repeated_lines(docs).count() == 0
    assert sum(compared) < 4 * 80
