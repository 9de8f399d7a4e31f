"""Patterns against plain regular expressions; the tagger on held-out and on unusual texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelrank.llm import personal_data
from reelrank.llm.sequence_tagger import Tagger


def plainly(text: str) -> list:
    """All matches from the left, those that fail their check dropped."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0])):
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_patterns_equal_plain_expressions():
    choose = random.Random(8)
    # Made-up fragments that touch and overlap in every order.
    parts = ["a.b@", "x@y.org", "@", ".", "-", "_", " ", "1", "25", "255", "0007", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) ", "555-0100", "é", "٣"]
    for _ in range(30_000):
        text = "".join(choose.choices(parts, k=choose.randint(1, 9)))
        assert personal_data.find_by_pattern(text) == plainly(text), text


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    tagger = Tagger(6, 5, 4, seed=1)
    tagger.weights = {name: w.astype(float) + draw.normal(0, 0.1, w.shape) for name, w in tagger.weights.items()}
    windows, tags = draw.integers(0, 6, (3, 7)), draw.integers(0, 5, (3, 7))
    _, slopes = tagger._slopes(windows, tags)
    for name, w in tagger.weights.items():
        at = np.unravel_index(w.size // 2, w.shape)
        w[at] += 1e-4
        above = tagger._slopes(windows, tags)[0]
        w[at] -= 2e-4
        below = tagger._slopes(windows, tags)[0]
        w[at] += 1e-4
        assert slopes[name][at] == pytest.approx((above - below) / 2e-4, abs=1e-4)


def test_tagger_on_held_out_windows():
    choose = random.Random(99)
    made = [personal_data.labelled_window(choose) for _ in range(1000)]
    found = personal_data.find_by_tagger([text for text, _ in made], personal_data.trained_tagger())
    inner = lambda spans: {s for s in spans if s[0] > 8 and s[1] < personal_data.WINDOW - 8}
    right = sum(len(inner(a) & inner(b)) for (_, a), b in zip(made, found, strict=True))
    assert right >= 0.93 * sum(len(inner(a)) for _, a in made)
    assert right >= 0.93 * sum(len(inner(b)) for b in found)


def test_spans_of_documents(spark):
    filler = "The harbour was quiet and the boats came home. "
    # Invented data: reserved numbers and domains.
    texts = [
        None,
        "",
        filler * 3000,
        filler * 900 + "Write to ann.lee@mail.example.com or call (555) 010-4477 today." + filler * 900,
        filler + "Card 4111 1111 1111 1111, not 2024-01-05.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")], "doc_id long, text string, spans string")
    rows = personal_data.find_personal_data(docs).collect()
    got = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start : s.end]) for s in r.spans] for r in rows}
    assert len(rows) == 6
    assert got == {
        0: [],
        1: [],
        2: [],
        3: [("email", "ann.lee@mail.example.com"), ("phone", "(555) 010-4477")],
        4: [("card", "4111 1111 1111 1111")],
    }
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
