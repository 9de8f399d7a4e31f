"""Repeated passages against a dictionary of all strings."""

from __future__ import annotations

import random

import pytest

from reelrank.llm import passage_dedup

SCHEMA = "doc_id long, text string, passages string"


def by_hand(texts: dict, length: int) -> dict:
    """The bytes that stay of each text, and the number of passages that go."""
    seen, kept = set(), {}
    for doc, text in sorted(texts.items(), key=lambda item: (item[0] is not None, item[0] or 0)):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                gone[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        spans = sum(gone[k] and not gone[k - 1] for k in range(len(data)))
        kept[doc] = bytes(byte for byte, out in zip(data, gone, strict=False) if not out), spans
    return kept


def made_up_texts(seed: int) -> dict:
    """Invented texts that share passages, whole or changed, with runs of one letter and letters of several bytes."""
    rng = random.Random(seed)

    def words(n):
        return " ".join(rng.choice(["ab", "cé", "d", "ef", "好", "gh"]) + str(rng.randrange(30)) for _ in range(n))

    shared = [words(rng.randrange(10, 120)) for _ in range(8)]
    texts: dict = {None: shared[0], -5: "", 3: None, 4: "a" * 700, 5: "b" + "a" * 400}
    for doc in range(10, 90):
        parts = [rng.choice([rng.choice(shared), words(rng.randrange(30))]) for _ in range(rng.randrange(5))]
        if parts and rng.random() < 0.3:
            cut = rng.randrange(len(parts[0]) + 1)
            parts[0] = parts[0][:cut] + "#" + parts[0][cut:]
        texts[doc] = "".join(parts)
    return texts


@pytest.mark.parametrize(("length", "piece"), [(100, 1 << 20), (100, 150), (31, 64)])
def test_equals_a_dictionary_of_all_strings(spark, monkeypatch, length, piece):
    monkeypatch.setattr(passage_dedup, "PIECE_BYTES", piece)
    texts = made_up_texts(length + piece)
    rows = [(doc, text, "other column") for doc, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(7)
    found = passage_dedup.repeated_passages(docs, length=length).collect()
    want = by_hand(texts, length)
    assert len(found) == len(rows) + 20
    assert sum(spans for _, spans in want.values()) > 30
    for row in found:
        assert (bytes(row.passages.kept), len(row.passages.begins)) == want[row.doc_id], row.doc_id


def test_cleaned_texts_keep_whole_characters(spark):
    line = "é".join(str(k) for k in range(60))
    # The last letters differ in their second byte only.
    docs = spark.createDataFrame([(1, line + "é", "x"), (2, "My own words. " + line + "è!", "y"), (3, None, "z")], SCHEMA)
    cleaned = {row.doc_id: row for row in passage_dedup.drop_repeated_passages(docs).collect()}
    assert cleaned[1].text == line + "é" and cleaned[2].text == "My own words. !" and cleaned[3].text is None
    assert cleaned[2].passages == "y"


def test_empty_table(spark):
    assert passage_dedup.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
