"""The whole pipeline on a few documents with every kind of odd row."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    """Made-up sentences without repeated word windows."""
    return " ".join(f"w{seed}x{i}" + ("." if i % 9 == 8 else "") for i in range(words))


def test_each_stage_takes_effect(spark, scratch_dir):
    near = prose(1).replace("w1x60", "changed")
    rows = [
        (1, prose(1), "en", "a", 1),
        (2, prose(1), "en", "a", 1),
        (3, near, "en", "a", 1),
        (4, "Home | Films | News | Contact\n" + prose(4), None, None, None),
        (5, "too short", "en", "a", 9),
        (6, None, None, "b", None),
        (7, "", "en", "b", 0),
        *[(i, prose(i), "en", "b" if i % 3 else "c", 1) for i in range(10, 40)],
        (39, prose(39), "en", "c", 1),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = [{5, 6, 7}, {2}, {3}]
    left = {r[0] for r in rows}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], kept, strict=False):
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), name)
        left -= gone
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left
    assert docs.count() == len(left)
    assert docs.where("doc_id = 4").first().n_chars == len(prose(4))

    sequences = corpus_pipeline.run(spark, scratch_dir).collect()
    packed = {p.doc_id for s in sequences for p in s.pieces}
    assert packed <= left and len(packed) > len(left) / 3


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
