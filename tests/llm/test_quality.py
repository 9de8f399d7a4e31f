"""Quality rules against a plain-Python count of the same measures."""

from __future__ import annotations

import re
import time
from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The harbour was quiet, and the boats came home before the evening rain. "


def prose(words: int, seed: int = 0) -> str:
    """Made-up sentences without a repeated three-word window."""
    return " ".join(f"w{seed}x{i}" + ("." if i % 9 == 8 else "") for i in range(words))


def expected(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\r ",
        "one",
        "a b a b a b",
        "a a a a",
        "a b c x a b c y a b c",
        "été là-bas 漢字 🎬 #tag\n\nété là-bas 漢字 🎬 #tag\n \n",
        "tab\tand\x0bvertical\x0cfeed\rreturn  double | <b>",
        PROSE * 40,
        prose(20_000),
        prose(300) + "\n" + prose(300),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.judge(docs).select("doc_id", "quality.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    good, menu = prose(120), "Home | Films | Actors | News | Contact"
    docs = spark.createDataFrame(
        [
            (1, good, "x"),
            (2, f"{menu}\n{good}\nAll rights reserved.", "x"),
            (3, prose(40) + "\n" + "\n".join(" | ".join(f"m{k}n{i}" for i in range(20)) for k in range(9)), "x"),
            (4, " ".join(f"LOUD{i}A!!" for i in range(80)), "x"),
            (5, " ".join(f"noise{i}x###" for i in range(80)), "x"),
            (6, "too short", "x"),
            (7, None, None),
        ],
        "doc_id long, text string, quality string",
    )
    kept = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert kept == {1: good, 2: good}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_a_long_line_that_mentions_a_notice_is_prose(spark):
    line = PROSE + "The clerk read the privacy policy aloud. " + prose(40)
    rows = spark.createDataFrame([(line,), ("Read our privacy policy.",)], "line string")
    assert [r[0] for r in rows.select(quality.line_passes(F.col("line"))).collect()] == [True, False]


def test_rules_stay_in_one_stage_without_python(spark):
    plan = quality.keep_good(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "Python" not in text
    assert text.count("xxhash64") <= 1


def test_repeated_window_around_one_with_a_similar_hash(spark):
    """The hashes of the windows "w1002491 left right" and "w594550 left right" end in the same 36 bits."""
    pairs = [("w1002491", "w594550"), ("w594550", "w1002491")]
    rows = [(f"{a} left right s1 s2 {b} left right s3 s4 {a} left right s5",) for a, b in pairs]
    texts = spark.createDataFrame(rows, "text string")
    assert [r[0] for r in texts.select(quality.repeated_words(F.split("text", " "))).collect()] == [6, 6]


def test_prose_of_many_scripts_bold_text_code_and_tables_stay(spark):
    # Made-up lines; the long ones have no mark that Latin text would use.
    lines = [
        "यह एक लंबा वाक्य है जो बिना अल्पविराम के चलता है। " * 20,
        "ประโยคนี้ยาวมากและไม่มีเครื่องหมายวรรคตอน " * 20,
        "هذه جملة طويلة، بلا نقطة " * 40,
        "这是一个很长的句子。" * 80,
        "The **committee** met on Monday and the **chair** spoke first.",
        "if a == b and c == d: return a != c",
        "| Name | Age | City |",
    ]
    bad = ["Home | About | Contact | Login", "buy### now$$$ cheap!!! pills", "HAND THE BOX TO HIM NOW", "word " * 200]
    rows = spark.createDataFrame([(k, line) for k, line in enumerate(lines + bad)], "k int, line string")
    passed = {row.k: row.passes for row in rows.select("k", quality.line_passes(F.col("line")).alias("passes")).collect()}
    assert [passed[k] for k in range(len(passed))] == [True] * len(lines) + [False] * len(bad)


def test_very_long_lines_take_time_in_proportion(spark):
    """A pattern that starts afresh at every letter would take hours here."""
    long_lines = [("A" * 1_000_000,), ("#" * 1_000_000,), ("ACGT" * 250_000 + "!",), ("|" + "x" * 1_000_000,)]
    started = time.monotonic()
    spark.createDataFrame(long_lines, "line string").select(quality.line_passes(F.col("line"))).collect()
    assert time.monotonic() - started < 30
