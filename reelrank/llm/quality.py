"""Line-first quality rules for documents.

A page is mostly good or bad line by line: menus, shouting, markup debris and
legal notices sit on lines of their own.  So the rules judge each line, the
failing lines go, and a document that loses too much of its text in this way
is rejected as a whole.  A few base measures of the whole text (word count,
repeated word windows) reject a document before that.

Everything is a column expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words, besides the blank itself.
OTHER_SPACE = "\t\n\x0b\f\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when its failing lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.4

#: Lines up to this length can be notices; a long paragraph that mentions cookies is prose.
NOTICE_CHARS = 200
NOTICES = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here to",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "page not found",
    "powered by wordpress",
    "privacy policy",
    "share this article",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

#: Marks between the labels of a menu or a breadcrumb trail.
MENU_MARKS = ("|", "»", "›", "•")
#: A line this long without any mark that ends or divides a sentence is a word list.
WORD_LIST_CHARS = 600


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    for space in OTHER_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the text.

    Each window's hash is sorted together with its position, so equal windows
    are neighbours.  The positions of repeated windows are then sorted, and
    each adds the words that the one before has not covered.
    """
    none = F.lit(0).cast("long")

    def repeated(windows: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        found = F.filter(windows, lambda window, i: same(window, F.get(windows, i - 1)) | same(window, F.get(windows, i + 1)))
        return with_value(F.sort_array(F.transform(found, lambda window: window["at"])), covered)

    def covered(starts: Column) -> Column:
        new_words = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(new_words, none, lambda total, n: total + n)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    return F.when(F.size(words) < 4, none).otherwise(with_value(F.sort_array(windows), repeated))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose: no menu, no shouting, no debris, no word list, no notice."""
    marks = "".join(MENU_MARKS)
    has_mark = functools.reduce(operator.or_, (line.contains(mark) for mark in MENU_MARKS))
    # A row of a table has a mark at both ends.
    menu = has_mark & line.rlike(f"[{marks}](?:[^{marks}]{{0,60}}[{marks}]){{2}}") & ~line.rlike(r"^\s*+\|.*\|\s*+$")
    # Patterns begin where a word does and give nothing back, so a long line takes no longer than its length.
    shouting = ~line.rlike(r"\p{Ll}") & line.rlike(r"(?<!\p{Lu})(?:\p{Lu}++[^\p{L}]++){4}")
    # Three words in a row that end in several marks; bold text and comparisons have single ones.
    noisy_word = r"\S*[!?#*$%&<>=~^]{2}"
    debris = line.rlike(rf"(?<!\S)(?:{noisy_word}\s++){{2}}{noisy_word}(?!\S)")
    # Any script's punctuation counts, and some scripts do without.
    word_list = (F.length(line) >= WORD_LIST_CHARS) & ~line.rlike(r"[\p{P}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]")
    notice = (F.length(line) <= NOTICE_CHARS) & line.rlike(r"(?i)\b(?:" + "|".join(NOTICES) + ")")
    return ~(menu | shouting | debris | word_list | notice)


def judgement(text: Column) -> Column:
    """Measures, verdict and cleaned text of one document, as a struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``clean_text`` (the lines
    that passed).

    A null text is judged like an empty one: no words, so it is rejected.
    Lines without a word count neither as repeated nor as lost.
    """
    body = F.coalesce(text, F.lit(""))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def by_line(lines: Column) -> Column:
        spoken = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            (F.size(spoken) - F.size(F.array_distinct(spoken))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        )

    def verdict(m: Column, cleaned: Column) -> Column:
        base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        enough_left = F.length(cleaned["clean_text"]) >= (1 - MAX_LOST_SHARE) * F.length(body)
        return F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            cleaned["n_dup_lines"].alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & enough_left).alias("kept"),
            cleaned["clean_text"].alias("clean_text"),
        )

    return with_value(
        with_value(words_of(body), measured),
        lambda m: with_value(with_value(F.split(body, "\n"), by_line), lambda cleaned: verdict(m, cleaned)),
    )


def judge(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with one more column, ``into``: the struct described at ``judgement``.

    All other columns stay as they are, whatever their names; an input column
    named like ``into`` is replaced.  Repeated rows are judged alike, and an
    empty table gives an empty table.
    """
    return docs.withColumn(into, judgement(F.col(text)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, reduced to the lines that passed; same columns as ``docs``."""
    verdict = "__quality"
    # One element or none: a filter on the verdict would evaluate all rules a second time.
    passed = F.filter(F.array(judgement(F.col(text))), lambda q: q["kept"])
    return docs.select("*", F.explode(passed).alias(verdict)).withColumn(text, F.col(verdict)["clean_text"]).drop(verdict)
