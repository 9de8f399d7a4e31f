"""Email addresses, network addresses, card numbers and phone numbers in texts.

Exact patterns find the regular forms.  A character tagger then adds what the
patterns miss, such as phone numbers without a country code, numbers in
brackets, or card numbers with a wrong check digit.  It learns from labelled
spans in made-up sentences, written in many styles.

The tagger reads overlapping windows.  Every character takes its tag from the
window in which it lies furthest from the edge, so a span that one window cuts
off is whole in the result.  Windows without a digit or an ``@`` are left out:
every kind of personal data here has one or the other.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm import text_bytes
from reelrank.llm.sequence_tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

WINDOW = 96
STRIDE = 48
WINDOWS_AT_ONCE = 2048
#: Digits that a span of the tagger has at least.
FEWEST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't begin inside a run of digits: if it could, it would have begun earlier.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; only the characters around each ``@`` are looked at."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def find_by_pattern(text: str) -> list[Span]:
    """Spans of the regular forms, by start and then kind; kinds may overlap."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


# The tagger's symbols: what a character looks like.  Letters and digits are
# alike among themselves; marks are told apart.
_MARKS = " \n@.+-()/:_%,'\"#$&*|!?;"
_SYMBOLS = np.full(0x250, 3, np.int64)
for _code in range(0x250):
    _char = chr(_code)
    _SYMBOLS[_code] = (
        4 + _MARKS.index(_char) if _char in _MARKS else 0 if "0" <= _char <= "9" else 1 if _char.islower() else 2 if _char.isupper() else 3
    )
_N_SYMBOLS = 4 + len(_MARKS)


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.minimum(codes, len(_SYMBOLS) - 1)]


def labelled_window(choose: random.Random) -> tuple[str, list[Span]]:
    """A made-up stretch of ``WINDOW`` characters with labelled spans, and numbers that are nobody's data."""

    def number(n: int) -> str:
        return "".join(choose.choices("0123456789", k=n))

    def word() -> str:
        letters = "".join(choose.choices("aeiounrstlhdé", k=choose.randint(1, 12)))
        return choose.choice([letters, letters, letters, letters.capitalize(), letters.upper()])

    def name() -> str:
        return "".join(choose.choices("abcdefghinorstu", k=choose.randint(2, 9)))

    def digits_by(*sizes: int, mark: str) -> str:
        return mark.join(map(number, sizes))

    def personal() -> tuple[str, str]:
        kind = choose.choice(KINDS)
        mark = choose.choice(" -. ")
        if kind == "email":
            local = name() + choose.choice(["", ".", "_", "-", "+"]) + choose.choice([name(), number(2)])
            return kind, f"{local}@{choose.choice(['', 'mail' + number(1) + '.'])}{name()}.{choose.choice(['com', 'org', 'net', 'de'])}"
        if kind == "ip":
            return kind, ".".join(str(choose.randint(0, 255)) for _ in range(4))
        if kind == "card":
            return kind, choose.choice([number(16), number(16), number(15), digits_by(4, 4, 4, 4, mark=choose.choice(" -"))])
        country = choose.choice(["", "", f"+{number(choose.randint(1, 2))} ", f"00{number(2)} "])
        area = choose.choice([f"({number(3)}) ", number(3) + mark])
        return kind, country + area + digits_by(3, 4, mark=choose.choice(["-", "-", mark]))

    def harmless() -> str:
        hexes = "".join(choose.choices("0123456789abcdef", k=choose.choice([8, 32, 40])))
        return choose.choice(
            [
                number(choose.randint(1, 5)),
                f"{number(1)}.{number(1)}.",
                f"{number(2)}.{number(2)}.{choose.choice(['19', '20'])}{number(2)}",
                f"{choose.choice(['19', '20'])}{number(2)}-{number(2)}-{number(2)}",
                f"{number(2)}:{number(2)}",
                f"${number(2)},{number(3)}.{number(2)}",
                f"{number(4)}-{number(4)}",
                f'"{hexes}"',
                f"{name()}{number(2)}",
                f"@{name()}",
                f"{number(2)}%",
            ]
        )

    text, spans = "", []
    before = choose.randint(0, WINDOW)
    while len(text) < before + WINDOW:
        draw = choose.random()
        if draw < 0.12:
            kind, item = personal()
            spans.append((len(text), len(text) + len(item), kind))
        else:
            item = harmless() if draw < 0.2 else word()
        text += item + choose.choice(["", "", "", "", ",", ".", "!!", "###", "%%%", "$$$", " |"]) + choose.choice("      \n")
    return text[before : before + WINDOW], [
        (max(a - before, 0), min(b - before, WINDOW), kind) for a, b, kind in spans if b > before and a < before + WINDOW
    ]


def _tags(spans: list[Span]) -> np.ndarray:
    """0 outside; for each kind one tag for a span's first character and one for the others."""
    tags = np.zeros(WINDOW, np.int64)
    for a, b, kind in spans:
        tags[a:b] = 2 + 2 * KINDS.index(kind)
        tags[a] -= 1
    return tags


@functools.lru_cache(maxsize=1)
def trained_tagger(examples: int = 4000, rounds: int = 250, hidden: int = 20) -> Tagger:
    """The tagger, trained on labelled windows; the same each time, and once in a process."""
    choose = random.Random(11)
    made = [labelled_window(choose) for _ in range(examples)]
    tagger = Tagger(_N_SYMBOLS, 1 + 2 * len(KINDS), hidden)
    tagger.learn(np.stack([_symbols(text) for text, _ in made]), np.stack([_tags(spans) for _, spans in made]), rounds)
    return tagger


def _windows(text: str) -> list[int]:
    """Starts of the windows to read: all that have a digit or an ``@``."""
    starts: dict[int, None] = {}
    for m in _TELLING.finditer(text):
        last = m.start() // STRIDE * STRIDE
        starts.update(dict.fromkeys(range(max(0, last - WINDOW + STRIDE), last + 1, STRIDE)))
    return list(starts)


def find_by_tagger(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    starts = [_windows(text) for text in texts]
    places = [(row, start) for row, own in enumerate(starts) for start in own]
    tags = np.zeros((len(places), WINDOW), np.int8)
    for k in range(0, len(places), WINDOWS_AT_ONCE):
        read = np.full((len(places[k : k + WINDOWS_AT_ONCE]), WINDOW), 4 + _MARKS.index(" "))
        for line, (row, start) in zip(read, places[k : k + WINDOWS_AT_ONCE], strict=True):
            symbols = _symbols(texts[row][start : start + WINDOW])
            line[: len(symbols)] = symbols
        tags[k : k + len(read)] = tagger.tag(read)
    ends = np.cumsum([len(own) for own in starts])
    return [_spans(text, own, tags[end - len(own) : end]) for text, own, end in zip(texts, starts, ends, strict=True)]


def _spans(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """The spans of one text from the tags of its windows."""
    if not tags.any():
        return []
    in_window = np.arange(WINDOW)
    at = np.add.outer(starts, in_window).ravel()
    from_edge = np.tile(np.minimum(in_window, in_window[::-1]), len(starts))
    best_first = np.lexsort((-from_edge, at))
    at, chosen = np.unique(at[best_first], return_index=True)
    tag_of = tags.ravel()[best_first][chosen]
    spans: list[Span] = []
    for place, tag in zip(at[tag_of > 0].tolist(), tag_of[tag_of > 0].tolist(), strict=True):
        kind = KINDS[(tag - 1) // 2]
        if place >= len(text):
            break
        if spans and spans[-1][1:] == (place, kind) and tag % 2 == 0:
            spans[-1] = (spans[-1][0], place + 1, kind)
        else:
            spans.append((place, place + 1, kind))
    return [s for s in spans if len(_digits(text[s[0] : s[1]])) >= FEWEST_DIGITS[s[2]] and ("@" in text[s[0] : s[1]]) == (s[2] == "email")]


def find(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans: those and the tagger's that overlap none of them."""
    filled = [text or "" for text in texts]
    results = []
    for text, added in zip(filled, find_by_tagger(filled, tagger), strict=True):
        certain = find_by_pattern(text)
        new = [s for s in added if all(s[1] <= a or b <= s[0] for a, b, _ in certain)]
        results.append((certain, sorted(certain + new, key=_place)))
    return results


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Columns: ``doc_id``, and ``certain`` and ``spans`` (arrays of ``start``,
    ``end``, ``kind`` in code points, end exclusive): what the patterns find,
    and that with what the tagger adds.  A null text has no spans.  Repeated
    rows get the same spans; other columns are not looked at.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("certain", T.ArrayType(span)),
            T.StructField("spans", T.ArrayType(span)),
        ]
    )
    arrow, tagger = to_arrow_schema(schema), trained_tagger()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_bytes.slices(batch.column(1)):
                found = find(texts.to_pylist(), tagger)
                columns = [[[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in side] for side in zip(*found, strict=True)]
                ids = batch.column(0).slice(row, len(texts)).cast(arrow.types[0])
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, arrow.types[1:], strict=True))], schema=arrow)

    return docs.select(doc_id, text).mapInArrow(search, schema)
