"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.  Spark 4 runs in ANSI
mode, so parsing uses ``try_cast`` and null-producing forms instead of casts
that would raise on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest star value, and the step between star values.
MIN_STARS = 0.5
MAX_STARS = 5.0
STAR_STEP = 0.5

# Ratings must be given after the epoch and before 2100-01-01 00:00:00 UTC.
MAX_EPOCH_SECONDS = 4102444800

SECONDS_PER_DAY = 86400

# A base-10 integer, a plain decimal (digits with an optional point), and the
# release year written as four digits in parentheses, as in "(1995)".
INTEGER_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
RELEASE_YEAR_IN_TITLE = r"\(([0-9]{4})\)"

# One byte-order mark at the very start and one carriage return at the very end.
LEADING_BOM = "\\A\ufeff"
TRAILING_CR = "\\r\\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star_value(c: str | Column) -> Column:
    """True when the value is one of 0.5, 1.0, ..., 5.0 (NaN and null are not)."""
    x = col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x >= F.lit(MIN_STARS))
        & (x <= F.lit(MAX_STARS))
        & ((x / F.lit(STAR_STEP)) == F.floor(x / F.lit(STAR_STEP)))
    )


def is_valid_epoch(c: str | Column) -> Column:
    x = col(c)
    return x.isNotNull() & (x > F.lit(0)) & (x < F.lit(MAX_EPOCH_SECONDS))


def strip_line(c: str | Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(col(c), LEADING_BOM, ""), TRAILING_CR, "")


def parse_integer(text: str | Column) -> Column:
    """A trimmed base-10 integer as bigint, or null when the text is not one."""
    t = col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_stars(text: str | Column) -> Column:
    """A plain decimal that is a valid star value, else null."""
    t = col(text)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(is_star_value(value), value)


def release_year(title: str | Column) -> Column:
    """First four-digit number written in parentheses in the title, else null."""
    found = F.regexp_extract(col(title), RELEASE_YEAR_IN_TITLE, 1)
    return F.when(found != F.lit(""), found.try_cast("int"))


def utc_year(epoch_seconds: str | Column) -> Column:
    """Calendar year of an epoch-seconds value in UTC, whatever the session zone."""
    day = F.floor(col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(day))


def utc_date(epoch_seconds: str | Column) -> Column:
    day = F.floor(col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def clamp(c: str | Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Limit to [low, high]; null stays null (least/greatest would invent a value)."""
    x = col(c)
    return F.when(x > F.lit(high), F.lit(high)).when(x < F.lit(low), F.lit(low)).otherwise(x)


def round_to_step(c: str | Column, step: float = STAR_STEP) -> Column:
    """Nearest multiple of ``step``, exact halves going to the even multiple."""
    return F.bround(col(c) / F.lit(step), 0) * F.lit(step)


def key_text(seed: int, *cols: str) -> Column:
    """Seeded key text ``seed:c1:c2:...`` with decimal, unpadded numbers."""
    return F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])


def seeded_digest(seed: int, *cols: str) -> Column:
    """Hex md5 digest of the seeded key text."""
    return F.md5(key_text(seed, *cols))


def digest_uint32(seed: int, *cols: str) -> Column:
    """First eight hex digits of the seeded digest read as an unsigned integer."""
    return F.conv(F.substring(seeded_digest(seed, *cols), 1, 8), 16, 10).cast("bigint")


def squared_error_rmse(sse: Column, n: Column) -> Column:
    """sqrt(sse / n) with a non-negative floor, null when n is zero."""
    return F.sqrt(F.greatest(F.try_divide(sse, n.cast("double")), F.lit(0.0)))
