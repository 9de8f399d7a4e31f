"""Column expressions and small scalar helpers."""

from reelrank.functions.columns import (
    MAX_EPOCH_SECONDS,
    MAX_STARS,
    MIN_STARS,
    clamp,
    digest_uint32,
    is_star_value,
    is_valid_epoch,
    key_text,
    parse_integer,
    parse_stars,
    release_year,
    round_to_step,
    seeded_digest,
    strip_line,
    utc_date,
    utc_year,
)
from reelrank.functions.student_t import t_quantile

__all__ = [
    "MAX_EPOCH_SECONDS",
    "MAX_STARS",
    "MIN_STARS",
    "clamp",
    "digest_uint32",
    "is_star_value",
    "is_valid_epoch",
    "key_text",
    "parse_integer",
    "parse_stars",
    "release_year",
    "round_to_step",
    "seeded_digest",
    "strip_line",
    "t_quantile",
    "utc_date",
    "utc_year",
]
