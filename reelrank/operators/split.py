"""Seeded, rating-stratified holdouts and exact-size samples.

Strata are the intervals between the distinct 0/25/50/75/100% quantiles of
the rating (linear interpolation at position (n-1)q), right-closed with the
lowest break in the first interval.  In a stratum of m rows exactly
ceil(m * p) rows are held out, computed in exact rational arithmetic: those
whose seeded key text ``seed:user:item:rated_at`` has the smallest md5
digest.  Because selection is by digest cutoff, the result is the same under
any partitioning or row order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import digest_uint32, key_text
from reelrank.operators.joins import bounded_broadcast, lookup, materialize
from reelrank.operators.selection import at_or_below_cutoff, kth_smallest_cutoffs
from reelrank.sources.feed import RATING_KEY

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Coverage check tables (users or items lacking a kept row) are broadcast up
# to this many rows and shuffle-joined beyond it.
COVERAGE_BROADCAST_ROWS = 2_000_000


def holdout_quota(m: int, p) -> int:
    """ceil(m * p) without floating-point error (p given as a decimal)."""
    return math.ceil(m * Fraction(str(p)))


def quantiles_from_counts(counts: dict, qs=QUANTILES) -> list[float]:
    """Quantiles with linear interpolation at (n-1)q, from value -> count."""
    values = sorted(counts)
    n = sum(counts.values())
    cumulative, running = [], 0
    for v in values:
        running += counts[v]
        cumulative.append(running)

    def value_at(index: int) -> float:
        for v, c in zip(values, cumulative):
            if index < c:
                return v
        return values[-1]

    out = []
    for q in qs:
        pos = (n - 1) * q
        lo = int(math.floor(pos))
        frac = pos - lo
        a, b = value_at(lo), value_at(min(lo + 1, n - 1))
        out.append(a + (b - a) * frac if frac else a)
    return out


def rating_value_counts(df: DataFrame, rating_col: str = "rating") -> dict:
    """Rows per distinct rating; a star rating takes ten values at most."""
    counts = df.filter(F.col(rating_col).isNotNull()).groupBy(rating_col).count().collect()
    return {float(r[rating_col]): r["count"] for r in counts}


def rating_breaks(df: DataFrame, rating_col: str = "rating", counts: dict | None = None) -> list[float]:
    """Distinct quantile breaks of the rating, ascending, exact from the rows per value."""
    counts = rating_value_counts(df, rating_col) if counts is None else counts
    return sorted(set(quantiles_from_counts(counts))) if counts else []


def stratum_number(value: float, breaks: list[float]) -> int:
    return 1 + sum(1 for b in breaks[1:-1] if value > b)


def stratum_of(rating: Column, breaks: list[float]) -> Column:
    """1-based interval number: first (b_k, b_k+1] holding the rating."""
    stratum = F.lit(1)
    for b in breaks[1:-1]:
        stratum = stratum + F.when(rating > F.lit(b), 1).otherwise(0)
    return stratum.cast("int")


@dataclass(frozen=True)
class HoldoutPlan:
    breaks: list
    quotas: dict
    cutoffs: dict
    select_all: tuple


def plan_holdout(df: DataFrame, p, seed: int, key=RATING_KEY) -> tuple[DataFrame, HoldoutPlan]:
    """Attach stratum, digest and key text; find the per-stratum cutoffs."""
    counts = rating_value_counts(df)
    breaks = rating_breaks(df, counts=counts)
    keyed = df.withColumn("stratum", stratum_of(F.col("rating"), breaks)).withColumn(
        "_key_text", key_text(seed, *key)
    ).withColumn("_digest", F.md5(F.col("_key_text")))
    sizes: dict = {}
    for value, n in counts.items():
        s = stratum_number(value, breaks)
        sizes[s] = sizes.get(s, 0) + n
    quotas = {s: holdout_quota(m, p) for s, m in sizes.items()}
    select_all = tuple(s for s, q in quotas.items() if q >= sizes[s])
    partial = {s: q for s, q in quotas.items() if 0 < q < sizes[s]}
    cutoffs = kth_smallest_cutoffs(keyed, "stratum", partial)
    return keyed, HoldoutPlan(breaks, quotas, cutoffs, select_all)


def stratified_holdout(df: DataFrame, p=0.1, seed: int = 1, key=RATING_KEY) -> DataFrame:
    """``df`` with ``stratum`` and a boolean ``holdout`` column (exact counts)."""
    keyed, plan = plan_holdout(df, p, seed, key)
    flag = at_or_below_cutoff("stratum", plan.cutoffs, "_digest", "_key_text", plan.select_all)
    return keyed.withColumn("holdout", flag).drop("_digest", "_key_text")


def uncovered_keys(marked: DataFrame) -> DataFrame:
    """Users and movies with no kept (non-holdout) row, from one scan.

    Both come from one grouping-sets aggregate (partial sums map-side), and
    the result -- normally small -- is materialized once for both lookups.
    """
    kept = F.max(~F.col("holdout")).alias("_kept")
    grouped = marked.groupingSets([["user_id"], ["item_id"]], "user_id", "item_id").agg(
        kept, F.grouping_id().alias("_gid")
    )
    return materialize(grouped.filter(~F.col("_kept")).select("user_id", "item_id", "_gid"))


def split_with_coverage(marked: DataFrame, held: str, kept: str, uncovered: str) -> DataFrame:
    """Label rows: kept rows ``kept``; held rows ``held`` only when covered.

    Coverage is checked once: a held-out row's user and item must each occur
    in some kept row (two separate tests).  Only the uncovered users and items
    are joined back, and those tables are small, so the fact rows themselves
    are never shuffled for the check.
    """
    missing = uncovered_keys(marked)
    # grouping id 1: the row groups by user (movie rolled up); 2: by movie.
    users = missing.filter(F.col("_gid") == 1).select("user_id", F.lit(True).alias("_uncovered_user"))
    items = missing.filter(F.col("_gid") == 2).select("item_id", F.lit(True).alias("_uncovered_item"))
    labelled = marked.join(bounded_broadcast(users, COVERAGE_BROADCAST_ROWS), "user_id", "left").join(
        bounded_broadcast(items, COVERAGE_BROADCAST_ROWS), "item_id", "left"
    )
    covered = F.col("_uncovered_user").isNull() & F.col("_uncovered_item").isNull()
    split = (
        F.when(~F.col("holdout"), F.lit(kept))
        .when(covered, F.lit(held))
        .otherwise(F.lit(uncovered))
    )
    return labelled.withColumn("split", split).drop("_uncovered_user", "_uncovered_item")


def validation_split(facts: DataFrame, p=0.1, seed: int = 1) -> DataFrame:
    """Development and final validation; uncovered holdout rows return to development."""
    marked = stratified_holdout(facts, p, seed)
    return split_with_coverage(marked, "validation", "development", "development")


def train_test_split(development: DataFrame, p=0.2, seed: int = 2) -> DataFrame:
    """Train and tuning test; uncovered holdout rows are dropped."""
    marked = stratified_holdout(development, p, seed)
    return split_with_coverage(marked, "test", "train", "dropped")


def exact_sample(df: DataFrame, n: int, seed: int, key=RATING_KEY) -> DataFrame:
    """The ``n`` rows with the smallest seeded digests, or all rows if fewer."""
    keyed = df.withColumn("_one", F.lit(1)).withColumn("_key_text", key_text(seed, *key)).withColumn(
        "_digest", F.md5(F.col("_key_text"))
    )
    total = df.count()
    if total <= n:
        return df
    cutoffs = kth_smallest_cutoffs(keyed, "_one", {1: n})
    flag = at_or_below_cutoff("_one", cutoffs, "_digest", "_key_text")
    return keyed.filter(flag).drop("_one", "_digest", "_key_text")


def random_star_guess(seed: int = 3, key=RATING_KEY) -> Column:
    """Seeded uniform guess among the ten star values: 0.5 * (1 + H mod 10)."""
    return F.lit(0.5) * (F.lit(1) + F.pmod(digest_uint32(seed, *key), F.lit(10))).cast("double")


def time_ordered_split(facts: DataFrame, p=0.1) -> DataFrame:
    """``facts`` with ``split``: each user's latest ratings held out, the others being 'development'.

    Of a user's m ratings the last ceil(m * p), by time and then movie, are
    candidates.  A candidate is 'validation' if its user and its movie both
    occur in development, else 'dropped': to return it would put a future
    rating into development.
    """
    share = Fraction(str(p))
    of_user = Window.partitionBy("user_id")
    m = F.count(F.lit(1)).over(of_user)
    held_out = F.expr(f"(_m * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    marked = materialize(
        facts.withColumn("_m", m)
        .withColumn("_at", F.row_number().over(of_user.orderBy("rated_at", "item_id")))
        .withColumn("_kept", F.col("_m") - held_out)
    )
    is_development = F.col("_at") <= F.col("_kept")
    known = marked.filter(is_development).select("item_id").distinct().withColumn("_known", F.lit(True))
    is_covered = (F.col("_kept") > 0) & F.col("_known").isNotNull()
    split = F.when(is_development, "development").when(is_covered, "validation").otherwise("dropped")
    return lookup(marked, known, "item_id").withColumn("split", split).select(*facts.columns, "split")
