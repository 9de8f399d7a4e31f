"""Exact, seeded selection of the k rows with the smallest digests per group.

Holdouts and samples take, in every group (stratum), the rows whose seeded
md5 digest is smallest.  A window ordered within each group would put a
whole stratum, a large share of the table, on one task.  Instead the k-th
smallest digest of each group is found by refining on digest prefixes:

1. count rows per (group, next four hex digits) -- a map-side combined
   aggregate whose result has at most 65,536 rows per group;
2. running totals over that small table locate the prefix bucket holding the
   k-th row;
3. repeat inside that bucket until it is small, then rank only its rows.

The result is one cutoff ``(digest, key text)`` per group.  Marking the
selected rows is then a per-row comparison with a literal, with no shuffle
and no dependence on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_STEP = 4
DIGEST_LENGTH = 32
MAX_RANKED_ROWS = 2_000_000


def _group_literal(value):
    return F.lit(value)


def kth_smallest_cutoffs(
    df: DataFrame,
    group_col: str,
    quotas: dict,
    digest_col: str = "_digest",
    text_col: str = "_key_text",
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> dict:
    """Return ``{group: (digest, text)}`` of the ``quotas[group]``-th smallest row.

    ``df`` must hold ``group_col``, ``digest_col`` (lower-case hex) and
    ``text_col``; ``(digest, text)`` is the order.  Groups with a quota of
    zero or less get no entry; a quota at or above the group size is the
    caller's business (select the whole group).
    """
    pending = {g: (int(k), "") for g, k in quotas.items() if k > 0}
    cutoffs: dict = {}
    base = df.select(group_col, digest_col, text_col)
    while pending:
        # Rows still in play: in a pending group and under its prefix so far.
        in_play: Column | None = None
        for g, (_, prefix) in pending.items():
            cond = F.col(group_col) == _group_literal(g)
            if prefix:
                cond = cond & F.startswith(F.col(digest_col), F.lit(prefix))
            in_play = cond if in_play is None else (in_play | cond)
        rows = base.filter(in_play)
        depth = len(next(iter(pending.values()))[1])
        bucket = F.substring(F.col(digest_col), depth + 1, PREFIX_STEP)
        counts = rows.groupBy(group_col, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
        running = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        quota_expr = None
        for g, (k, _) in pending.items():
            quota_expr = (
                F.when(F.col(group_col) == _group_literal(g), F.lit(k))
                if quota_expr is None
                else quota_expr.when(F.col(group_col) == _group_literal(g), F.lit(k))
            )
        located = (
            counts.withColumn("_cum", F.sum("_n").over(running))
            .withColumn("_quota", quota_expr)
            .filter((F.col("_cum") - F.col("_n") < F.col("_quota")) & (F.col("_quota") <= F.col("_cum")))
            .select(group_col, "_bucket", "_n", (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_k"))
            .collect()
        )
        next_pending = {}
        to_rank = {}
        for row in located:
            g = row[group_col]
            prefix = pending[g][1] + row["_bucket"]
            if row["_n"] <= max_ranked_rows or len(prefix) >= DIGEST_LENGTH:
                to_rank[g] = (int(row["_k"]), prefix)
            else:
                next_pending[g] = (int(row["_k"]), prefix)
        if to_rank:
            cond = None
            for g, (_, prefix) in to_rank.items():
                c = (F.col(group_col) == _group_literal(g)) & F.startswith(
                    F.col(digest_col), F.lit(prefix)
                )
                cond = c if cond is None else (cond | c)
            order = Window.partitionBy(group_col).orderBy(digest_col, text_col)
            want = None
            for g, (k, _) in to_rank.items():
                c = (F.col(group_col) == _group_literal(g)) & (F.col("_rn") == F.lit(k))
                want = c if want is None else (want | c)
            picked = (
                base.filter(cond)
                .withColumn("_rn", F.row_number().over(order))
                .filter(want)
                .select(group_col, digest_col, text_col)
                .collect()
            )
            for row in picked:
                cutoffs[row[group_col]] = (row[digest_col], row[text_col])
        pending = next_pending
    return cutoffs


def at_or_below_cutoff(group_col: str, cutoffs: dict, digest_col: str, text_col: str,
                       select_all: tuple = ()) -> Column:
    """Row-level flag: the row's (digest, text) is at or below its group's cutoff."""
    flag = F.lit(False)
    for g in select_all:
        flag = F.when(F.col(group_col) == _group_literal(g), F.lit(True)).otherwise(flag)
    for g, (digest, text) in cutoffs.items():
        below = (F.col(digest_col) < F.lit(digest)) | (
            (F.col(digest_col) == F.lit(digest)) & (F.col(text_col) <= F.lit(text))
        )
        flag = F.when(F.col(group_col) == _group_literal(g), below).otherwise(flag)
    return flag
