"""Join helpers: size-checked broadcasts and null-safe lookups.

A side is broadcast only after counting it against a row bound; above the
bound the join stays a shuffle join, and adaptive query execution can still
choose a broadcast or split skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import checkpoint_base, write_table

DEFAULT_BROADCAST_ROWS = 2_000_000


# A table, the rows counted in it and the limit at which counting stopped, by application and plan hash.
_counted: dict[tuple[str, int], tuple[DataFrame, int, int]] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one action on what is normally a small stored table; it is
    the proof of size that a broadcast needs.  A table joined twice (train
    and test rows, say) is counted once: the proof is remembered by plan.  A
    count stops just above its limit, so a later call with a higher limit
    counts again unless the whole table was counted.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    known, n, limit = _counted.get(key, (None, 0, -1))
    if known is None or not known.sameSemantics(df) or limit < min(n, max_rows):
        n = df.limit(max_rows + 1).count()
        _counted[key] = df, n, max_rows
    return F.broadcast(df) if n <= max_rows else df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_checked: bool = True,
) -> DataFrame:
    """Left-join ``table`` onto ``rows`` on ``keys``, treating null keys as equal.

    Null keys form a group of their own in every aggregation here, so the
    lookup must match them as well (``<=>`` rather than ``=``).  Spark plans a
    null-safe equality as an ordinary hash or sort-merge join key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    renamed = table
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    if broadcast_checked:
        renamed = bounded_broadcast(renamed, max_broadcast_rows)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    joined = rows.join(renamed, cond, how)
    return joined.drop(*[f"__lk_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a table in the shared checkpoint folder.

    A lost executor then does not force the chain of joins behind ``df`` to
    rerun.  The table is compressed and read by column, unlike a row checkpoint.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, f"{checkpoint_base(spark)}/reelrank/steps", "step"))
