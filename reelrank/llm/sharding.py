"""Even shards of rows that must stay together in groups.

A group larger than the mean shard gets a shard of its own.  The others keep
their order and every other shard is a contiguous piece of it, so a group lies
in one shard.  The smallest capacity that is enough for the number of these
shards is found by binary search: a capacity will do if filling one shard
after the other, greedily, uses no more shards than there are.  The cuts are
then placed so that no shard exceeds that capacity and all come as close to
the mean as the groups allow.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored, sum_before

#: Bits of a group's hash that order it.  Groups that agree in them form one
#: unit, so that the search handles at most 2 ** UNIT_BITS sizes, however many
#: groups there are.
UNIT_BITS = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all ``sizes``."""
    sums = [0, *accumulate(sizes)]

    def is_enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(sums, sums[at] + capacity) - 1
        return at == len(sizes)

    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if is_enough(middle) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first begins: positions in ``sizes``, for the smallest capacity."""
    capacity = smallest_capacity(sizes, shards)
    sums = [0, *accumulate(sizes)]
    # Shards needed from each position on.
    needed = [0] * (len(sizes) + 1)
    for at in range(len(sizes) - 1, -1, -1):
        needed[at] = 1 + needed[bisect_right(sums, sums[at] + capacity) - 1]
    begins, at = [], 0
    for left in range(shards - 1, 0, -1):
        last = bisect_right(sums, sums[at] + capacity) - 1
        even = sums[at] + (sums[-1] - sums[at]) / (left + 1)
        end = min(max(bisect_right(sums, even) - 1, at), last)
        if end < last and sums[end + 1] - even < even - sums[end]:
            end += 1
        while needed[end] > left:
            end += 1
        begins.append(end)
        at = end
    return begins


def larger_than_mean(sizes: list[int], shards: int) -> list[int]:
    """Positions of the sizes that exceed the mean shard of what is left without the larger ones."""
    found, rest = [], sum(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: -sizes[at]):
        if sizes[at] * (shards - len(found)) <= rest:
            break
        found.append(at)
        rest -= sizes[at]
    return found


def assign_shards(rows: DataFrame, group: str, size: str, order: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Rows with equal ``group`` go to one shard; nulls are one group.  ``size``
    is a whole number, null counting as 0.  ``order`` decides the slots; ties
    are broken arbitrarily but once and for all, since the result is stored.
    Other columns are kept, but for those named like the two new ones; rows that
    repeat are placed like any others.  An empty table gives an empty table.
    """
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    rows = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(size).alias("size"), F.col(order).alias("order"))
    group, size, order = "group", "size", "order"
    unit = F.shiftright(F.xxhash64(group), 64 - UNIT_BITS).cast("int")
    units = rows.groupBy(unit.alias("unit")).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size")).orderBy("unit").collect()
    alone = [units[at]["unit"] for at in larger_than_mean([row["size"] for row in units], shards)]
    others = [row for row in units if row["unit"] not in alone]
    begins = cut([row["size"] for row in others], shards - len(alone))
    # A shard's number is the number of later shards that begin at or before the unit.
    firsts = [others[at]["unit"] for at in begins if at < len(others)]
    shard = sum(((unit >= F.lit(first)).cast("int") for first in firsts), F.lit(0))
    for number, large in enumerate(alone, shards - len(alone)):
        shard = F.when(unit == large, number).otherwise(shard)

    # Sorted partitions number their rows; how many rows of a shard lie in the partitions before follows.
    placed = rows.withColumn("shard", shard).repartitionByRange("shard", order).sortWithinPartitions("shard", order)
    numbered = stored(placed.withColumn("__row", F.monotonically_increasing_id()), "shard_rows").withColumn(
        "__part", F.shiftright("__row", 33)
    )
    parts = numbered.groupBy("shard", "__part").agg(F.count("*").alias("n"), F.min("__row").alias("__first"))
    # One row for each partition and each shard that begins inside one.
    before = F.broadcast(sum_before(parts, "__part", "n", within=["shard"]).drop("n"))
    slot = F.col("__row") - F.col("__first") + F.col("before")
    return numbered.join(before, ["shard", "__part"]).withColumn("slot", slot).select("row.*", "shard", "slot")
