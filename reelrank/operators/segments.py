"""Users in segments of like taste, found by splitting one group after another in two.

A user is a point with one coordinate for each genre.  To split a segment, two
centres move to the means of the users nearer to them until hardly anyone
changes sides.  All segments of a round are split in the same passes, each an
ordinary aggregate; only the centres come to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

SEGMENTS = 8
#: A split is done when no more than this share of its users would still change sides.
MOVING = 0.01
MOST_ROUNDS = 50


@dataclass
class _Border:
    """Points with ``weights`` * point > ``level`` lie on side 1."""

    weights: list[float]
    level: float

    def is_beyond(self) -> Column:
        terms = F.zip_with("point", F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) > F.lit(self.level)


def _between(low: list[float], high: list[float]) -> _Border:
    """The border between two centres."""
    weights = [2 * (b - a) for a, b in zip(low, high, strict=True)]
    return _Border(weights, sum(b * b - a * a for a, b in zip(low, high, strict=True)))


def taste_points(profile: DataFrame) -> DataFrame:
    """``user_id`` and ``point``, the user's taste for every genre in order of their names; 0 where there is none."""
    genres = [row["genre"] for row in profile.select("genre").distinct().orderBy("genre").collect()]
    tastes = F.map_from_entries(F.collect_list(F.struct("genre", "taste")))
    named = profile.groupBy("user_id").agg(tastes.alias("tastes"))
    return named.select("user_id", F.array(*[F.coalesce(F.try_element_at("tastes", F.lit(g)), F.lit(0.0)) for g in genres]).alias("point"))


def _side(borders: dict[str, _Border]) -> Column:
    side = F.lit(None).cast("boolean")
    for segment, border in borders.items():
        side = F.when(F.col("segment") == segment, border.is_beyond()).otherwise(side)
    return side


def _first_borders(points: DataFrame, size: int) -> dict[str, tuple[int, _Border]]:
    """For every segment with different points, its number of users and a cut through the widest spread genre."""
    x = [F.get("point", F.lit(k)) for k in range(size)]
    measures = [F.array(*[measure(value) for value in x]).alias(name) for name, measure in
                (("low", F.min), ("high", F.max), ("mean", F.avg), ("spread", F.var_pop))]
    found = {}
    for row in points.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *measures).collect():
        different = [k for k in range(size) if row["high"][k] > row["low"][k]]
        if different:
            widest = max(different, key=lambda k: row["spread"][k])
            low, high, mean = (row[name][widest] for name in ("low", "high", "mean"))
            # Sums are not exact: the mean of nearly equal values may lie outside them.
            level = mean if low <= mean < high else low
            found[row["segment"]] = row["n"], _Border([float(k == widest) for k in range(size)], level)
    return found


def _settled(points: DataFrame, borders: dict[str, _Border], size: int) -> dict[str, _Border]:
    """Borders midway between the means of their own sides, but for the last few users."""
    done: dict[str, _Border] = {}
    sums = [F.avg(F.get("point", F.lit(k))) for k in range(size)]
    for _ in range(MOST_ROUNDS):
        sides = points.where(F.col("segment").isin(*borders)).withColumn("side", _side(borders))
        means = {(row["segment"], row["side"]): row["mean"] for row in sides.groupBy("segment", "side").agg(F.array(*sums).alias("mean")).collect()}
        moved = {segment: _between(means[segment, False], means[segment, True]) for segment in borders}
        changes = sides.groupBy("segment").agg(F.avg((F.col("side") != _side(moved)).cast("double")).alias("share")).collect()
        settled = {row["segment"] for row in changes if row["share"] <= MOVING}
        done |= {segment: border for segment, border in borders.items() if segment in settled}
        borders = {segment: border for segment, border in moved.items() if segment not in settled}
        if not borders:
            break
    return done | borders


def taste_segments(points: DataFrame, most: int = SEGMENTS) -> DataFrame:
    """``user_id``, ``segment`` and ``distance`` to the segment's mean point.

    A segment's name has a 0 or 1 for every split above it, so it begins with
    the names of the segments it came from.  The largest ones are split first,
    until there are ``most`` or none has two different points.  No points give
    an empty table.
    """
    points = materialize(points.withColumn("segment", F.lit("")))
    first = points.first()
    size, count = len(first["point"]) if first else 0, 1
    while size and count < most:
        cuts = sorted(_first_borders(points, size).items(), key=lambda item: (-item[1][0], item[0]))[: most - count]
        if not cuts:
            break
        borders = _settled(points, {segment: border for segment, (_, border) in cuts}, size)
        side = _side(borders)
        points = materialize(points.withColumn("segment", F.when(side.isNull(), F.col("segment")).otherwise(F.concat("segment", side.cast("int").cast("string")))))
        count += len(cuts)
    means = points.groupBy("segment").agg(F.array(*[F.avg(F.get("point", F.lit(k))) for k in range(size)]).cast("array<double>").alias("mean"))
    squares = F.zip_with("point", "mean", lambda x, m: (x - m) * (x - m))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    # One row for each segment.
    return points.join(F.broadcast(means), "segment").select("user_id", "segment", distance.alias("distance"))
