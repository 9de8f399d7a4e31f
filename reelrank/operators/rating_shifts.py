"""When the traffic or the mean of a movie's ratings changed suddenly.

A movie's days are cut into segments, each with a steady number of ratings a
day and a steady mean.  A segment costs the less the better its days agree, but
each adds a fixed cost, so a steady movie stays whole.

Spark sums up the ratings of each movie and day first, so the search for the
cheapest cut works on a movie's days, however many ratings they have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import utc_date

#: A segment's fixed cost, in logarithms of the number of days.
SEGMENT_COST = 3.0
#: A smaller variance is a rounding error of equal ratings.
NO_VARIANCE = 1e-12


def cheapest_cut(days: np.ndarray, n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of the cheapest segments in days from the first, with the number and the sum of the ratings before each border.

    The arguments describe the days with ratings, in order: the day's number
    and its ratings' count, sum and sum of squares.
    """
    offsets = days - days[0]
    # Inside days without ratings, the cost is lowest at either end.
    borders = np.unique(np.concatenate([offsets, offsets + 1]))
    before = np.searchsorted(offsets, borders)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)])[before] for x in (n, total, squares))
    variance = (squares[-1] - total[-1] ** 2 / n[-1]) / n[-1]
    fixed = SEGMENT_COST * math.log(borders[-1])
    cost, begin = np.zeros(len(borders)), np.zeros(len(borders), np.int64)
    starts = np.zeros(1, np.int64)
    for end in range(1, len(borders)):
        ratings = n[end] - n[starts]
        some = np.maximum(ratings, 1)
        segment = -2 * ratings * np.log(some / (borders[end] - borders[starts]))
        if variance > NO_VARIANCE:
            segment += (squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / some) / variance
        sums = cost[starts] + segment
        best = np.argmin(sums)
        cost[end], begin[end] = sums[best] + fixed, starts[best]
        # Splitting a segment never makes its days fit worse, so a start that loses to a cut here loses for good.
        starts = np.append(starts[sums <= cost[end]], end)
    chosen = [len(borders) - 1]
    while chosen[-1]:
        chosen.append(begin[chosen[-1]])
    chosen = np.array(chosen[::-1])
    return borders[chosen], n[chosen], total[chosen]


def rating_shifts(facts: DataFrame) -> DataFrame:
    """The steady segments of each movie: ``item_id``, ``first_day``, ``last_day``, ``n`` and ``mean_rating``.

    They reach from the movie's first rating to its last without gaps;
    ``mean_rating`` is null in a segment without ratings.
    """
    day = F.unix_date(utc_date("rated_at")).cast("long").alias("day")
    stars = F.col("rating")
    daily = facts.groupBy("item_id", day).agg(
        F.count("*").cast("double").alias("n"), F.sum(stars).alias("total"), F.sum(stars * stars).alias("squares")
    )
    movies = daily.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("day", "n", "total", "squares"))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [] for name in ("item_id", "first", "last", "n", "total")}
            for k, item in enumerate(batch["item_id"].to_pylist()):
                days, *sums = (batch[name][k].values.to_numpy() for name in ("day", "n", "total", "squares"))
                borders, n, total = cheapest_cut(days, *sums)
                columns = (np.full(len(n) - 1, item), days[0] + borders[:-1], days[0] + borders[1:] - 1, np.diff(n), np.diff(total))
                for column, values in zip(found.values(), columns, strict=True):
                    column.append(values)
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({name: np.concatenate(values) for name, values in found.items()})

    arrays = [F.col(f"days.{name}").alias(name) for name in ("day", "n", "total", "squares")]
    segments = movies.select("item_id", *arrays).mapInArrow(cut, "item_id long, first long, last long, n double, total double")
    first, last = (F.date_from_unix_date(F.col(end).cast("int")).alias(f"{end}_day") for end in ("first", "last"))
    return segments.select("item_id", first, last, F.col("n").cast("long"), F.try_divide("total", "n").alias("mean_rating"))
