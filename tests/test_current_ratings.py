"""The table of current ratings after files in any order, against a plain loop."""

from __future__ import annotations

import datetime
import itertools
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.streaming.current_ratings import CurrentRatings

BEGIN = datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)


def made_up_feed() -> list[tuple]:
    """Invented ratings with redeliveries, later ratings of the same movie, ties and invalid rows."""
    rng = random.Random(6)
    rows = [
        (rng.randrange(12), rng.randrange(5), rng.choice([0.5, 3.0, 4.5, 5.0, 7.0]), rng.choice([100, 200, 300, None]), BEGIN + datetime.timedelta(hours=rng.randrange(9)))
        for _ in range(300)
    ]
    return rows + rows[:40]


def by_hand(rows) -> set:
    winners: dict = {}
    for user, item, rating, rated_at, received_at in rows:
        if rated_at is not None and rating <= 5:
            key = user, item, rated_at
            winners[key] = max(winners.get(key, (received_at, rating)), (received_at, rating))
    found = set()
    for pair, keys in itertools.groupby(sorted(winners), key=lambda key: key[:2]):
        times = [key[2] for key in keys]
        found.add((*pair, winners[*pair, times[-1]][1], times[-1], times[0], len(times)))
    return found


def write(rows, path) -> None:
    names = ("user_id", "item_id", "rating", "rated_at", "received_at")
    types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.timestamp("us", "UTC"))
    pq.write_table(pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, types, zip(*rows, strict=True), strict=True)}), path)


def test_files_in_any_order_give_the_same_table(spark, scratch_dir):
    rows = made_up_feed()
    parts = [rows[:120], rows[120:250], rows[250:]]
    for number, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        landing = os.path.join(scratch_dir, f"landing-{number}")
        os.makedirs(landing)
        arrived = []
        for part in order:
            write(parts[part], os.path.join(landing, f"{part}.parquet"))
            arrived += parts[part]
            table = CurrentRatings(spark, landing, os.path.join(scratch_dir, f"table-{number}")).update()
            assert {tuple(row)[:6] for row in table.collect()} == by_hand(arrived) and table.count() == len(by_hand(arrived))


def test_a_new_file_leaves_other_buckets_and_a_changed_one_starts_afresh(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    os.makedirs(landing)
    write([row for row in made_up_feed() if row[0] != 3], os.path.join(landing, "a.parquet"))
    before = set(CurrentRatings(spark, landing, root).update().inputFiles())
    assert set(CurrentRatings(spark, landing, root).update().inputFiles()) == before
    write([(3, 1, 4.0, 500, BEGIN)], os.path.join(landing, "b.parquet"))
    after = set(CurrentRatings(spark, landing, root).update().inputFiles())
    assert before < after and len(after - before) == 1
    write([(3, 1, 2.0, 500, BEGIN)], os.path.join(landing, "a.parquet"))
    (row,) = CurrentRatings(spark, landing, root).update().collect()
    assert tuple(row)[:6] == (3, 1, 4.0, 500, 500, 1)
