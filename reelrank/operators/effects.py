"""The four-stage additive rating model.

    mu        = mean training rating
    r_0       = rating - mu
    stage j   : b_j[k] = sum(r_(j-1) over rows with key k) / (count(k) + lambda_j)
                r_j    = r_(j-1) - b_j[key_j]
    pred      = mu + b_item + b_user + b_genre + b_time

Stages run once, in order: item (``item_id``), user (``user_id``), genre
(the whole ``genres`` string, never split) and time (``year_diff``, a
category).  Null keys form a group of their own and match it when scoring.
By default a row whose key has no effect gets a null prediction, not a zero.

Each effect table is an aggregate with map-side partial sums.  Item, genre
and age tables are bounded by the catalog and are broadcast after a size
check; the user table grows with the data and is shuffle-joined unless it
is small, with adaptive execution splitting heavy users.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.joins import lookup, materialize

STAGES: tuple[tuple[str, str], ...] = (
    ("item", "item_id"),
    ("user", "user_id"),
    ("genre", "genres"),
    ("time", "year_diff"),
)
STAGE_KEYS = dict(STAGES)
KEY_TYPES = {"item_id": T.LongType(), "user_id": T.LongType(), "genres": T.StringType(), "year_diff": T.IntegerType()}

# Fixed penalties for item, user, genre and time, used by refits that are not tuned.
FIXED_PENALTIES = (2.0, 5.25, 4.0, 340.0)

MODEL_COLUMNS = ("stage", "item_id", "user_id", "genres", "year_diff", "n", "effect", "mu")

# Effect tables above this many rows are shuffle-joined instead of broadcast.
EFFECT_BROADCAST_ROWS = 2_000_000


def effect_column(stage: str) -> str:
    return f"b_{stage}"


@dataclass
class EffectsModel:
    """A fitted mean and one effect table ``(key, n, effect)`` per stage."""

    mu: float
    penalties: tuple
    effects: dict = field(default_factory=dict)

    @property
    def stages(self) -> list[str]:
        return [s for s, _ in STAGES if s in self.effects]

    def table(self) -> DataFrame:
        """All stages in one long table, only the stage's own key set."""
        parts = []
        for stage in self.stages:
            key = STAGE_KEYS[stage]
            eff = self.effects[stage]
            cols = [F.lit(stage).alias("stage")]
            for k in ("item_id", "user_id", "genres", "year_diff"):
                cols.append(F.col(k) if k == key else F.lit(None).cast(KEY_TYPES[k]).alias(k))
            cols += [F.col("n"), F.col("effect"), F.lit(self.mu).alias("mu")]
            parts.append(eff.select(*cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def with_effects(self, rows: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
        """Attach ``b_<stage>`` columns to ``rows`` (null when a key has no effect)."""
        out = rows
        for stage in stages or self.stages:
            key = STAGE_KEYS[stage]
            eff = self.effects[stage].select(key, F.col("effect").alias(effect_column(stage)))
            out = lookup(out, eff, key, max_broadcast_rows=EFFECT_BROADCAST_ROWS)
        return out

    def predict(self, rows: DataFrame, stages: Sequence[str] | None = None, on_unseen: str = "null") -> DataFrame:
        """``rows`` with ``pred`` = mu + the stages' effects.

        A key without an effect makes ``pred`` null (``on_unseen="null"``, the
        default) or contributes 0 (``on_unseen="zero"``).
        """
        if on_unseen not in ("null", "zero"):
            raise ValueError("on_unseen must be 'null' or 'zero'")
        stages = list(stages or self.stages)
        scored = self.with_effects(rows, stages)
        pred = F.lit(self.mu)
        for stage in stages:
            b = F.col(effect_column(stage))
            pred = pred + (F.coalesce(b, F.lit(0.0)) if on_unseen == "zero" else b)
        return scored.withColumn("pred", pred).drop(*[effect_column(s) for s in stages])


def mean_rating(rows: DataFrame) -> float:
    """The training mean; training ratings must all be present."""
    row = rows.agg(F.avg("rating").alias("mu"), F.count_if(F.col("rating").isNull()).alias("nulls")).collect()[0]
    if row["nulls"]:
        raise ValueError("training rows hold null ratings")
    return float(row["mu"])


def fit_effects(
    rows: DataFrame,
    penalties: Sequence[float] = FIXED_PENALTIES,
    stages: Sequence[tuple[str, str]] = STAGES,
    mu: float | None = None,
) -> EffectsModel:
    """Fit the stages in order on ``rows`` (needs the stage keys and ``rating``)."""
    keys = [k for _, k in stages]
    work = rows.select(*keys, "rating")
    mu = mean_rating(work) if mu is None else mu
    # A row stands for _n ratings, whose residuals add up to _r.
    work = work.select(*keys, F.lit(1).alias("_n"), (F.col("rating") - F.lit(mu)).alias("_r"))
    model = EffectsModel(mu=mu, penalties=tuple(penalties))
    for i, ((stage, key), lam) in enumerate(zip(stages, penalties)):
        eff = work.groupBy(key).agg(F.sum("_n").alias("n"), F.sum("_r").alias("_s"))
        eff = eff.select(key, "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias("effect"))
        eff = materialize(eff)
        model.effects[stage] = eff
        if i + 1 < len(stages):
            shifted = lookup(work, eff.select(key, F.col("effect").alias("_b")), key,
                             max_broadcast_rows=EFFECT_BROADCAST_ROWS)
            work = shifted.withColumn("_r", F.col("_r") - F.col("_n") * F.col("_b")).drop("_b")
            if key == "user_id":
                # The user lookup is the one join that may shuffle the rows.  Later
                # stages only need sums by their own keys, a table that stays small.
                work = materialize(work.groupBy(*keys[i + 1 :]).agg(F.sum("_n").alias("_n"), F.sum("_r").alias("_r")))
    return model


def model_from_table(table: DataFrame, penalties: Sequence[float] = ()) -> EffectsModel:
    """Rebuild a model from its stored long table."""
    mu_row = table.agg(F.first("mu").alias("mu")).collect()[0]
    model = EffectsModel(mu=float(mu_row["mu"]), penalties=tuple(penalties))
    present = {r["stage"] for r in table.select("stage").distinct().collect()}
    for stage, key in STAGES:
        if stage in present:
            model.effects[stage] = table.filter(F.col("stage") == F.lit(stage)).select(key, "n", "effect")
    return model
