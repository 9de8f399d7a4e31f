"""Greedy penalty tuning with an exact sweep over per-key sums.

Within one stage only the denominator of the effect changes with the
penalty, so the test error of every grid value follows from a handful of
sums per key, not from refitting and rescoring the rows:

    train, per key k:  S = sum(residual)   n = count
    test,  per key k:  T = sum(residual)   Q = sum(residual^2)   m = count
    b(k, l)  = S / (n + l)
    SSE(l)   = sum over keys of  Q - 2 b T + m b^2
    RMSE(l)  = sqrt(SSE(l) / scored test rows)

Keys with the same n share their denominator, so S T and m S^2 are summed over
them before the grid is applied.  The cost is distinct counts x grid instead of
rows x grid, and one pass over the rows per stage serves every grid value.  Test rows whose key (or an earlier key)
has no effect are unscored and make that stage's error null.

The unpenalized chain (all penalties 0), needed for the leaderboard and the
plain effect tables, rides along in the same passes: every row carries both
chains' effects, so the user lookup, the one join that may shuffle rows,
happens once per stage for both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import squared_error_rmse
from reelrank.operators.effects import STAGES, EffectsModel, mean_rating
from reelrank.operators.joins import lookup, materialize


def penalty_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive arithmetic grid, computed from integer steps (no drift)."""
    count = int(round((stop - start) / step))
    return [start + i * step for i in range(count + 1)]


# Grids searched per stage: 0 to 10 by 0.25 for item, user and genre; 300
# to 400 by 10 for time.
DEFAULT_GRIDS = {
    "item": penalty_grid(0.0, 10.0, 0.25),
    "user": penalty_grid(0.0, 10.0, 0.25),
    "genre": penalty_grid(0.0, 10.0, 0.25),
    "time": penalty_grid(300.0, 400.0, 10.0),
}

# RMSE values are compared after rounding to this many decimals, so that
# last-bit differences of distributed sums cannot decide a choice.
CHOICE_DECIMALS = 12


def _residual(mu: float, rating: str, effect_cols: Sequence[str]) -> Column:
    r = F.col(rating) - F.lit(mu)
    for c in effect_cols:
        r = r - F.col(c)
    return r


@dataclass
class TuningResult:
    mu: float
    curves: DataFrame  # stage, penalty, n_unscored, rmse
    choices: DataFrame  # stage, step, penalty, rmse
    plain_rmse: DataFrame  # stage, step, n, n_unscored, rmse
    plain_model: EffectsModel
    tuned_model: EffectsModel
    test_scored: DataFrame  # test rows with plain, tuned (and fixed) effect columns
    fixed_model: EffectsModel | None = None


def key_sums(train: DataFrame, test: DataFrame, key: str, mu: float,
             plain_cols: Sequence[str], tuned_cols: Sequence[str],
             fixed_cols: Sequence[str] | None = None) -> DataFrame:
    """Per-key train and test sums for the chains, in one aggregation.

    The plain and tuned chains get train and test sums; a fixed-penalty
    chain, when given, only needs its train sum.  A train row with ``_weight``
    stands for so many ratings, whose means it holds.
    """
    def project(df: DataFrame, is_train: int) -> DataFrame:
        cols = [
            F.col(key),
            (F.col("_weight") if "_weight" in df.columns else F.lit(is_train)).cast("bigint").alias("_train"),
            _residual(mu, "rating", plain_cols).alias("_rp"),
            _residual(mu, "rating", tuned_cols).alias("_rt"),
        ]
        if fixed_cols is not None:
            fixed = _residual(mu, "rating", fixed_cols) if is_train else F.lit(None).cast("double")
            cols.append(fixed.alias("_rf"))
        return df.select(*cols)

    rows = project(train, 1).unionByName(project(test, 0))
    is_train = F.col("_train") > 0
    is_test = F.col("_train") == 0
    aggs = [F.sum("_train").alias("n")]
    for tag in ("p", "t"):
        r = F.col(f"_r{tag}")
        aggs += [
            F.sum(F.when(is_train, r * F.col("_train"))).alias(f"S{tag}"),
            F.count(F.when(is_test & r.isNotNull(), 1)).alias(f"m{tag}"),
            F.sum(F.when(is_test, r)).alias(f"T{tag}"),
            F.sum(F.when(is_test, r * r)).alias(f"Q{tag}"),
            F.count(F.when(is_test & r.isNull(), 1)).alias(f"u{tag}"),
        ]
    if fixed_cols is not None:
        aggs.append(F.sum(F.when(is_train, F.col("_rf") * F.col("_train"))).alias("Sf"))
    return rows.groupBy(key).agg(*aggs)


def sweep_curve(sums: DataFrame, grid: Sequence[float], tag: str = "t") -> DataFrame:
    """(penalty, n_unscored, rmse) for every grid value from per-key sums."""
    S, T, Q, m, u = (F.col(f"{c}{tag}") for c in "STQmu")
    seen = F.col("n") > 0
    # A key without scored test rows has no test sums either.
    scored = seen & (m > 0)
    by_count = sums.groupBy("n").agg(
        F.sum(F.when(scored, Q)).alias("Q"),
        F.sum(F.when(scored, S * T)).alias("ST"),
        F.sum(F.when(scored, m * S * S)).alias("mSS"),
        F.sum(F.when(seen, m).otherwise(0)).alias("scored"),
        F.sum(u + F.when(seen, 0).otherwise(m)).alias("unscored"),
    )
    expanded = by_count.withColumn("penalty", F.explode(F.array(*[F.lit(float(v)) for v in grid])))
    weight = F.try_divide(F.lit(1.0), F.col("n") + F.col("penalty"))
    sse = F.col("Q") - F.lit(2.0) * weight * F.col("ST") + weight * weight * F.col("mSS")
    curve = expanded.groupBy("penalty").agg(
        F.coalesce(F.sum(sse), F.lit(0.0)).alias("sse"), F.sum("scored").alias("scored"), F.sum("unscored").alias("n_unscored")
    )
    rmse = F.when(F.col("n_unscored") == 0, squared_error_rmse(F.col("sse"), F.col("scored")))
    return curve.select("penalty", F.col("n_unscored").cast("bigint"), rmse.alias("rmse"))


def _rounded(x: float) -> Decimal:
    """Round half up at the choice precision, on the decimal form of the double."""
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-CHOICE_DECIMALS), rounding=ROUND_HALF_UP)


def choose_from_points(points: Sequence[tuple[float, float | None]]) -> tuple[float, float | None]:
    """Lowest rounded RMSE, lower penalty on a tie; null RMSE never wins.

    When every RMSE of the grid is null (some test key is unseen whatever the
    penalty), all values tie and the lowest penalty is kept, so later stages
    and refits still have a penalty to use.
    """
    scored = [(p, r) for p, r in points if r is not None]
    if scored:
        return min(scored, key=lambda pr: (_rounded(pr[1]), pr[0]))
    return min(p for p, _ in points), None


def choose_penalty(curve: DataFrame) -> tuple[float, float | None]:
    """``choose_from_points`` over a curve table (a grid's worth of rows)."""
    return choose_from_points([(float(r["penalty"]), r["rmse"]) for r in curve.select("penalty", "rmse").collect()])


def tune(train: DataFrame, test: DataFrame, grids: dict | None = None,
         stages: Sequence[tuple[str, str]] = STAGES,
         fixed_penalties: Sequence[float] | None = None) -> TuningResult:
    """Choose each stage's penalty in order, earlier stages fixed at their choices.

    With ``fixed_penalties`` the model with those penalties is fitted in the
    same passes (its effects ride along as a third chain), so it costs no
    further pass or user lookup over the rows.
    """
    spark = train.sparkSession
    grids = grids or DEFAULT_GRIDS
    keys = [k for _, k in stages]
    train = train.select(*keys, "rating")
    test_extra = [c for c in ("rated_at",) if c in test.columns]
    test = test.select(*dict.fromkeys([*keys, *test_extra, "rating"]))
    mu = mean_rating(train)
    plain_cols: list[str] = []
    tuned_cols: list[str] = []
    fixed_cols: list[str] | None = [] if fixed_penalties is not None else None
    fixed = EffectsModel(mu=mu, penalties=tuple(fixed_penalties)) if fixed_penalties is not None else None
    plain = EffectsModel(mu=mu, penalties=tuple(0.0 for _ in stages))
    tuned = EffectsModel(mu=mu, penalties=())
    curves, choices, plains = [], [], []
    chosen_penalties = []
    for step, (stage, key) in enumerate(stages, start=1):
        sums = materialize(key_sums(train, test, key, mu, plain_cols, tuned_cols, fixed_cols))
        points = sweep_curve(sums, grids[stage], "t").collect()
        lam, lam_rmse = choose_from_points([(float(r["penalty"]), r["rmse"]) for r in points])
        chosen_penalties.append(lam)
        curves.append(spark.createDataFrame(
            [(stage, float(r["penalty"]), int(r["n_unscored"]), r["rmse"]) for r in points],
            "stage string, penalty double, n_unscored bigint, rmse double",
        ))
        choices.append((stage, step, lam, lam_rmse))
        plain_point = sweep_curve(sums, [0.0], "p").select(
            F.lit(stage).alias("stage"), F.lit(step).alias("step"), "n_unscored", "rmse"
        )
        plains.append(plain_point)
        lam_value = F.lit(lam).cast("double")
        effect_cols = [
            key,
            F.col("n").cast("bigint").alias("n"),
            (F.col("Sp") / F.col("n")).alias("plain"),
            (F.col("St") / (F.col("n") + lam_value)).alias("tuned"),
        ]
        if fixed is not None:
            fixed_lam = F.lit(float(fixed_penalties[step - 1]))
            effect_cols.append((F.col("Sf") / (F.col("n") + fixed_lam)).alias("fixed"))
        effects = materialize(sums.filter(F.col("n") > 0).select(*effect_cols))
        plain.effects[stage] = effects.select(key, "n", F.col("plain").alias("effect"))
        tuned.effects[stage] = effects.select(key, "n", F.col("tuned").alias("effect"))
        pc, tc = f"bp_{stage}", f"bt_{stage}"
        table_cols = [key, F.col("plain").alias(pc), F.col("tuned").alias(tc)]
        if fixed is not None:
            fixed.effects[stage] = effects.select(key, "n", F.col("fixed").alias("effect"))
            table_cols.append(F.col("fixed").alias(f"bf_{stage}"))
            fixed_cols.append(f"bf_{stage}")
        table = effects.select(*table_cols)
        last = step == len(stages)
        if not last:
            train = lookup(train, table, key)
        test = lookup(test, table, key)
        plain_cols.append(pc)
        tuned_cols.append(tc)
        if key == "user_id":
            # The user lookup is the one that may shuffle rows; later stages
            # start from its stored result.  Of the train rows they only need
            # the means by their own keys, a table that stays small.
            if not last:
                means = [F.avg(c).alias(c) for c in ("rating", *plain_cols, *tuned_cols, *(fixed_cols or []))]
                train = materialize(train.groupBy(*keys[step:]).agg(F.count(F.lit(1)).alias("_weight"), *means))
            test = materialize(test)
    tuned.penalties = tuple(chosen_penalties)
    choice_df = spark.createDataFrame(
        choices, "stage string, step int, penalty double, rmse double"
    )
    curves_df = curves[0]
    for c in curves[1:]:
        curves_df = curves_df.unionByName(c)
    plain_df = plains[0]
    for p in plains[1:]:
        plain_df = plain_df.unionByName(p)
    return TuningResult(
        mu=mu,
        curves=curves_df,
        choices=choice_df,
        plain_rmse=plain_df,
        plain_model=plain,
        tuned_model=tuned,
        test_scored=test,
        fixed_model=fixed,
    )
