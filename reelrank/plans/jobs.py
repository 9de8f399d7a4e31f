"""Jobs of the rating analysis, one function per result table.

Every job takes a Spark session and the folder holding the four source
tables (``rating_log``, ``rating_lines``, ``movie_lines``, ``rating_sheets``)
and returns a DataFrame.  Stages shared between jobs (clean ratings, facts,
splits, tuning, fitted models) are stored once in the project's workspace
and reused, so running many jobs costs about as much as the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import (
    certainty,
    dense_core as core,
    evaluation,
    explore,
    factorization,
    live_error,
    rating_shifts as shifts,
    recommend,
    segments,
    similarity,
    sketches,
)
from reelrank.functions.columns import clamp
from reelrank.operators.effects import FIXED_PENALTIES, MODEL_COLUMNS, STAGE_KEYS, STAGES, fit_effects
from reelrank.operators.split import random_star_guess, stratified_holdout
from reelrank.plans.project import (
    GUESS_SEED,
    KEY,
    VALIDATION_FRACTION,
    VALIDATION_SEED,
    RatingProject,
)
from reelrank.sources.facts import FACT_COLUMNS
from reelrank.sources.sheets import blank_rating_sheet, write_sheet_csv
from reelrank.sources.tables import complete_build, new_build_id
from reelrank.streaming.current_ratings import CurrentRatings
from reelrank.streaming.feed_stream import FeedStreams

SUPPORT_MIN = 500
POPULAR_MIN = 1000
TOP_GENRES = 5
TOP_ITEMS = 10
TOP_RECOMMENDATIONS = 10
SHEET_YEAR = recommend.DEFAULT_SHEET_YEAR


def _project(spark: SparkSession, source_dir: str) -> RatingProject:
    return RatingProject.open(spark, source_dir)


# -- ingest ------------------------------------------------------------------

def ingest_rating_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ratings: validated, redeliveries collapsed; quarantine stored beside."""
    p = _project(spark, source_dir)
    p.feed_quarantine()
    return p.clean_ratings().select("user_id", "item_id", "rating", "rated_at", "received_at")


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that failed validation, with the reason."""
    return _project(spark, source_dir).feed_quarantine()


def parse_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings parsed from the text drops; rejected lines stored beside."""
    p = _project(spark, source_dir)
    p.line_rejects()
    return p.line_ratings().select("file_name", "line_no", "user_id", "item_id", "rating", "rated_at")


def parse_movie_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per movie id (lowest line wins): title, opaque genre string, release year; rejects stored beside."""
    p = _project(spark, source_dir)
    p.catalog_rejects()
    return p.catalog().select("item_id", "title", "genres", "release_year")


def build_rating_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating (feed first, then text drops) joined to the catalog, with rating year and age; stored."""
    return _project(spark, source_dir).facts().select(*FACT_COLUMNS)


def reuse_or_build_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact table if a complete build exists, else a new build."""
    return _project(spark, source_dir).facts().select(*FACT_COLUMNS)


def ingest_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source and outcome: accepted, rejected, or collapsed as a repeat.

    Each figure is a row count of a stored stage, so the report is a handful
    of scalars assembled into a small table.
    """
    p = _project(spark, source_dir)

    def count(df: DataFrame) -> int:
        return df.count()

    feed_total, feed_rejected, feed_accepted = (
        count(p.rating_log()), count(p.feed_quarantine()), count(p.clean_ratings())
    )
    lines_total, lines_rejected = count(p.rating_lines()), count(p.line_rejects())
    movies_total, movies_rejected, movies_accepted = (
        count(p.movie_lines()), count(p.catalog_rejects()), count(p.catalog())
    )
    rows = [
        ("rating_log", "accepted", feed_accepted),
        ("rating_log", "rejected", feed_rejected),
        ("rating_log", "collapsed", feed_total - feed_rejected - feed_accepted),
        ("rating_lines", "accepted", lines_total - lines_rejected),
        ("rating_lines", "rejected", lines_rejected),
        ("movie_lines", "accepted", movies_accepted),
        ("movie_lines", "rejected", movies_rejected),
        ("movie_lines", "collapsed", movies_total - movies_rejected - movies_accepted),
    ]
    return spark.createDataFrame(
        [r for r in rows if r[2] > 0], "source string, outcome string, rows bigint"
    )


def latest_rating_per_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rating per (user, movie): latest rated_at, then latest received, then higher; new files are merged in."""
    p = _project(spark, source_dir)
    table = CurrentRatings(spark, p.source_path("rating_log"), f"{p.stream_folder}/current_ratings")
    return table.update().select("user_id", "item_id", "rating", "rated_at", "first_rated_at", "times_rated")


def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten facts by (user_id, item_id, rated_at), stored as a preview table."""
    p = _project(spark, source_dir)
    return p.stored("fact_preview", lambda: p.facts().orderBy(*KEY).limit(10))


def item_attributes_from_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre string, release year and rating count per rated movie, as onboarding needs them."""
    return _project(spark, source_dir).item_attributes().select("item_id", "genres", "release_year", "n_ratings")


# -- table-wide and per-key statistics ----------------------------------------

def global_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table-wide counts, rating range and mean, highest user id and time span of the facts."""
    facts = _project(spark, source_dir).facts()
    return facts.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("genres").alias("n_genres"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.max("user_id").alias("max_user_id"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def item_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and mean of ratings per movie, with its catalog title (null when unknown)."""
    p = _project(spark, source_dir)
    stats = explore.key_stats(p.facts(), "item_id")
    titles = p.catalog().select("item_id", "title")
    return stats.join(titles, "item_id", "left").select("item_id", "title", "n", "mean_rating")


def user_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and mean of ratings per user, with the user's first and last rating time."""
    return _project(spark, source_dir).facts().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_matrix_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users, movies and user-movie pairs, and how much of the matrix is filled."""
    return sketches.matrix_density(_project(spark, source_dir).facts())


def approx_distinct_raters_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from a fixed-size sketch, with the exact row count."""
    return sketches.approx_distinct_raters(_project(spark, source_dir).facts())


def approx_rating_quantiles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per whole genre string."""
    return sketches.approx_rating_quantiles(_project(spark, source_dir).facts(), "genres")


def approx_heavy_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies holding at least 1% of all ratings, with their counts, for skew monitoring."""
    return sketches.heavy_items(_project(spark, source_dir).facts(), 0.01)


# -- splits --------------------------------------------------------------------

def stratified_holdout_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, stratum and holdout flag of the 10% (seed 1) stratified holdout."""
    facts = _project(spark, source_dir).facts()
    marked = stratified_holdout(facts, VALIDATION_FRACTION, VALIDATION_SEED)
    return marked.select(*KEY, "stratum", "holdout")


def holdout_validation_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact's split: development, or the final 10% validation holdout (uncovered rows returned)."""
    return _project(spark, source_dir).validation_split().select(*KEY, "split")


def holdout_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each development fact's split: train, the 20% tuning test, or dropped when uncovered."""
    return _project(spark, source_dir).test_split().select(*KEY, "split")


def sample_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-size seeded sample of development ratings (all of them when fewer) for the age view."""
    return _project(spark, source_dir).sample().select(*KEY, "year_diff", "rating")


def random_rating_guess(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded uniform star guess for every test rating, the random baseline."""
    test = _project(spark, source_dir).test()
    return test.select(*KEY, "rating", random_star_guess(GUESS_SEED).alias("guess"))


def baseline_random_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error of the random guesses."""
    guesses = random_rating_guess(spark, source_dir)
    return evaluation.rmse_summary(guesses, "guess").select("n", "rmse")


def baseline_mean_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error of always predicting the training mean."""
    p = _project(spark, source_dir)
    mu = p.train().agg(F.avg("rating")).collect()[0][0]
    return evaluation.rmse_summary(p.test().withColumn("pred", F.lit(mu))).select(
        F.lit(mu).cast("double").alias("mu"), "n", "rmse"
    )


# -- exploration on development -------------------------------------------------

def _hist(spark, source_dir, values_of) -> DataFrame:
    return explore.histogram(values_of(_project(spark, source_dir).development()), "x", 30)


def hist_ratings_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of log10 ratings per movie over development."""
    return _hist(spark, source_dir, lambda d: explore.log10_counts(d, "item_id"))


def hist_item_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of the mean rating per movie over development."""
    return _hist(spark, source_dir, lambda d: explore.key_means(d, "item_id"))


def hist_ratings_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of log10 ratings per user over development."""
    return _hist(spark, source_dir, lambda d: explore.log10_counts(d, "user_id"))


def hist_user_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of the mean rating per user over development."""
    return _hist(spark, source_dir, lambda d: explore.key_means(d, "user_id"))


def hist_ratings_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of log10 ratings per whole genre string over development."""
    return _hist(spark, source_dir, lambda d: explore.log10_counts(d, "genres"))


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and mean of development ratings per whole genre string (null genres as one group)."""
    return explore.key_stats(_project(spark, source_dir).development(), "genres").select(
        "genres", "n", "mean_rating"
    )


def supported_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre strings with more than 500 development ratings: the pool for best and worst genres."""
    return genre_rating_stats(spark, source_dir).filter(F.col("n") > F.lit(SUPPORT_MIN))


def best_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-rated supported genre strings, ties kept."""
    ranked = explore.rank_with_ties(supported_genres(spark, source_dir), "mean_rating", TOP_GENRES, True)
    return ranked.select("genres", "n", "mean_rating", "rank")


def worst_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five worst-rated supported genre strings, ties kept."""
    ranked = explore.rank_with_ties(supported_genres(spark, source_dir), "mean_rating", TOP_GENRES, False)
    return ranked.select("genres", "n", "mean_rating", "rank")


def most_rated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-rated movies in development, ties kept, with titles."""
    p = _project(spark, source_dir)
    stats = explore.key_stats(p.development(), "item_id")
    ranked = explore.rank_with_ties(stats, "n", TOP_ITEMS, True, decimals=None)
    titles = p.catalog().select("item_id", "title")
    return ranked.join(titles, "item_id", "left").select("item_id", "title", "n", "mean_rating", "rank")


def age_rating_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sampled (age, rating) points for a scatter view."""
    return sample_ratings(spark, source_dir)


def mean_rating_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and mean rating per rating age (rating year minus release year) over the sample."""
    return explore.key_stats(_project(spark, source_dir).sample(), "year_diff").select(
        "year_diff", "n", "mean_rating"
    )


def age_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line through the per-age means with its 95% band at each age."""
    return explore.linear_trend(mean_rating_by_age(spark, source_dir), "year_diff", "mean_rating", 0.95)


# -- model, tuning and evaluation --------------------------------------------------

def _stage_effects(spark, source_dir, stage: str) -> DataFrame:
    key = STAGE_KEYS[stage]
    table = _project(spark, source_dir).plain_model_table()
    return table.filter(F.col("stage") == stage).select(key, "n", "effect")


def item_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalized movie effect per movie on the training rows."""
    return _stage_effects(spark, source_dir, "item")


def user_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalized user effect per user after the movie effect."""
    return _stage_effects(spark, source_dir, "user")


def genre_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalized genre effect per whole genre string after movie and user effects."""
    return _stage_effects(spark, source_dir, "genre")


def time_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalized age effect per rating age after movie, user and genre effects."""
    return _stage_effects(spark, source_dir, "time")


def regularized_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train fit with penalties 2, 5.25, 4 and 340, stored as a model table."""
    return _project(spark, source_dir).fixed_model_table().select(*MODEL_COLUMNS)


def predict_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unclamped predictions of the fixed-penalty model for every test rating (null when a key is unseen).

    The fixed-penalty effects are fitted in the tuning passes, and the test
    rows already carry them there, so scoring costs no further lookups.
    """
    preds = _project(spark, source_dir).tuned_test_predictions()
    return preds.select(*KEY, "rating", F.col("pred_fixed").alias("pred"))


def penalty_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error for every penalty of each stage's grid: the tuning curves."""
    return _project(spark, source_dir).penalty_curves().select("stage", "penalty", "n_unscored", "rmse")


def tune_penalties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The penalty chosen for each stage, in order, with its test error."""
    return _project(spark, source_dir).penalty_choices().select("stage", "step", "penalty", "rmse")


def clamped_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error of the tuned model before and after clamping to 0.5..5, with the prediction range."""
    preds = _project(spark, source_dir).tuned_test_predictions()
    return evaluation.clamped_summary(preds, "pred")


def rounded_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnostic test error after clamping and rounding to half stars."""
    preds = _project(spark, source_dir).tuned_test_predictions()
    return evaluation.rounded_summary(preds, "pred")


def regularization_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent test-error gain of the tuned penalized model over the unpenalized one."""
    preds = _project(spark, source_dir).tuned_test_predictions()
    err_p = F.col("pred_plain") - F.col("rating")
    err_t = F.col("pred") - F.col("rating")
    out = preds.agg(
        F.when(F.count_if(F.col("pred_plain").isNull()) == 0, F.sqrt(F.avg(err_p * err_p))).alias("rmse_plain"),
        F.when(F.count_if(F.col("pred").isNull()) == 0, F.sqrt(F.avg(err_t * err_t))).alias("rmse_reg"),
    )
    return out.withColumn("gain_pct", F.lit(100.0) * (F.lit(1.0) - F.col("rmse_reg") / F.col("rmse_plain")))


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven-row results table, stored."""
    p = _project(spark, source_dir)

    def build():
        random_rmse = baseline_random_rmse(spark, source_dir).select(F.lit(1).alias("step"), "rmse")
        mean_rmse = baseline_mean_rmse(spark, source_dir).select(F.lit(2).alias("step"), "rmse")
        plain = p.plain_stage_rmse().select((F.col("step") + 2).alias("step"), "rmse")
        tuned = p.penalty_choices().select((F.col("step") + 6).alias("step"), "rmse")
        corrected = clamped_rmse(spark, source_dir).select(F.lit(11).alias("step"), F.col("rmse_clamped").alias("rmse"))
        steps = random_rmse.unionByName(mean_rmse).unionByName(plain).unionByName(tuned).unionByName(corrected)
        return evaluation.leaderboard(steps.select(F.col("step").cast("int"), "rmse"))

    return p.stored("leaderboard", build).select("block", "step", "method", "rmse", "improvement").orderBy("step")


def leaderboard_gain_certainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 95% interval for every improvement of the results table, by drawing the test users again; stored."""
    p = _project(spark, source_dir)

    def build():
        rows = p.test().select(*KEY, "genres", "year_diff", "rating", random_star_guess(GUESS_SEED).alias("step_1"))
        for first, name in ((3, "plain"), (7, "tuned")):
            model = p.model(name)
            rows = model.with_effects(rows)
            pred = F.lit(model.mu)
            rows = rows.withColumn("step_2", pred)
            for step, (stage, _) in enumerate(STAGES, first):
                pred = pred + F.col(f"b_{stage}")
                rows = rows.withColumn(f"step_{step}", pred)
            rows = rows.drop(*[f"b_{stage}" for stage, _ in STAGES])
        rows = rows.withColumn("step_11", clamp("step_10"))
        steps = [f"step_{step}" for step in range(1, 12)]
        errors = rows.select("user_id", *[F.pow(F.col(step) - F.col("rating"), F.lit(2.0)).alias(step) for step in steps])
        board = model_leaderboard(spark, source_dir).filter(~F.col("step").isin(1, 7)).select("step", "method", "improvement")
        pairs = [(steps[k - 2], steps[k - 1]) for k in (2, 3, 4, 5, 6, 8, 9, 10, 11)]
        ends = certainty.gain_intervals(errors, pairs).withColumn("step", F.expr("cast(substring(model, 6) as int)"))
        # An improvement that is missing has no interval.
        known = [F.when(F.col("improvement").isNotNull(), F.col(end)).alias(end) for end in ("low", "high")]
        return board.join(ends, "step").select("step", "method", "improvement", *known)

    return p.stored("leaderboard_gain_certainty", build)


def refit_and_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clamped validation error of the model refitted on development with the tuned penalties."""
    p = _project(spark, source_dir)
    penalties = p.chosen_penalties()
    summary = evaluation.rmse_summary(p.validation_predictions(), "pred")
    return summary.select(
        "n", "n_unscored",
        *[F.lit(v).cast("double").alias(f"penalty_{s}") for (s, _), v in zip(STAGES, penalties)],
        "rmse",
    )


def validation_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clamped prediction for every validation rating; stored for error analysis."""
    return _project(spark, source_dir).validation_predictions().select(
        *KEY, "rating", "pred_raw", "pred"
    )


def rmse_by_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation error by user activity bucket (floor of log10 development ratings)."""
    p = _project(spark, source_dir)
    activity = p.development_model_table().filter(F.col("stage") == "user").select(
        "user_id", F.floor(F.log10(F.col("n").cast("double"))).cast("int").alias("bucket")
    )
    preds = p.validation_predictions().join(activity, "user_id", "left")
    return preds.groupBy("bucket").agg(*evaluation.rmse_columns(F.col("pred"), F.col("rating")))


def rmse_by_item_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation error by movie popularity: bucket = floor(log10(development ratings of the movie))."""
    p = _project(spark, source_dir)
    popularity = p.development_model_table().filter(F.col("stage") == "item").select(
        "item_id", F.floor(F.log10(F.col("n").cast("double"))).cast("int").alias("bucket")
    )
    preds = p.validation_predictions().join(popularity, "item_id", "left")
    return preds.groupBy("bucket").agg(*evaluation.rmse_columns(F.col("pred"), F.col("rating")))


def rmse_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation error per whole genre string."""
    preds = _project(spark, source_dir).validation_predictions()
    return preds.groupBy("genres").agg(*evaluation.rmse_columns(F.col("pred"), F.col("rating")))


# -- rating sheets and recommendations ------------------------------------------

def parse_rating_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned sheets as typed rows; unreadable entries count as unrated and are reported."""
    p = _project(spark, source_dir)
    p.sheet_unreadable()
    return p.sheet_rows().select("sheet_id", "item_id", "row_no", "title", "rating", "submitted_at")


def export_rating_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popular movies as a blank sheet; also written as CSV for people to fill in."""
    p = _project(spark, source_dir)

    def build():
        counts = p.item_attributes().select("item_id", F.col("n_ratings").alias("n"))
        return blank_rating_sheet(counts, p.catalog(), POPULAR_MIN)

    sheet = p.stored("rating_sheet_export", build)
    if complete_build(spark, p.workspace, "rating_sheet_csv") is None:
        write_sheet_csv(sheet, f"{p.workspace}/rating_sheet_csv/{new_build_id()}")
    return sheet.select("item_id", "title", F.col("rating").cast("string"))


def onboard_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating history extended by every rated sheet row, each sheet numbered as a new user."""
    return _project(spark, source_dir).onboarded().select(*recommend.ONBOARD_COLUMNS)


def refit_with_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed-penalty model refitted on history and sheets together."""
    return _project(spark, source_dir).onboarded_model_table().select(*MODEL_COLUMNS)


def new_user_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample, unclamped error of the refit on each new user's rated rows; stored."""
    p = _project(spark, source_dir)
    return p.stored(
        "new_user_rmse", lambda: recommend.new_user_rmse(p.sheet_ratings(), p.sheet_users(), p.model("onboarded"))
    )


def recommend_for_sheets(spark: SparkSession, source_dir: str, top_n: int = TOP_RECOMMENDATIONS,
                         year: int = SHEET_YEAR) -> DataFrame:
    """The best clamped predictions per sheet among its listed movies, ties kept; stored with each user's error."""
    p = _project(spark, source_dir)

    def build():
        return recommend.recommend_for_sheets(
            p.sheet_rows(), p.sheet_users(), p.item_attributes(), p.model("onboarded"), year, top_n
        )

    new_user_rmse(spark, source_dir)
    return p.stored(f"sheet_recommendations_{top_n}_{year}", build)


def recommend_for_sheets_with_error(spark: SparkSession, source_dir: str, top_n: int = TOP_RECOMMENDATIONS,
                                    year: int = SHEET_YEAR) -> tuple[DataFrame, DataFrame]:
    """The sheets' recommendations, and how well the model fits each new user's own ratings."""
    return recommend_for_sheets(spark, source_dir, top_n, year), new_user_rmse(spark, source_dir)


def recommend_top_n_existing_users(spark: SparkSession, source_dir: str, top_n: int = TOP_RECOMMENDATIONS,
                                   year: int = SHEET_YEAR) -> DataFrame:
    """The best unrated popular movies per existing user under the all-facts model; stored."""
    p = _project(spark, source_dir)

    def build():
        popular = p.item_attributes().filter(F.col("n_ratings") > F.lit(POPULAR_MIN)).select("item_id")
        return recommend.recommend_existing_users(
            p.facts(), p.model("all_facts"), popular, p.item_attributes(), year, top_n
        )

    return p.stored(f"user_recommendations_{top_n}_{year}", build).select("user_id", "item_id", "pred", "rank")


# -- streaming views of the feed ---------------------------------------------------

def _streams(spark: SparkSession, source_dir: str) -> FeedStreams:
    p = _project(spark, source_dir)
    return FeedStreams(spark, p.source_path("rating_log"), p.stream_folder, catalog=p.catalog())


def stream_ingest_rating_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean ratings table as maintained by the streaming ingest."""
    streams = _streams(spark, source_dir)
    streams.run_ratings()
    return streams.clean_ratings().select("user_id", "item_id", "rating", "rated_at", "received_at")


def stream_item_running_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie count, mean and latest arrival, kept current by the stream."""
    streams = _streams(spark, source_dir)
    streams.run_ratings()
    return streams.item_running_stats()


def stream_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, valid, late and distinct users per UTC arrival hour, from the stream."""
    streams = _streams(spark, source_dir)
    streams.run_arrivals()
    return streams.hourly_volume()


def stream_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings, distinct raters and movies, and mean per rating day, updated by late rows."""
    streams = _streams(spark, source_dir)
    streams.run_ratings()
    return streams.daily_activity()


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid and late rows and the worst delay per UTC arrival day, from the stream."""
    streams = _streams(spark, source_dir)
    streams.run_arrivals()
    return streams.late_arrivals()


def stream_genre_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean rating per whole genre string, kept current by the stream."""
    streams = _streams(spark, source_dir)
    streams.run_ratings()
    return streams.genre_running_mean()


# -- factor model ---------------------------------------------------------------------

def factor_model_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error of the tuned additive model with and without a factor model of its residuals."""
    p = _project(spark, source_dir)

    def build():
        model = p.model("tuned")
        factors = factorization.fit_factors(model, p.train())
        return factorization.factor_rmse(model, factors, p.test())

    return p.stored("factor_model_rmse", build)


def matrix_factorization_recommend(spark: SparkSession, source_dir: str, top_n: int = TOP_RECOMMENDATIONS,
                                   year: int = SHEET_YEAR) -> DataFrame:
    """The best unrated popular movies per user by additive model plus factor model, all of them competing; stored."""
    p = _project(spark, source_dir)

    def build():
        model = p.model("all_facts")
        popular = p.item_attributes().filter(F.col("n_ratings") > F.lit(POPULAR_MIN))
        return factorization.recommend_with_factors(
            model, factorization.fit_factors(model, p.facts()), recommend.item_scores(model, popular, year), p.facts(), top_n
        )

    return p.stored(f"factor_recommendations_{top_n}_{year}", build).select("user_id", "item_id", "pred_additive", "pred", "rank")


def sheet_recommendations_with_factors(spark: SparkSession, source_dir: str, year: int = SHEET_YEAR) -> DataFrame:
    """Every sheet's movies ranked with the new user's own taste, beside their rank without it; stored."""
    p = _project(spark, source_dir)

    def build():
        model = p.model("onboarded")
        rows = recommend.attach_attributes(p.sheet_rows().join(p.sheet_users(), "sheet_id"), p.item_attributes(), year)
        rows = rows.select("sheet_id", "user_id", "item_id", "title", "rating", "genres", "year_diff")
        return factorization.rerank_sheets(model, factorization.fit_factors(model, p.onboarded()), rows)

    ranked = p.stored(f"sheet_ranks_with_factors_{year}", build)
    p.stored(f"sheet_factor_recommendations_{year}", lambda: ranked.filter(F.col("rank") <= TOP_RECOMMENDATIONS))
    return ranked


# -- future ratings and tastes ----------------------------------------------------------

def time_ordered_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact's split when every user's latest ratings are held out instead of random ones."""
    return _project(spark, source_dir).time_split().select(*KEY, "split")


def future_rating_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error on users' latest ratings of the model fitted to their earlier ones, beside predicting the mean."""
    rows = _project(spark, source_dir).time_split()
    model = fit_effects(rows.filter(F.col("split") == "development"), FIXED_PENALTIES)
    scored = model.predict(rows.filter(F.col("split") == "validation").select("item_id", "user_id", "genres", "year_diff", "rating"))
    error = clamp("pred") - F.col("rating")
    error_of_mean = F.when(F.col("pred").isNotNull(), F.lit(model.mu) - F.col("rating"))
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred").isNull()).alias("n_unscored"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(error_of_mean * error_of_mean)).alias("rmse_mean"),
    )


def user_taste_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more or less each user likes each single genre than movie and user effects explain; stored."""
    p = _project(spark, source_dir)

    def build():
        scored = p.model("all_facts").predict(p.facts().select("user_id", "item_id", "genres", "rating"), ["item", "user"])
        genre_penalty = FIXED_PENALTIES[list(STAGE_KEYS).index("genre")]
        return explore.taste_profile(scored.withColumn("residual", F.col("rating") - F.col("pred")), genre_penalty)

    return p.stored("user_taste_profile", build)


def recommendation_quality(spark: SparkSession, source_dir: str, year: int = SHEET_YEAR) -> DataFrame:
    """How often users went on to rate what the model recommends, beside recommending the most-rated movies; stored."""
    p = _project(spark, source_dir)

    def build():
        rows = p.time_split()
        development = rows.filter(F.col("split") == "development")
        model = fit_effects(development, FIXED_PENALTIES)
        return recommend.recommendation_quality(
            development, rows.filter(F.col("split") == "validation"), model, explore.item_attributes(development), POPULAR_MIN, year, TOP_RECOMMENDATIONS
        )

    return p.stored(f"recommendation_quality_{year}", build)


def similar_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every movie, the ten popular movies that the same users like or dislike alike, ties kept; stored."""
    p = _project(spark, source_dir)

    def build():
        scored = p.model("all_facts").predict(p.facts().select("user_id", "item_id", "rated_at", "rating"), ["item", "user"])
        latest = scored.groupBy("user_id", "item_id").agg(F.max_by(F.col("rating") - F.col("pred"), "rated_at").alias("deviation"))
        return similarity.similar_items(latest, p.item_attributes().filter(F.col("n_ratings") > F.lit(POPULAR_MIN)))

    return p.stored("similar_movies", build)


def taste_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The segment of like taste that each user belongs to, and how far the user is from its middle; stored."""
    p = _project(spark, source_dir)
    return p.stored("taste_segments", lambda: segments.taste_segments(segments.taste_points(user_taste_profile(spark, source_dir))))


# -- ratings over time, and their dense part ---------------------------------------------

def error_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's error month by month, had every rating been predicted from earlier ones only; stored."""
    p = _project(spark, source_dir)
    return p.stored("error_over_time", lambda: live_error.error_by_month(p.facts(), FIXED_PENALTIES))


def movie_rating_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movie's history in segments of steady traffic and mean rating; a steady movie has one."""
    return shifts.rating_shifts(_project(spark, source_dir).facts())


def dense_rating_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings in which every user and every movie has at least 20 partners; stored for factor models and similarities."""
    p = _project(spark, source_dir)
    return p.stored("dense_rating_core", lambda: core.dense_core(p.facts().select(*KEY, "rating")))


# -- reject and quarantine tables -----------------------------------------------------

def rating_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rating lines that failed to parse, with file, line number and reason."""
    return _project(spark, source_dir).line_rejects()


def catalog_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog lines without an integer movie id."""
    return _project(spark, source_dir).catalog_rejects()


def unreadable_sheet_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sheet ratings that could not be read as star values, with sheet and row."""
    return _project(spark, source_dir).sheet_unreadable()
