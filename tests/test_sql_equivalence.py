"""Every job with a plain-SQL statement of its result agrees with DuckDB."""

from __future__ import annotations

import pytest

from conftest import data_dir
from reelrank.plans import jobs
from reelrank.plans import sql_equivalents as sql
from result_compare import compare, duckdb_result

CASES = [
    ("ingest_rating_feed", sql.INGEST_RATING_FEED),
    ("parse_rating_lines", sql.PARSE_RATING_LINES),
    ("parse_movie_catalog", sql.PARSE_MOVIE_CATALOG),
    ("build_rating_facts", sql.BUILD_RATING_FACTS),
    ("ingest_quality_report", sql.INGEST_QUALITY_REPORT),
    ("latest_rating_per_pair", sql.LATEST_RATING_PER_PAIR),
    ("fact_preview", sql.FACT_PREVIEW),
    ("item_attributes_from_facts", sql.ITEM_ATTRIBUTES_FROM_FACTS),
    ("global_rating_stats", sql.GLOBAL_RATING_STATS),
    ("item_rating_stats", sql.ITEM_RATING_STATS),
    ("user_rating_stats", sql.USER_RATING_STATS),
    ("rating_matrix_density", sql.RATING_MATRIX_DENSITY),
    ("stratified_holdout_marks", sql.STRATIFIED_HOLDOUT),
    ("holdout_validation_split", sql.HOLDOUT_VALIDATION_SPLIT),
    ("holdout_test_split", sql.HOLDOUT_TEST_SPLIT),
    ("sample_ratings", sql.SAMPLE_RATINGS),
    ("random_rating_guess", sql.RANDOM_RATING_GUESS),
    ("baseline_random_rmse", sql.BASELINE_RANDOM_RMSE),
    ("baseline_mean_rmse", sql.BASELINE_MEAN_RMSE),
    ("genre_rating_stats", sql.GENRE_RATING_STATS),
    ("supported_genres", sql.SUPPORTED_GENRES),
    ("best_genres", sql.BEST_GENRES),
    ("worst_genres", sql.WORST_GENRES),
    ("most_rated_items", sql.MOST_RATED_ITEMS),
    ("mean_rating_by_age", sql.MEAN_RATING_BY_AGE),
    ("hist_ratings_per_item", sql.HIST_RATINGS_PER_ITEM),
    ("hist_item_mean", sql.HIST_ITEM_MEAN),
    ("hist_ratings_per_user", sql.HIST_RATINGS_PER_USER),
    ("hist_user_mean", sql.HIST_USER_MEAN),
    ("hist_ratings_per_genre", sql.HIST_RATINGS_PER_GENRE),
    ("item_effect", sql.ITEM_EFFECT),
    ("user_effect", sql.USER_EFFECT),
    ("genre_effect", sql.GENRE_EFFECT),
    ("time_effect", sql.TIME_EFFECT),
    ("regularized_effects", sql.REGULARIZED_EFFECTS),
    ("predict_ratings", sql.PREDICT_RATINGS),
    ("penalty_sweep", sql.PENALTY_SWEEP),
    ("tune_penalties", sql.TUNE_PENALTIES),
    ("clamped_rmse", sql.CLAMPED_RMSE),
    ("rounded_rmse", sql.ROUNDED_RMSE),
    ("regularization_gain", sql.REGULARIZATION_GAIN),
    ("model_leaderboard", sql.MODEL_LEADERBOARD),
    ("refit_and_validate", sql.REFIT_AND_VALIDATE),
    ("validation_predictions", sql.VALIDATION_PREDICTIONS),
    ("rmse_by_user_activity", sql.RMSE_BY_USER_ACTIVITY),
    ("rmse_by_genre", sql.RMSE_BY_GENRE),
    ("rmse_by_item_popularity", sql.RMSE_BY_ITEM_POPULARITY),
    ("parse_rating_sheets", sql.PARSE_RATING_SHEETS),
    ("export_rating_sheet", sql.EXPORT_RATING_SHEET),
    ("onboard_users", sql.ONBOARD_USERS),
    ("refit_with_new_users", sql.REFIT_WITH_NEW_USERS),
    ("new_user_rmse", sql.NEW_USER_RMSE),
    ("recommend_for_sheets", sql.RECOMMEND_FOR_SHEETS),
    ("recommend_top_n_existing_users", sql.RECOMMEND_TOP_N_EXISTING_USERS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, job, statement):
    source = data_dir(scale)
    expected = duckdb_result(statement, source)
    problems = compare(getattr(jobs, job)(spark, source), expected)
    assert not problems, problems
