"""The whole analysis in one run, with every result table stored.

Ingest, splits, exploration, tuning, the results table, validation and
recommendations run in dependency order.  Results that are no stored stage yet
get a table of their own under the project's workspace; a rerun after a stop
reuses every table whose build finished and builds only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import jobs
from reelrank.plans.project import RatingProject
from reelrank.sources.tables import complete_build

# Result tables in the order a run builds them.
REPORT_JOBS = (
    jobs.ingest_rating_feed,
    jobs.feed_quarantine,
    jobs.parse_rating_lines,
    jobs.rating_line_rejects,
    jobs.parse_movie_catalog,
    jobs.catalog_rejects,
    jobs.build_rating_facts,
    jobs.ingest_quality_report,
    jobs.fact_preview,
    jobs.global_rating_stats,
    jobs.item_rating_stats,
    jobs.user_rating_stats,
    jobs.rating_matrix_density,
    jobs.holdout_validation_split,
    jobs.holdout_test_split,
    jobs.hist_ratings_per_item,
    jobs.hist_item_mean,
    jobs.hist_ratings_per_user,
    jobs.hist_user_mean,
    jobs.hist_ratings_per_genre,
    jobs.genre_rating_stats,
    jobs.best_genres,
    jobs.worst_genres,
    jobs.most_rated_items,
    jobs.mean_rating_by_age,
    jobs.age_trend,
    jobs.item_effect,
    jobs.user_effect,
    jobs.genre_effect,
    jobs.time_effect,
    jobs.penalty_sweep,
    jobs.tune_penalties,
    jobs.clamped_rmse,
    jobs.rounded_rmse,
    jobs.regularization_gain,
    jobs.model_leaderboard,
    jobs.refit_and_validate,
    jobs.validation_predictions,
    jobs.rmse_by_user_activity,
    jobs.rmse_by_genre,
    jobs.parse_rating_sheets,
    jobs.unreadable_sheet_ratings,
    jobs.export_rating_sheet,
    jobs.new_user_rmse,
    jobs.recommend_for_sheets,
    jobs.recommend_top_n_existing_users,
)


# Jobs whose result is a stored stage as it is, or part of one: no second copy is made.
STORED_STAGES = {
    jobs.ingest_rating_feed: "clean_ratings",
    jobs.feed_quarantine: "feed_quarantine",
    jobs.parse_rating_lines: "line_ratings",
    jobs.rating_line_rejects: "line_rejects",
    jobs.parse_movie_catalog: "catalog",
    jobs.catalog_rejects: "catalog_rejects",
    jobs.build_rating_facts: "facts",
    jobs.fact_preview: "fact_preview",
    jobs.holdout_validation_split: "validation_split",
    jobs.holdout_test_split: "test_split",
    jobs.penalty_sweep: "penalty_curves",
    jobs.tune_penalties: "penalty_choices",
    jobs.model_leaderboard: "leaderboard",
    jobs.validation_predictions: "validation_predictions",
    jobs.parse_rating_sheets: "sheet_rows",
    jobs.unreadable_sheet_ratings: "sheet_unreadable",
    jobs.export_rating_sheet: "rating_sheet_export",
    jobs.new_user_rmse: "new_user_rmse",
    jobs.recommend_for_sheets: f"sheet_recommendations_{jobs.TOP_RECOMMENDATIONS}_{jobs.SHEET_YEAR}",
    jobs.recommend_top_n_existing_users: f"user_recommendations_{jobs.TOP_RECOMMENDATIONS}_{jobs.SHEET_YEAR}",
}


def full_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every job and list where each result is stored: its own stage, or ``report/<job>``."""
    project = RatingProject.open(spark, source_dir)
    listing = []
    for job in REPORT_JOBS:
        result, name = job(spark, source_dir), STORED_STAGES.get(job)
        if name is None:
            name = f"report/{job.__name__}"
            result = project.stored(name, lambda result=result: result)
        listing.append((job.__name__, result.count(), complete_build(spark, project.workspace, name)))
    return spark.createDataFrame(listing, "result string, rows bigint, path string")
