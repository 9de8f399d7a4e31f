"""Physical plans: pushdown, pruning, hash aggregation, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from reelrank.operators.explore import item_attributes
from reelrank.operators.split import validation_split
from reelrank.operators.tuning import key_sums
from reelrank.plans import jobs
from reelrank.plans.project import RatingProject

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def project(spark):
    return RatingProject.open(spark, data_dir("sf0.001"))


def test_movie_attributes_use_hash_aggregation(project):
    assert "SortAggregate" not in plan_text(item_attributes(project.facts()))


def test_coverage_check_never_shuffles_fact_rows(project):
    plan = plan_text(validation_split(project.facts()))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_tuning_sums_prune_partitions_and_columns(project):
    plan = plan_text(key_sums(project.train(), project.test(), "user_id", 3.5, [], []))
    assert "PartitionFilters: [isnotnull(split" in plan
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan
    assert plan.index("HashAggregate") < plan.index("Exchange")


@pytest.mark.parametrize(
    "job",
    ["build_rating_facts", "holdout_test_split", "predict_ratings", "model_leaderboard",
     "recommend_for_sheets", "recommend_top_n_existing_users", "age_trend", "latest_rating_per_pair"],
)
def test_batch_jobs_run_without_python_workers(spark, job):
    plan = plan_text(getattr(jobs, job)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ingest_shuffles_ratings_once(project):
    from reelrank.sources.facts import clean_from_keys, enrich, keyed_ratings, ratings_from_keys
    from reelrank.sources.feed import valid_feed_rows

    keys_plan = plan_text(keyed_ratings(valid_feed_rows(project.rating_log()), project.line_ratings()))
    tree = keys_plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "SortAggregate" not in keys_plan
    for derived in (clean_from_keys(project.rating_keys()),
                    enrich(ratings_from_keys(project.rating_keys()), project.catalog())):
        tree = plan_text(derived).split("\n\n")[0]
        assert "Exchange hashpartitioning" not in tree and "SortMergeJoin" not in tree


def test_ingest_deals_ratings_out_before_it_gathers_them(project):
    """The parts follow from the feed's length, and no task holds the keys of whole files."""
    from reelrank.sources.facts import keyed_ratings
    from reelrank.sources.feed import valid_feed_rows

    keys = keyed_ratings(valid_feed_rows(project.rating_log()), project.line_ratings(), 3_500_000)
    tree = plan_text(keys).split("\n\n")[0]
    assert keys.rdd.getNumPartitions() == 4
    assert tree.rindex("HashAggregate") < tree.index("Exchange")


def test_splits_leave_titles_to_the_catalog(project):
    for split in (project.validation_split(), project.test_split(), project.time_split()):
        assert "title" not in split.columns
