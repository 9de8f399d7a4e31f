"""One rating project: an input snapshot and the stored tables derived from it.

Every stage of the analysis is a stored table under the project's workspace
(inside the cluster's checkpoint folder).  A stage is built once; later jobs,
and reruns after a stop, read the newest complete build instead of redoing
the work.  Stages depend on each other as

    rating_log + (rating_lines -> line_ratings)  -> rating_keys   (one shuffle)
    rating_keys                                  -> clean_ratings (scan)
    rating_keys + (movie_lines -> catalog)       -> facts         (scan, broadcast catalog)
    facts -> validation_split -> test_split -> tuning -> models -> ...

Only scalars (the training mean, quantile breaks, chosen penalties) ever
reach the Spark driver.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import clamp
from reelrank.operators.effects import FIXED_PENALTIES, STAGES, EffectsModel, fit_effects, model_from_table
from reelrank.operators.explore import item_attributes
from reelrank.operators.recommend import append_to_history, rated_sheet_rows, sheet_users
from reelrank.operators.split import exact_sample, time_ordered_split, train_test_split, validation_split
from reelrank.operators.tuning import DEFAULT_GRIDS, tune
from reelrank.sources import catalog as catalog_src
from reelrank.sources import feed as feed_src
from reelrank.sources import rating_text
from reelrank.sources import sheets as sheets_src
from reelrank.sources.facts import FACT_COLUMNS, SPLIT_COLUMNS, clean_from_keys, enrich, keyed_ratings, ratings_from_keys
from reelrank.sources.tables import (
    complete_build,
    ensure_context_checkpoint_dir,
    load_or_build,
    stream_folder_for,
    workspace_for,
    write_table,
)

KEY = ("user_id", "item_id", "rated_at")
SOURCE_TABLES = ("rating_log", "rating_lines", "movie_lines", "rating_sheets")
#: Raised when the streams' tables change, which then start from the first file again.
STREAMS_VERSION = 3

# Split parameters: a 10% validation holdout (seed 1), then a 20% tuning
# test holdout of development (seed 2); the exploration sample takes one
# million development rows (seed 4) and random guesses use seed 3.
VALIDATION_FRACTION, VALIDATION_SEED = 0.1, 1
TEST_FRACTION, TEST_SEED = 0.2, 2
SAMPLE_SIZE, SAMPLE_SEED = 1_000_000, 4
GUESS_SEED = 3


class RatingProject:
    """Stored stages for one input folder holding the four source tables."""

    _open: dict = {}

    def __init__(self, spark: SparkSession, source_dir: str, workspace: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        ensure_context_checkpoint_dir(spark)
        self.workspace = workspace or workspace_for(spark, self.source_dir, SOURCE_TABLES)
        self.stream_folder = stream_folder_for(spark, self.source_dir, STREAMS_VERSION)
        self._models: dict[str, EffectsModel] = {}

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "RatingProject":
        """The project for the present files in ``source_dir`` (reused between jobs while they stay the same)."""
        project = cls(spark, source_dir)
        known = cls._open.get(project.workspace)
        if known is None or known.spark is not spark:
            cls._open[project.workspace] = known = project
        return known

    # -- sources -----------------------------------------------------------
    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def rating_log(self) -> DataFrame:
        return feed_src.read_rating_log(self.spark, self.source_path("rating_log"))

    def rating_lines(self) -> DataFrame:
        return rating_text.read_rating_lines(self.spark, self.source_path("rating_lines"))

    def movie_lines(self) -> DataFrame:
        return catalog_src.read_movie_lines(self.spark, self.source_path("movie_lines"))

    def rating_sheets(self) -> DataFrame:
        return sheets_src.read_rating_sheets(self.spark, self.source_path("rating_sheets"))

    def stored(self, name: str, build, partition_by=()) -> DataFrame:
        return load_or_build(self.spark, self.workspace, name, build, partition_by)

    # -- ingest --------------------------------------------------------------
    def rating_keys(self) -> DataFrame:
        """Feed winner and best line rating per rating key (the one ingest shuffle)."""
        return self.stored(
            "rating_keys",
            lambda: keyed_ratings(
                feed_src.valid_feed_rows(self.rating_log()), self.line_ratings(),
                self.rating_log().count() + self.line_ratings().count(),
            ),
        )

    def clean_ratings(self) -> DataFrame:
        return self.stored("clean_ratings", lambda: clean_from_keys(self.rating_keys()))

    def feed_quarantine(self) -> DataFrame:
        return self.stored("feed_quarantine", lambda: feed_src.quarantine_rows(self.rating_log()))

    def line_ratings(self) -> DataFrame:
        return self.stored("line_ratings", lambda: rating_text.parse_rating_lines(self.rating_lines())[0])

    def line_rejects(self) -> DataFrame:
        return self.stored("line_rejects", lambda: rating_text.parse_rating_lines(self.rating_lines())[1])

    def catalog(self) -> DataFrame:
        return self.stored("catalog", lambda: catalog_src.parse_movie_catalog(self.movie_lines()))

    def catalog_rejects(self) -> DataFrame:
        return self.stored("catalog_rejects", lambda: catalog_src.catalog_rejects(self.movie_lines()))

    def facts(self) -> DataFrame:
        return self.stored(
            "facts", lambda: enrich(ratings_from_keys(self.rating_keys()), self.catalog())
        ).select(*FACT_COLUMNS)

    # -- splits ----------------------------------------------------------------
    def validation_split(self) -> DataFrame:
        """Facts with stratum and split ('development' or 'validation')."""
        return self.stored(
            "validation_split",
            lambda: validation_split(self.facts().select(*SPLIT_COLUMNS), VALIDATION_FRACTION, VALIDATION_SEED),
            partition_by=("split",),
        )

    def development(self) -> DataFrame:
        return self.validation_split().filter(F.col("split") == "development").select(*SPLIT_COLUMNS)

    def validation(self) -> DataFrame:
        return self.validation_split().filter(F.col("split") == "validation").select(*SPLIT_COLUMNS)

    def time_split(self) -> DataFrame:
        """Facts with split 'development', 'validation' (each user's latest ratings) or 'dropped'."""
        return self.stored(
            "time_split",
            lambda: time_ordered_split(self.facts().select(*SPLIT_COLUMNS), VALIDATION_FRACTION),
            partition_by=("split",),
        )

    def test_split(self) -> DataFrame:
        """Development facts with split 'train', 'test' or 'dropped'."""
        return self.stored(
            "test_split",
            lambda: train_test_split(self.development(), TEST_FRACTION, TEST_SEED),
            partition_by=("split",),
        )

    def train(self) -> DataFrame:
        return self.test_split().filter(F.col("split") == "train").select(*SPLIT_COLUMNS)

    def test(self) -> DataFrame:
        return self.test_split().filter(F.col("split") == "test").select(*SPLIT_COLUMNS)

    def sample(self) -> DataFrame:
        return self.stored(
            "age_sample",
            lambda: exact_sample(self.development(), SAMPLE_SIZE, SAMPLE_SEED).select(
                *KEY, "year_diff", "rating"
            ),
        )

    # -- tuning and models -------------------------------------------------------
    def _tuned(self, name: str) -> DataFrame:
        """One of the tables that tuning gives; they come from the same passes and are stored together."""
        if complete_build(self.spark, self.workspace, name) is None:
            found = tune(self.train(), self.test(), DEFAULT_GRIDS, fixed_penalties=FIXED_PENALTIES)
            outputs = {
                "penalty_curves": found.curves,
                "penalty_choices": found.choices,
                "plain_stage_rmse": found.plain_rmse,
                "plain_model": found.plain_model.table(),
                "tuned_model": found.tuned_model.table(),
                "fixed_model": found.fixed_model.table(),
                "tuned_test_predictions": self._test_predictions(found),
            }
            for output, table in outputs.items():
                write_table(table, self.workspace, output, ("stage",) if output.endswith("model") else ())
        return self.spark.read.parquet(complete_build(self.spark, self.workspace, name))

    @staticmethod
    def _test_predictions(found) -> DataFrame:
        """Test rows with the tuned, unpenalized and fixed-penalty four-stage predictions."""
        preds = {"pred": "bt", "pred_plain": "bp", "pred_fixed": "bf"}
        return found.test_scored.select(
            *KEY, "rating",
            *[sum((F.col(f"{effects}_{stage}") for stage, _ in STAGES), F.lit(found.mu)).alias(name)
              for name, effects in preds.items()],
        )

    def penalty_curves(self) -> DataFrame:
        return self._tuned("penalty_curves")

    def penalty_choices(self) -> DataFrame:
        return self._tuned("penalty_choices")

    def plain_stage_rmse(self) -> DataFrame:
        return self._tuned("plain_stage_rmse")

    def plain_model_table(self) -> DataFrame:
        return self._tuned("plain_model")

    def tuned_model_table(self) -> DataFrame:
        return self._tuned("tuned_model")

    def tuned_test_predictions(self) -> DataFrame:
        return self._tuned("tuned_test_predictions")

    def chosen_penalties(self) -> tuple[float, ...]:
        rows = {r["stage"]: r["penalty"] for r in self.penalty_choices().collect()}
        return tuple(rows[s] for s, _ in STAGES)

    def fixed_model_table(self) -> DataFrame:
        """Train fit with the fixed penalties 2, 5.25, 4 and 340 (from the tuning passes)."""
        return self._tuned("fixed_model")

    def model(self, name: str) -> EffectsModel:
        """A stored model by name, loaded once per project."""
        if name not in self._models:
            self._models[name] = self._load_model(name)
        return self._models[name]

    def _load_model(self, name: str) -> EffectsModel:
        unpenalized = (0.0,) * len(STAGES)
        table, penalties = {
            "fixed": (self.fixed_model_table, lambda: FIXED_PENALTIES),
            "plain": (self.plain_model_table, lambda: unpenalized),
            "tuned": (self.tuned_model_table, self.chosen_penalties),
            "development": (self.development_model_table, self.chosen_penalties),
            "all_facts": (self.all_facts_model_table, lambda: FIXED_PENALTIES),
            "onboarded": (self.onboarded_model_table, lambda: FIXED_PENALTIES),
        }[name]
        return model_from_table(table(), penalties())

    def _stored_model(self, name: str, rows) -> DataFrame:
        """A model fitted to ``rows()``; each stage's effects lie in a folder of their own."""
        return self.stored(name, rows, partition_by=("stage",))

    def development_model_table(self) -> DataFrame:
        """Refit on all development rows with the tuned penalties."""
        return self._stored_model(
            "development_model", lambda: fit_effects(self.development(), self.chosen_penalties()).table()
        )

    def validation_predictions(self) -> DataFrame:
        def build():
            model = self.model("development")
            rows = self.validation().select(*KEY, "genres", "year_diff", "rating")
            scored = model.predict(rows)
            return scored.select(*KEY, "genres", "rating", F.col("pred").alias("pred_raw"),
                                 clamp("pred").alias("pred"))
        return self.stored("validation_predictions", build)

    def all_facts_model_table(self) -> DataFrame:
        return self._stored_model("all_facts_model", lambda: fit_effects(self.facts(), FIXED_PENALTIES).table())

    # -- new users ---------------------------------------------------------------
    def sheet_rows(self) -> DataFrame:
        return self.stored("sheet_rows", lambda: sheets_src.parse_rating_sheets(self.rating_sheets()))

    def sheet_unreadable(self) -> DataFrame:
        return self.stored("sheet_unreadable", lambda: sheets_src.unreadable_sheet_ratings(self.rating_sheets()))

    def sheet_users(self) -> DataFrame:
        """(sheet_id, user_id) for every returned sheet."""
        return self.stored("sheet_users", lambda: sheet_users(self.facts(), self.sheet_rows()))

    def sheet_ratings(self) -> DataFrame:
        """The new users' rated rows, as they are appended to the history."""
        return self.stored(
            "sheet_ratings", lambda: rated_sheet_rows(self.sheet_rows(), self.item_attributes(), self.sheet_users())
        )

    def onboarded(self) -> DataFrame:
        """History and new users together; only the new rows are stored beside the facts."""
        return append_to_history(self.facts(), self.sheet_ratings())

    def item_attributes(self) -> DataFrame:
        return self.stored("item_attributes", lambda: item_attributes(self.facts()))

    def onboarded_model_table(self) -> DataFrame:
        return self._stored_model("onboarded_model", lambda: fit_effects(self.onboarded(), FIXED_PENALTIES).table())
