"""Jobs with no plain-SQL statement, checked by brute force or round trips."""

from __future__ import annotations

import csv
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelrank.functions.student_t import t_quantile
from reelrank.operators.explore import linear_trend
from reelrank.plans import jobs, report
from reelrank.plans.project import RatingProject
from reelrank.sources.sheets import write_sheet_csv


def _numpy_band(xs, ys):
    x, y = np.asarray(xs, float), np.asarray(ys, float)
    k = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    fitted = intercept + slope * x
    s = math.sqrt(((y - fitted) ** 2).sum() / (k - 2))
    se = s * np.sqrt(1.0 / k + (x - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
    return slope, intercept, fitted, se, t_quantile(0.975, k - 2)


def test_age_trend_matches_least_squares(spark):
    source = data_dir("sf0.01")
    points = jobs.mean_rating_by_age(spark, source).filter(F.col("year_diff").isNotNull()).orderBy("year_diff").collect()
    trend = jobs.age_trend(spark, source).orderBy("year_diff").collect()
    assert [r.year_diff for r in trend] == [p.year_diff for p in points]
    slope, intercept, fitted, se, tq = _numpy_band([p.year_diff for p in points], [p.mean_rating for p in points])
    for row, f, e in zip(trend, fitted, se):
        assert math.isclose(row.slope, slope, rel_tol=1e-9) and math.isclose(row.intercept, intercept, rel_tol=1e-9)
        assert math.isclose(row.fitted, f, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.se_fit, e, rel_tol=1e-9)
        assert math.isclose(row.upper - row.fitted, tq * e, rel_tol=1e-9)
        assert row.df == len(points) - 2


def test_trend_with_too_few_points_has_no_band(spark):
    two = spark.createDataFrame([(1, 3.0), (5, 4.0), (None, 2.0)], "year_diff int, mean_rating double")
    rows = linear_trend(two).collect()
    assert len(rows) == 2
    assert all(r.se_fit is None and r.lower is None and r.upper is None for r in rows)
    assert math.isclose(rows[0].slope, 0.25)


def test_exported_sheet_round_trips_through_csv(spark):
    source = data_dir("sf0.01")
    sheet = jobs.export_rating_sheet(spark, source)
    project = RatingProject.open(spark, source)
    files = glob.glob(os.path.join(project.workspace, "rating_sheet_csv", "*", "part-*.csv"))
    assert files
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == ["item_id", "title", "rating"]
    assert [(int(i), t or None, r or None) for i, t, r in rows] == [tuple(r) for r in sheet.orderBy("item_id").collect()]


def test_quotes_in_titles_survive_a_spreadsheet(spark, scratch_dir):
    sheet = spark.createDataFrame([(1, 'The "Quiet" One, Again (1999)', None)], "item_id long, title string, rating string")
    path = write_sheet_csv(sheet, os.path.join(scratch_dir, "sheet"))
    (name,) = glob.glob(os.path.join(path, "part-*.csv"))
    with open(name, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file))[1] == ["1", 'The "Quiet" One, Again (1999)', ""]


def test_full_report_stores_every_result(spark):
    source = data_dir("sf0.001")
    listing = {r.result: r for r in report.full_report_run(spark, source).collect()}
    assert set(listing) == {job.__name__ for job in report.REPORT_JOBS}
    for name in ("model_leaderboard", "holdout_test_split", "recommend_for_sheets"):
        stored = spark.read.parquet(listing[name].path)
        direct = getattr(jobs, name)(spark, source)
        assert stored.count() == listing[name].rows == direct.count()
        assert sorted(map(tuple, stored.select(*direct.columns).collect()), key=repr) == sorted(
            map(tuple, direct.collect()), key=repr
        )


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_factor_model_on_held_out_rows(spark, scale):
    source = data_dir(scale)
    rows = {r.model: r for r in jobs.factor_model_rmse(spark, source).collect()}
    additive, combined = rows["additive"], rows["additive + factors"]
    assert additive.n == combined.n and additive.n_unscored == combined.n_unscored
    # the factor term is fitted on training residuals only: on held-out rows it
    # must stay in the same range as the additive model, not blow up
    assert combined.rmse < 1.1 * additive.rmse
    assert combined.rmse_clamped <= combined.rmse + 1e-12
    assert combined.rmse <= additive.rmse + 0.01
