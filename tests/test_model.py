"""Model jobs: the properties a right model must have, and exact baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from delayscope.plans import model
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def sides(spark):
    rows = model.features_of(spark, FOLDER).toPandas()
    return rows[rows.side == "train"], rows[rows.side == "test"]


def _check_scored(df, sides):
    train, test = sides
    scored = df.toPandas()
    assert sorted(scored.report_id) == sorted(test.report_id)
    assert scored.prediction.between(train.delay_min.min(), train.delay_min.max()).all()
    rmse = np.sqrt(((scored.prediction - scored.delay_min) ** 2).mean())
    baseline = np.sqrt(((train.delay_min.mean() - scored.delay_min) ** 2).mean())
    assert rmse < baseline
    return scored


def test_forest_fit_is_right_and_repeatable(spark, sides):
    first = _check_scored(model.forest_fit(spark, FOLDER), sides)
    second = model.forest_fit(spark, FOLDER).toPandas()
    merged = first.sort_values("report_id").prediction.values
    assert np.allclose(merged, second.sort_values("report_id").prediction.values)


def _made_up_rows(spark, n):
    """Feature rows made up for the tests: 60 combinations, whatever the number of reports."""
    return spark.range(n).selectExpr(
        "id AS report_id", "double(id % 3) AS borough_idx", "double(id % 4) AS reason_idx", "int(id % 5) AS hour", "double(id % 2) AS students",
        "double(id % 3 * 7 + id % 5 * id % 4 + pmod(xxhash64(id), 9)) AS delay_min",
    )


def test_categorical_forest_fit(spark, sides):
    _check_scored(model.categorical_forest_fit(spark, FOLDER), sides)


def test_cross_validation_grid(spark, sides):
    grid = model.forest_cross_validate(spark, FOLDER).toPandas()
    assert sorted(zip(grid.num_trees, grid.max_depth)) == [(10, 5), (10, 10), (20, 5), (20, 10)]
    assert grid.is_best.sum() == 1
    assert grid[grid.is_best].avg_rmse.iloc[0] == grid.avg_rmse.min()
    assert ((grid.avg_rmse > 0) & (grid.avg_rmse < sides[0].delay_min.std())).all()


def test_delay_model_and_rmse(spark, sides):
    _check_scored(model.delay_model(spark, FOLDER).select("report_id", "delay_min", "prediction"), sides)
    row = model.prediction_rmse(spark, FOLDER).first()
    train, test = sides
    assert row["test_rows"] == len(test)
    expected = np.sqrt(((train.delay_min.mean() - test.delay_min) ** 2).mean())
    assert row["baseline_rmse"] == pytest.approx(expected, rel=1e-9)
    assert row["rmse"] < row["baseline_rmse"]


def test_validation_split_grid(spark):
    grid = model.forest_train_validation_split(spark, FOLDER).toPandas()
    assert len(grid) == 4 and grid.is_best.sum() == 1
    assert grid[grid.is_best].validation_rmse.iloc[0] == grid.validation_rmse.min()
    assert (grid.validation_rmse > 0).all()


def test_feature_importance(spark):
    imp = model.forest_feature_importance(spark, FOLDER).toPandas()
    assert list(imp.feature) == ["borough_idx", "reason_idx", "hour", "students"]
    assert imp.importance.between(0, 1).all() and imp.importance.sum() == pytest.approx(1.0, abs=1e-9)


def test_linear_regression_is_least_squares(spark, sides):
    train, test = sides
    x = np.column_stack([np.ones(len(train)), train[["borough_idx", "reason_idx", "hour", "students"]].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, train.delay_min.to_numpy(float), rcond=None)
    got = dict(model.delay_linear_regression(spark, FOLDER).select("term", "coefficient").collect())
    for term, value in zip(["intercept", "borough_idx", "reason_idx", "hour", "students"], coef):
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-8)
    xt = np.column_stack([np.ones(len(test)), test[["borough_idx", "reason_idx", "hour", "students"]].to_numpy(float)])
    rmse = np.sqrt(((xt @ coef - test.delay_min.to_numpy(float)) ** 2).mean())
    assert got["test_rmse"] == pytest.approx(rmse, rel=1e-4)


def test_split_is_keyed(spark):
    split = model.train_test_split(spark, FOLDER)
    assert split.groupBy("report_id").count().where(F.col("count") > 1).count() == 0
    share = split.where("side = 'train'").count() / split.count()
    assert 0.75 < share < 0.85
