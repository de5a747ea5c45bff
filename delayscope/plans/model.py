"""Model jobs: features, the keyed split, forests, baselines and errors."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from delayscope.functions.delay import first_two_digits_minutes
from delayscope.functions.time import first_school_year, parse_event_time
from delayscope.ml import forest as rf
from delayscope.ml.features import FEATURES, LABEL, assemble, feature_rows, with_side
from delayscope.operators.categories import category_mapping
from delayscope.plans.cleaning import CLEANED_SQL, clean_incidents, cleaned_reports, incident_rows
from delayscope.plans.feeds import ingest_snapshot
from delayscope.schema import CATEGORY_COLUMNS
from delayscope.session import load_table, materialize, new_work_dir


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the cleaned table with their side of the keyed split."""
    return with_side(feature_rows(cleaned_reports(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features and the label per timed cleaned incident."""
    return feature_rows(cleaned_reports(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's side of the keyed split, with its row count."""
    rows = with_side(incident_rows(spark, data_dir).where("occurred_at IS NOT NULL"))
    return rows.groupBy("report_id", "side").agg(F.count(F.lit(1)).alias("rows"))


def _sides(spark: SparkSession, data_dir: str):
    """Training and held-out feature rows."""
    rows = features_of(spark, data_dir)
    return rows.where(F.col("side") == "train").drop("side"), rows.where(F.col("side") == "test").drop("side")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest (20 trees, depth 5, fixed seed) scored on held-out rows."""
    train, test = _sides(spark, data_dir)
    model = rf.fit_forest(train, 20, 5)
    return rf.score(model, test).select("report_id", LABEL, "prediction")


def _grid_frame(spark: SparkSession, results, metric: str) -> DataFrame:
    """The grid results (four small rows from the fits) as a frame, the lowest
    score marked best."""
    best = min(results, key=lambda r: r.score)
    schema = StructType(
        [
            StructField("num_trees", IntegerType()),
            StructField("max_depth", IntegerType()),
            StructField(metric, DoubleType()),
            StructField("is_best", BooleanType()),
        ]
    )
    return spark.createDataFrame([(r.trees, r.depth, r.score, r is best) for r in results], schema)


def tuned_forest(spark: SparkSession, data_dir: str):
    """The cross-validated forest refitted on the training side, and the grid
    results."""
    train, _ = _sides(spark, data_dir)
    return rf.cross_validate(train)


def forest_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold RMSE of each grid setting; the best is refitted."""
    _, results = tuned_forest(spark, data_dir)
    return _grid_frame(spark, results, "avg_rmse")


def delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the cross-validated forest.  Its grid, errors and
    feature importances are stored beside them in a fresh folder."""
    out_dir = new_work_dir(spark, "model")
    run_model(spark, cleaned_reports(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/predictions")


def prediction_errors(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows, RMSE of the predictions and of the training mean."""
    # The training mean is a scalar subquery, evaluated once and projected
    # onto each row before the aggregate.
    with_mean = scored.withColumn("_mean", train.agg(F.avg(LABEL)).scalar())
    err = F.col("prediction") - F.col(LABEL)
    base = F.col("_mean") - F.col(LABEL)
    return with_mean.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the tuned forest on held-out rows beside the training-mean RMSE."""
    train, _ = _sides(spark, data_dir)
    return prediction_errors(delay_model(spark, data_dir), train)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of each feature in the tuned forest."""
    best, _ = tuned_forest(spark, data_dir)
    weights = best.featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
    return spark.createDataFrame([(f, float(w) / total) for f, w in zip(FEATURES, weights)], schema)


def forest_train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each grid setting on one grouped 75/25 split."""
    train, _ = _sides(spark, data_dir)
    return _grid_frame(spark, rf.validation_split_search(train), "validation_rmse")


def categorical_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest with borough and reason as unordered categories.

    The codes keep the indexer's nominal metadata, which the assembler
    carries into the feature vector, so the trees split on sets of
    categories; the bin count is raised to the largest category count.
    """
    cleaned, model = clean_incidents(load_table(spark, data_dir, "delay_reports"), keep_metadata=True)
    rows = with_side(feature_rows(cleaned))
    train = rows.where(F.col("side") == "train").drop("side")
    test = rows.where(F.col("side") == "test").drop("side")
    bins = max([32] + [len(labels) for labels in model.labelsArray])
    fitted = rf.fit_forest(train, 20, 5, max_bins=bins)
    return rf.score(fitted, test).select("report_id", LABEL, "prediction")


def group_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the training mean and of the training mean of the same
    borough, reason and hour (the global mean where that group is empty)."""
    train, test = _sides(spark, data_dir)
    keys = ["borough_idx", "reason_idx", "hour"]
    groups = train.groupBy(*keys).agg(F.avg(LABEL).alias("_group_mean"))
    scored = test.join(groups, keys, "left").withColumn("_mean", train.agg(F.avg(LABEL)).scalar())
    g = F.col("_mean") - F.col(LABEL)
    h = F.coalesce(F.col("_group_mean"), F.col("_mean")) - F.col(LABEL)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(g * g)).alias("rmse_global_mean"),
        F.sqrt(F.avg(h * h)).alias("rmse_group_mean"),
    )


def delay_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of delay on the four features, with test RMSE.

    The normal-equation solver sums the feature cross-products across the
    cluster and solves the small system on the driver: exact, one pass.
    """
    train, test = _sides(spark, data_dir)
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True
    )
    model = lr.fit(assemble(train))
    test_rmse = rf.rmse(model.transform(assemble(test))).first()["rmse"]
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray().tolist())
    ]
    terms.append(("test_rmse", float(test_rmse)))
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(terms, schema)


def backtest(rows: DataFrame, year: str = "school_year") -> DataFrame:
    """Predict every year of feature ``rows`` but the first with a forest fitted
    on the years before it: rows used and predicted, the error beside that of
    predicting the earlier mean, and the mean error."""
    rows = materialize(rows)
    years = [r[0] for r in rows.select(year).distinct().orderBy(year).collect()]
    found = []
    for tested in years[1:]:
        earlier, later = rows.where(F.col(year) < tested).drop(year), rows.where(F.col(year) == tested)
        scored = rf.score(rf.fit_forest(earlier, 20, 5), later)
        errors = prediction_errors(scored, earlier).first()
        bias = scored.agg(F.avg(F.col("prediction") - F.col(LABEL))).first()[0]
        found.append((tested, earlier.count(), errors["test_rows"], errors["rmse"], errors["baseline_rmse"], bias))
    return rows.sparkSession.createDataFrame(found, f"{year} int, train_rows long, test_rows long, rmse double, baseline_rmse double, bias double")


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the delay model predicts school years that it has not seen."""
    rows = feature_rows(cleaned_reports(spark, data_dir), first_school_year("school_year").alias("school_year"))
    return backtest(rows.where("school_year IS NOT NULL"))


def run_model(spark: SparkSession, cleaned: DataFrame, out_dir: str) -> DataFrame:
    """The model job in one fit: cross-validate the grid on the training side,
    refit the best setting, and store under ``out_dir`` the grid's mean RMSE
    (``grid``), the held-out predictions (``predictions``), their RMSE beside
    the training-mean RMSE (``rmse``) and the feature importances
    (``importance``).  Outputs are replaced whole.  Returns the RMSE row."""
    rows = with_side(feature_rows(cleaned))
    train = rows.where(F.col("side") == "train").drop("side")
    test = rows.where(F.col("side") == "test").drop("side")
    best, results = rf.cross_validate(train)
    _grid_frame(spark, results, "avg_rmse").write.mode("overwrite").parquet(f"{out_dir}/grid")
    rf.score(best, test).select("report_id", *FEATURES, LABEL, "prediction").write.mode("overwrite").parquet(
        f"{out_dir}/predictions"
    )
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    prediction_errors(predictions, train).write.mode("overwrite").parquet(f"{out_dir}/rmse")
    weights = best.featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
    importance = spark.createDataFrame([(f, float(w) / total) for f, w in zip(FEATURES, weights)], schema)
    importance.write.mode("overwrite").parquet(f"{out_dir}/importance")
    return spark.read.parquet(f"{out_dir}/rmse")


def store_delay_model(cleaned: DataFrame, model_dir: str) -> None:
    """Fit the tuned forest on the training side of ``cleaned`` and store it
    (``forest``) with the category codes it was trained on (``codes``)."""
    rows = with_side(feature_rows(cleaned))
    best, _ = rf.cross_validate(rows.where(F.col("side") == "train").drop("side"))
    best.write().overwrite().save(f"{model_dir}/forest")
    category_mapping(cleaned, CATEGORY_COLUMNS).write.mode("overwrite").parquet(f"{model_dir}/codes")


def predict_delays(spark: SparkSession, reports: DataFrame, model_dir: str) -> DataFrame:
    """Reports with the delay that the model stored at ``model_dir`` predicts.

    A report needs a known borough and reason, a readable incident time and a
    student count; the others are left out.  No stated delay is needed."""
    codes = spark.read.parquet(f"{model_dir}/codes")
    rows = reports.withColumns(
        {
            "hour": F.hour(parse_event_time("occurred_raw")),
            "students": F.col("students").cast("double"),
            LABEL: first_two_digits_minutes("delay_raw").cast("double"),
        }
    ).where("hour IS NOT NULL AND students IS NOT NULL")
    for column in CATEGORY_COLUMNS:
        known = codes.where(F.col("column_name") == column)
        rows = rows.join(known.select(F.col("label").alias(column), F.col("code").alias(f"{column}_idx")), column)
    return rf.score(RandomForestRegressionModel.load(f"{model_dir}/forest"), rows)


def score_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delay model of the report feed, load it again and predict the
    delay of every usable report of the weekly exports."""
    model_dir = new_work_dir(spark, "delay_model")
    store_delay_model(cleaned_reports(spark, data_dir), model_dir)
    scored = predict_delays(spark, ingest_snapshot(spark, data_dir), model_dir)
    return scored.select("file_name", "line_no", "report_id", *FEATURES, LABEL, "prediction")


# DuckDB statements of what the jobs above return (see plans.cleaning).

ASSEMBLE_FEATURES_SQL = f"""
SELECT report_id, borough_idx, reason_idx, CAST(hour(occurred_at) AS INTEGER) AS hour, students, delay_min
FROM ({CLEANED_SQL}) AS cleaned WHERE occurred_at IS NOT NULL
"""

_SIDED_SQL = f"""
SELECT *, CASE WHEN (report_id % 1000003 * 618034) % 1000003 < 800002 THEN 'train' ELSE 'test' END AS side
FROM ({ASSEMBLE_FEATURES_SQL}) AS f
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT report_id, side, count(*) AS rows FROM ({_SIDED_SQL}) AS s GROUP BY report_id, side
"""

GROUP_MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS ({_SIDED_SQL}),
g AS (SELECT borough_idx, reason_idx, hour, avg(delay_min) AS gm FROM s WHERE side = 'train' GROUP BY ALL),
m AS (SELECT avg(delay_min) AS mean FROM s WHERE side = 'train')
SELECT count(*) AS test_rows,
       sqrt(avg((m.mean - t.delay_min) * (m.mean - t.delay_min))) AS rmse_global_mean,
       sqrt(avg((coalesce(g.gm, m.mean) - t.delay_min) * (coalesce(g.gm, m.mean) - t.delay_min))) AS rmse_group_mean
FROM s t LEFT JOIN g USING (borough_idx, reason_idx, hour) CROSS JOIN m
WHERE t.side = 'test'
"""
