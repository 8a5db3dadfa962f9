"""Training, evaluating and applying the expected heart rate model."""

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stridelake import rules
from stridelake.concurrency import run_concurrently
from stridelake.jobs.history import load_archive, rescore
from stridelake.jobs.training import train_from_sessions, validate
from stridelake.model.drift import compare_features
from stridelake.model.evaluation import compute_error_metrics, preview_predictions
from stridelake.model.features import (
    TRAIN,
    fill_features,
    labelled_rows,
    side,
    split_rows,
)
from stridelake.model.forest import (
    compare_depths,
    feature_assembler,
    feature_importances,
    fit_forest,
)
from stridelake.model.linear import linear_report
from stridelake.model.releases import load_release
from stridelake.operators.fatigue import ELEVATION_RULE, NO_MODEL
from stridelake.plans import inputs
from stridelake.scratch import new_scratch_path
from stridelake.sources.history import HistoryTable
from stridelake.sources.literals import create_literal_df
from stridelake.sources.tables import read_table


def _load_labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_rows(read_table(spark, folder, "historical_runs"))


def train_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled rows with missing features imputed, each assigned to the training or holdout set."""
    return split_rows(_load_labelled_rows(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled row's assembled feature vector, expanded to one column per feature."""
    assembled_df = feature_assembler().transform(_load_labelled_rows(spark, folder))
    features_df = assembled_df.withColumn(
        "features", vector_to_array(assembled_df["features"])
    )
    feature_cols = (
        features_df["features"][index].alias(name)
        for index, name in enumerate(rules.FEATURES)
    )
    return features_df.select("row_id", *feature_cols)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the random forest and return its feature importances."""
    model = fit_forest(side(train_split(spark, folder), TRAIN), "row_id")
    return create_literal_df(
        spark,
        {"feature": "string", "importance": "double"},
        feature_importances(model).items(),
    )


def model_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then evaluate the saved model on its saved holdout set.

    Returns one row per metric: holdout size and variance, three error metrics and each feature's importance.
    """
    return validate(spark, inputs.trained_model(spark, folder))


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 holdout rows with their features, label and predicted heart rate."""
    release = load_release(spark, inputs.trained_model(spark, folder))
    return preview_predictions(release.model.transform(release.holdout(spark)))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the elevation rule's error metrics on the labelled rows, and the resulting fatigue threshold."""
    predictions = ELEVATION_RULE.expect(
        _load_labelled_rows(spark, folder)
    ).withColumnRenamed("expected_hr", "prediction")
    return compute_error_metrics(predictions).drop("label_variance")


def model_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the random forest's maximum depth using three-fold cross-validation.

    Returns one row per depth, with its error on each validation fold. All depths use the same folds.
    """
    return compare_depths(_load_labelled_rows(spark, folder))


def linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear heart rate model as an interpretable baseline for the random forest.

    Returns one row per coefficient, in bpm per unit of its feature, followed by the model's `rmse` and `r2`.
    """
    return linear_report(_load_labelled_rows(spark, folder))


def retrain_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on recorded runs and their weather, holding out whole sessions.

    Consecutive points are nearly identical, so a point-level split would leak data into the holdout set.
    Returns error metrics per session.
    """
    return train_from_sessions(
        inputs.load_enriched_points(spark, folder), new_scratch_path(spark, "model")
    )


def history_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Load the points into a history table, then rescore the whole table with a newly trained model.

    The resulting scores are comparable because they all use the same model and threshold, with conditions
    joined as of event time.
    """
    output_path = new_scratch_path(spark, "history")
    load_history = partial(
        load_archive, inputs.points(spark, folder), "archive", output_path, NO_MODEL
    )
    _, model_folder = run_concurrently(
        spark, [load_history, partial(inputs.trained_model, spark, folder)]
    )
    rescore(spark, output_path, inputs.load_readings(spark, folder), model_folder)
    score_cols = ("expected_hr", "fatigue_threshold", "fatigue_alert")
    return (
        HistoryTable(spark, output_path)
        .read()
        .select("point_id", "session_id", rules.LABEL, *rules.FEATURES, *score_cols)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between live inputs and the training data to detect when retraining is needed.

    Returns one row per feature. A random forest cannot extrapolate, so a high `outside_share` means poor
    predictions. `max_gap` is the Kolmogorov-Smirnov statistic.
    """
    return compare_features(
        _load_labelled_rows(spark, folder),
        fill_features(inputs.load_enriched_points(spark, folder)),
    )
