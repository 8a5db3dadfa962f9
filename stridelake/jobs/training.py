"""Training and validation jobs for the expected heart rate model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridelake import rules
from stridelake.concurrency import run_concurrently
from stridelake.model.evaluation import (
    compute_error_metrics,
    preview_predictions,
    session_errors,
)
from stridelake.model.features import (
    HOLDOUT,
    TRAIN,
    labelled_rows,
    side,
    split_rows,
    split_sessions,
)
from stridelake.model.forest import feature_importances, fit_forest
from stridelake.model.releases import load_release, publish_release
from stridelake.operators.points import filter_session_points
from stridelake.scratch import materialize
from stridelake.sources.literals import create_literal_df
from stridelake.sources.training_file import read_training_csv

_log = logging.getLogger(__name__)


def train(df: DataFrame, model_dir: str) -> DataFrame:
    """Fit a model on the training split, derive the fatigue threshold from the holdout split and publish both.

    Returns the split and prediction for each labelled row.
    """
    predictions = _fit_and_publish(split_rows(labelled_rows(df)), model_dir)
    return predictions.select(
        "row_id", rules.LABEL, "split", "prediction", "fatigue_threshold"
    )


def train_from_csv(
    spark: SparkSession, training_file: str, model_dir: str
) -> DataFrame:
    """Run `train` on CSV input, materializing it so the files are parsed only once."""
    return train(
        materialize(read_training_csv(spark, training_file), "training-rows"), model_dir
    )


def train_from_sessions(enriched_df: DataFrame, model_dir: str) -> DataFrame:
    """Train on enriched points, holding out whole sessions, and return per-session error metrics."""
    valid_df = filter_session_points(enriched_df).where(col(rules.LABEL) > 0)
    columns = [
        col("point_id").alias("row_id"),
        "session_id",
        *rules.FEATURES,
        rules.LABEL,
    ]
    split_df = split_sessions(
        materialize(labelled_rows(valid_df.select(*columns)), "training-rows")
    )
    return session_errors(_fit_and_publish(split_df, model_dir))


def validate(spark: SparkSession, model_dir: str) -> DataFrame:
    """Evaluate the saved model on its saved holdout set and log a preview of its predictions."""
    release = load_release(spark, model_dir)
    predictions = release.model.transform(release.holdout(spark))
    preview, errors = run_concurrently(
        spark,
        [
            preview_predictions(predictions).collect,
            compute_error_metrics(predictions).first,
        ],
    )
    for row in preview:
        _log.info("Holdout prediction: %s", row.asDict())
    metrics = {
        "holdout_rows": errors.labelled_rows,
        **{name: errors[name] for name in ("label_variance", "rmse", "mae", "r2")},
        **{
            f"importance_{name}": importance
            for name, importance in feature_importances(release.model).items()
        },
    }
    return create_literal_df(
        spark, {"measure": "string", "value": "double"}, metrics.items()
    )


def _fit_and_publish(df: DataFrame, model_dir: str) -> DataFrame:
    release = publish_release(
        model_dir, fit_forest(side(df, TRAIN), "row_id"), side(df, HOLDOUT)
    )
    return release.model.transform(df).withColumn(
        "fatigue_threshold", lit(release.threshold)
    )
