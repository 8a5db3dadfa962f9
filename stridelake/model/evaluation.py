"""Regression metrics that compare a `prediction` column with the measured heart rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, sqrt, try_divide, var_pop

from stridelake import rules

PREVIEW_LENGTH = 20


def _residual() -> Column:
    return col(rules.LABEL) - col("prediction")


def _rmse() -> Column:
    return sqrt(avg(_residual() * _residual())).alias("rmse")


def _mae() -> Column:
    # Cap MAE at RMSE, which it can only exceed through rounding error.
    return least(avg(F.abs(_residual())), _rmse()).alias("mae")


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute one row of error metrics in a single pass. The fatigue threshold is the RMSE rounded to two decimals."""
    variance = var_pop(rules.LABEL)
    return predictions.agg(
        count("*").alias("labelled_rows"),
        variance.alias("label_variance"),
        _rmse(),
        _mae(),
        (1 - try_divide(avg(_residual() * _residual()), variance)).alias("r2"),
    ).withColumn("fatigue_threshold", F.round("rmse", 2))


def session_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per session and split, along with the model's threshold."""
    return predictions.groupBy("session_id", "split").agg(
        count("*").alias("points"),
        avg(rules.LABEL).alias("avg_hr"),
        _rmse(),
        _mae(),
        F.max("fatigue_threshold").alias("fatigue_threshold"),
    )


def preview_predictions(
    predictions: DataFrame, limit: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return the first `limit` rows by id, with the features, label and prediction rounded to two decimals."""
    rounded = F.round("prediction", 2).alias("predicted_heart_rate")
    return (
        predictions.orderBy("row_id")
        .limit(limit)
        .select("row_id", *rules.FEATURES, rules.LABEL, rounded)
    )
