"""A linear heart rate model, used as an interpretable baseline for the random forest."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from stridelake import rules
from stridelake.model.evaluation import compute_error_metrics
from stridelake.sources.literals import create_literal_df

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
_COLLINEARITY_TOLERANCE = 1e-12
# A feature whose standard deviation is at most this fraction of its mean is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def fit_linear(df: DataFrame) -> dict[str, float]:
    """Return the least squares intercept and coefficients, in the features' original units.

    Spark aggregates the rows into a covariance matrix. Its pseudo-inverse gives an exact solution for constant or
    collinear features, which an iterative solver would only approximate.
    """
    columns = [*rules.FEATURES, rules.LABEL]
    means = df.agg(*map(avg, columns)).first()
    if None in means:
        raise ValueError("There are no labelled rows to train on.")
    # Averaging centred products is much faster than the equivalent `covar_pop` aggregates.
    centred = df.select(
        *(
            (col(name) - mean).alias(name)
            for name, mean in zip(columns, means, strict=True)
        )
    )
    upper_triangle = centred.agg(
        *(avg(col(a) * col(b)) for a, b in combinations_with_replacement(columns, 2))
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T

    stddev = np.sqrt(np.diag(covariance)[:-1])
    # After centring, a constant feature contains only the rounding error of its mean.
    stddev[stddev <= _CONSTANT_FEATURE_TOLERANCE * np.abs(means[:-1])] = np.inf
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    coefficients = (
        np.linalg.lstsq(
            correlation, covariance[:-1, -1] / stddev, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / stddev
    )
    intercept = means[-1] - float(coefficients @ means[:-1])
    return {
        "intercept": intercept,
        **dict(zip(rules.FEATURES, coefficients.tolist(), strict=True)),
    }


def linear_report(df: DataFrame) -> DataFrame:
    """Report the fitted intercept and coefficients, followed by the in-sample `rmse` and `r2`."""
    terms = fit_linear(df)
    prediction = terms["intercept"] + sum(
        col(name) * terms[name] for name in rules.FEATURES
    )
    metrics = compute_error_metrics(df.withColumn("prediction", prediction)).first()
    report = {**terms, "rmse": metrics.rmse, "r2": metrics.r2}
    return create_literal_df(
        df.sparkSession, {"term": "string", "value": "double"}, report.items()
    )
