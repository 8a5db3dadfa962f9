"""The random forest that predicts heart rate from effort and conditions."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from stridelake import rules
from stridelake.concurrency import run_concurrently
from stridelake.functions.values import uniform_draw
from stridelake.model.evaluation import compute_error_metrics
from stridelake.sources.literals import create_literal_df

CANDIDATE_DEPTHS = (4, 6, 8)
FOLDS = 3

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8
_CONCURRENT_FITS = 5


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(rules.FEATURES), outputCol="features")


def fit_forest(
    df: DataFrame,
    partition_key: str,
    num_trees: int = rules.FOREST_NUM_TREES,
    max_depth: int = rules.FOREST_MAX_DEPTH,
    seed: int = rules.SEED,
) -> PipelineModel:
    """Fit a model that adds a `prediction` column. Training on the same rows is reproducible on any cluster."""
    return _build_pipeline(num_trees, max_depth, seed).fit(
        _repartition_deterministically(df, partition_key, df.count())
    )


def feature_importances(model: PipelineModel) -> dict[str, float]:
    assembler, forest = model.stages
    return dict(
        zip(
            assembler.getInputCols(),
            forest.featureImportances.toArray().tolist(),
            strict=True,
        )
    )


def compare_depths(
    df: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = FOLDS,
    seed: int = rules.SEED,
) -> DataFrame:
    """Cross-validate each depth on the same folds; `best` marks the lowest mean RMSE."""
    row_count = df.count()
    fold_col = floor(uniform_draw(seed, "row_id") * num_folds)
    folds_df = (
        _repartition_deterministically(df, "row_id", row_count)
        .withColumn("fold", fold_col)
        .persist()
    )

    def evaluate_fold(depth: int, fold: int) -> float:
        model = _build_pipeline(rules.FOREST_NUM_TREES, depth, seed).fit(
            folds_df.where(col("fold") != fold)
        )
        return (
            compute_error_metrics(model.transform(folds_df.where(col("fold") == fold)))
            .first()
            .rmse
        )

    trials = list(product(sorted(depths, reverse=True), range(num_folds)))
    try:
        if folds_df.select("fold").distinct().count() < num_folds:
            raise ValueError(
                f"{row_count} labelled rows are too few for {num_folds} folds."
            )
        fit_tasks = (partial(evaluate_fold, *trial) for trial in trials)
        rmse_by_trial = dict(
            zip(
                trials,
                run_concurrently(df.sparkSession, fit_tasks, _CONCURRENT_FITS),
                strict=True,
            )
        )
    finally:
        folds_df.unpersist()

    rmses_by_depth = {
        depth: [rmse_by_trial[depth, fold] for fold in range(num_folds)]
        for depth in sorted(depths)
    }
    mean_rmses = {
        depth: sum(fold_rmses) / num_folds
        for depth, fold_rmses in rmses_by_depth.items()
    }
    best_depth = min(mean_rmses, key=mean_rmses.get)
    schema = {
        "max_depth": "int",
        "labelled_rows": "bigint",
        **{f"rmse_{fold + 1}": "double" for fold in range(num_folds)},
        "mean_rmse": "double",
        "best": "boolean",
    }
    report = [
        (
            depth,
            row_count,
            *rmses_by_depth[depth],
            mean_rmses[depth],
            depth == best_depth,
        )
        for depth in rmses_by_depth
    ]
    return create_literal_df(df.sparkSession, schema, report)


def _build_pipeline(num_trees: int, max_depth: int, seed: int) -> Pipeline:
    forest = RandomForestRegressor(
        labelCol=rules.LABEL, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return Pipeline(stages=[feature_assembler(), forest])


def _repartition_deterministically(
    df: DataFrame, partition_key: str, row_count: int
) -> DataFrame:
    """Repartition and sort based only on the data, since the forest samples by partition and row position."""
    if not row_count:
        raise ValueError("There are no labelled rows to train on.")
    columns = [partition_key, *rules.FEATURES, rules.LABEL]
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    return (
        df.select(*columns)
        .repartition(num_partitions, partition_key)
        .sortWithinPartitions(*columns)
    )
