"""Tests for the expected heart rate model: data splits, holdout accuracy, releases and scoring."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import SparkSession

from stridelake import rules
from stridelake.jobs.history import load_archive, rescore
from stridelake.jobs.training import (
    train,
    train_from_csv,
    train_from_sessions,
    validate,
)
from stridelake.model.evaluation import preview_predictions
from stridelake.model.features import labelled_rows, split_rows, split_sessions
from stridelake.model.linear import linear_report
from stridelake.model.releases import (
    current_threshold,
    load_release,
    load_scorer,
    publish_release,
)
from stridelake.operators.fatigue import NO_MODEL
from stridelake.plans import environment_sql, inputs, inputs_sql, models
from stridelake.sources.history import HistoryTable
from stridelake.sources.tables import read_table, stream_table
from stridelake.sources.training_file import write_training_csv
from stridelake.streaming.runtime import run
from stridelake.streaming.scoring import start_scoring
from tests.building import write_input_file, make_df, make_message, make_point_message
from tests.comparing import assert_rows, assert_results_equal, run_sql

FEATURES = list(rules.FEATURES)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module", autouse=True)
def trained(
    spark: SparkSession, awkward_folder: str, model_folder: str
) -> pd.DataFrame:
    """Train a model, save it to `model_folder` and return its predictions indexed by `row_id`."""
    predictions = train(
        read_table(spark, awkward_folder, "historical_runs"), model_folder
    )
    return predictions.toPandas().set_index("row_id").sort_index()


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_split_rows_holds_out_30_percent(spark):
    split_counts = dict(
        split_rows(spark.range(100_000).toDF("row_id"))
        .groupBy("split")
        .count()
        .collect()
    )
    assert split_counts == pytest.approx({"holdout": 30_000, "train": 70_000}, abs=600)


@pytest.mark.parametrize("seed", range(4))
def test_split_sessions_holds_out_one_of_two_sessions(spark, seed):
    points = make_df(spark, "session_id string", zip("aabb"))
    assert_rows(
        split_sessions(points, seed=seed).distinct().select("split"),
        [("holdout",), ("train",)],
    )


def test_threshold_equals_holdout_rmse_and_model_beats_mean_baseline(trained, awkward):
    holdout_df = trained[trained.split == "holdout"]
    train_df = trained[trained.split == "train"]
    rmse = root_mean_square(holdout_df.heart_rate - holdout_df.prediction)
    assert len(trained) == sum(
        row["heart_rate"] is not None for row in awkward["historical_runs"]
    )
    assert set(trained.fatigue_threshold) == {round(rmse, 2)}
    assert rmse < 0.75 * root_mean_square(
        holdout_df.heart_rate - train_df.heart_rate.mean()
    )
    assert trained.prediction.between(
        train_df.heart_rate.min(), train_df.heart_rate.max()
    ).all()


def test_training_is_independent_of_partitioning_and_file_format(
    spark, awkward_folder, trained, tmp_path
):
    df = read_table(spark, awkward_folder, "historical_runs").repartition(3, "cadence")
    write_training_csv(df, str(tmp_path / "rows"))
    predictions = train_from_csv(spark, str(tmp_path / "rows"), str(tmp_path / "model"))
    pd.testing.assert_frame_equal(
        predictions.toPandas().set_index("row_id").sort_index(), trained
    )


def test_saved_model_reproduces_holdout_predictions(spark, model_folder, trained):
    release = load_release(spark, model_folder)
    predictions = release.model.transform(release.holdout(spark))
    expected = trained[trained.split == "holdout"].prediction
    assert (
        dict(predictions.select("row_id", "prediction").collect()) == expected.to_dict()
    )
    assert_rows(
        preview_predictions(predictions).select("row_id", "predicted_heart_rate"),
        list(expected.head(20).round(2).items()),
    )


def test_validation_metrics_match_regression_evaluator(spark, model_folder, caplog):
    with caplog.at_level(logging.INFO, "stridelake"):
        metrics = dict(validate(spark, model_folder).collect())
    assert caplog.text.count("Holdout prediction") == 20

    release = load_release(spark, model_folder)
    predictions = release.model.transform(release.holdout(spark))
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol=rules.LABEL, metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions))
    importances = {name: metrics[f"importance_{name}"] for name in FEATURES}
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "cadence"
    assert (len(metrics), round(metrics["rmse"], 2)) == (11, release.threshold)


def test_validation_fails_and_scoring_falls_back_without_a_model(
    spark, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError):
        validate(spark, str(tmp_path))
    assert load_scorer(spark, str(tmp_path)) is NO_MODEL
    assert "No model has been saved" in caplog.text


def test_training_requires_labelled_rows(spark, empty_folder, tmp_path):
    with pytest.raises(ValueError, match="no labelled rows"):
        train(read_table(spark, empty_folder, "historical_runs"), str(tmp_path))


def test_new_release_replaces_previous_and_raises_if_corrupt(
    spark, model_folder, tmp_path
):
    release = load_release(spark, model_folder)
    folder = str(tmp_path)
    publish_release(folder, release.model, release.holdout(spark))
    new_release = publish_release(
        folder, release.model, release.holdout(spark).where("row_id > 0")
    )
    assert (
        current_threshold(spark, folder) == new_release.threshold != release.threshold
    )
    assert load_release(spark, folder).holdout(spark).where("row_id <= 0").isEmpty()

    # Simulate a corrupt release.
    Path(new_release.path, "threshold.json").write_text("")
    with pytest.raises(ValueError):
        load_scorer(spark, folder)


def test_scoring_stream_uses_new_model_after_restart(
    spark, model_folder, deployment, tmp_path
):
    def run_scoring(folder: str, *messages: dict) -> None:
        write_input_file(tmp_path, "topic_messages", messages)
        run(
            start_scoring(
                stream_table(spark, str(tmp_path), "topic_messages"),
                load_scorer(spark, folder),
                deployment,
            )
        )

    reading = make_message(1, rules.AIR_TOPIC, session_id="a", aqi=90)
    run_scoring(
        str(tmp_path / "untrained"), reading, make_point_message(2, 0, heart_rate=230)
    )
    run_scoring(
        model_folder,
        make_point_message(3, 1, heart_rate=230),
        make_point_message(4, 2, heart_rate=60),
    )
    fallback, high_hr, low_hr = (
        HistoryTable(spark, deployment.output).read().orderBy("point_id").collect()
    )
    assert (
        fallback.expected_hr,
        fallback.fatigue_threshold,
        fallback.fatigue_alert,
    ) == (230, 15, False)
    assert (high_hr.aqi, high_hr.fatigue_threshold, high_hr.fatigue_alert) == (
        90,
        current_threshold(spark, model_folder),
        True,
    )
    assert (low_hr.expected_hr, low_hr.fatigue_alert) == (high_hr.expected_hr, False)


def test_rescore_replaces_all_scores_and_is_idempotent(
    spark, awkward_folder, model_folder, tmp_path
):
    output = str(tmp_path)
    readings = inputs.load_readings(spark, awkward_folder)
    load_archive(inputs.points(spark, awkward_folder), "archive", output, NO_MODEL)
    rescore(spark, output, readings, model_folder)
    rescored = HistoryTable(spark, output).read()
    expected_enriched = run_sql(environment_sql.ENRICH_ASOF, awkward_folder)
    assert_results_equal(
        rescored.select(*expected_enriched.column_names), expected_enriched
    )
    release = load_release(spark, model_folder)
    mismatch_predicate = f"expected_hr != prediction OR fatigue_alert != (heart_rate - prediction > {release.threshold})"
    assert release.model.transform(rescored).where(mismatch_predicate).isEmpty()

    rescore(spark, output, readings, model_folder)
    assert_results_equal(HistoryTable(spark, output).read(), rescored)


def test_retraining_holds_out_whole_sessions(spark, sample_folder, tmp_path):
    sessions = train_from_sessions(
        inputs.load_enriched_points(spark, sample_folder), str(tmp_path)
    ).toPandas()
    holdout_df = sessions[sessions.split == "holdout"]
    rmse = np.sqrt(np.average(holdout_df.rmse**2, weights=holdout_df.points))
    assert sessions.session_id.is_unique and 0 < len(holdout_df) < len(sessions)
    assert (sessions.mae <= sessions.rmse).all()
    assert (
        set(sessions.fatigue_threshold)
        == {round(rmse, 2)}
        == {load_scorer(spark, str(tmp_path)).threshold}
    )


def test_tuning_selects_depth_with_lowest_mean_rmse(spark, awkward_folder, trained):
    results = (
        models.model_tuning(spark, awkward_folder).toPandas().set_index("max_depth")
    )
    assert list(results.index) == [4, 6, 8] and set(results.labelled_rows) == {
        len(trained)
    }
    assert list(results.mean_rmse) == pytest.approx(
        list(results[["rmse_1", "rmse_2", "rmse_3"]].mean(axis=1))
    )
    assert list(results.index[results.best]) == [results.mean_rmse.idxmin()]
    assert results.mean_rmse.min() < trained.heart_rate.std()


@pytest.mark.parametrize(
    "humidity", ["humidity", "0", "50.0", "0.1", "2 * temperature"]
)
def test_linear_fit_matches_numpy_least_squares(spark, awkward_folder, humidity):
    df = labelled_rows(read_table(spark, awkward_folder, "historical_runs"))
    df = df.selectExpr("* EXCEPT (humidity)", f"double({humidity}) AS humidity")
    report = dict(linear_report(df).collect())
    pandas_df = df.toPandas()
    design_matrix = pandas_df[FEATURES].assign(intercept=1.0)
    expected_predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix, pandas_df.heart_rate)[0]
    )
    assert list(
        design_matrix @ pd.Series(report)[design_matrix.columns]
    ) == pytest.approx(list(expected_predictions))
    assert report["rmse"] == pytest.approx(
        root_mean_square(pandas_df.heart_rate - expected_predictions)
    )
    assert report["r2"] == pytest.approx(
        1 - report["rmse"] ** 2 / pandas_df.heart_rate.var(ddof=0)
    )


def test_split_plan_matches_training_split(spark, awkward_folder, trained):
    assert_rows(
        models.train_split(spark, awkward_folder).select("row_id", "split"),
        list(trained.split.items()),
    )


def test_validation_and_importance_plans_match_trained_model(
    spark, awkward_folder, trained
):
    metrics = dict(models.model_validation_job(spark, awkward_folder).collect())
    residuals = (trained.heart_rate - trained.prediction)[trained.split == "holdout"]
    expected = len(residuals), root_mean_square(residuals), residuals.abs().mean()
    assert (metrics["holdout_rows"], metrics["rmse"], metrics["mae"]) == pytest.approx(
        expected
    )
    importances = dict(models.feature_importance(spark, awkward_folder).collect())
    assert importances == pytest.approx(
        {name: metrics[f"importance_{name}"] for name in FEATURES}
    )
    assert (
        sum(importances.values()) == pytest.approx(1)
        and max(importances, key=importances.get) == "cadence"
    )


def test_preview_plan_returns_holdout_predictions(spark, awkward_folder, trained):
    preview = (
        models.prediction_preview(spark, awkward_folder).toPandas().set_index("row_id")
    )
    assert len(preview) == 20 and set(trained.split[preview.index]) == {"holdout"}
    assert list(preview.predicted_heart_rate) == pytest.approx(
        list(trained.prediction[preview.index]), abs=0.0051
    )


def test_rescoring_plan_applies_model_to_all_complete_points(
    spark, awkward_folder, model_folder
):
    rescored = models.history_rescore(spark, awkward_folder)
    expected = load_scorer(spark, model_folder).score(
        inputs.load_enriched_points(spark, awkward_folder)
    )
    assert_results_equal(rescored, expected.select(rescored.columns))


def test_retraining_plan_uses_all_points_with_timestamp_and_positive_heart_rate(
    spark, awkward_folder
):
    expected_sql = f"SELECT session_id, count(*) AS points FROM {inputs_sql.SCORED_POINTS} WHERE heart_rate > 0 GROUP BY ALL"
    sessions = models.retrain_from_history(spark, awkward_folder)
    assert_results_equal(
        sessions.select("session_id", "points"), run_sql(expected_sql, awkward_folder)
    )
