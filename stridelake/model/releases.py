"""Model persistence. A release contains a model, its fatigue threshold and its holdout set.

All three are committed together and atomically replace the previous release, so a scorer that starts
during training never pairs a new model with a stale threshold.
"""

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stridelake.concurrency import run_concurrently
from stridelake.model.evaluation import compute_error_metrics
from stridelake.model.features import fill_features
from stridelake.operators.fatigue import ELEVATION_RULE, NO_MODEL, Scorer
from stridelake.sources.files import Folder
from stridelake.sources.parts import PartStore
from stridelake.sources.training_file import read_training_csv, write_training_csv

_log = logging.getLogger(__name__)

_MODEL_DIR = "model"
_HOLDOUT_DIR = "holdout"
_THRESHOLD_FILE = "threshold.json"


@dataclass(frozen=True)
class Release:
    """A saved model. `address` is its absolute path, which is stored with the points it scores."""

    path: str
    model: PipelineModel
    threshold: float
    address: str

    @property
    def scorer(self) -> Scorer:
        return Scorer(self._expect, self.threshold, name=self.address)

    def holdout(self, spark: SparkSession) -> DataFrame:
        """Read the rows held out from training."""
        return read_training_csv(spark, f"{self.path}/{_HOLDOUT_DIR}")

    def _expect(self, points: DataFrame) -> DataFrame:
        predictions = self.model.transform(fill_features(points))
        return predictions.withColumn("expected_hr", predictions["prediction"]).drop(
            "features", "prediction"
        )


def publish_release(
    releases_dir: str, model: PipelineModel, holdout: DataFrame
) -> Release:
    """Save a release, replacing the current one. Its threshold is the model's RMSE on `holdout`."""
    spark = holdout.sparkSession
    store = PartStore(spark, releases_dir)
    with store.writing("release", replaces=store.current()) as path:
        tasks = [
            partial(_calibrate_threshold, model, holdout),
            partial(model.save, f"{path}/{_MODEL_DIR}"),
            partial(write_training_csv, holdout, f"{path}/{_HOLDOUT_DIR}"),
        ]
        threshold, *_ = run_concurrently(spark, tasks)
        Folder(spark, path).write_text(
            _THRESHOLD_FILE, json.dumps({"fatigue_threshold": threshold})
        )
    _log.info(
        "The new model flags an excess of more than %.2f beats per minute.", threshold
    )
    return Release(path, model, threshold, Folder(spark, path).absolute())


def load_release(spark: SparkSession, releases_dir: str) -> Release:
    """Load the current release, or raise `FileNotFoundError` if none has been saved."""
    path = _current_path(spark, releases_dir)
    if path is None:
        raise FileNotFoundError(f"No model has been saved in {releases_dir}.")
    return _read_release(spark, path)


def load_scorer(spark: SparkSession, releases_dir: str) -> Scorer:
    """Load the current release's scorer, or the fallback if there is none. A corrupt release raises an error."""
    if _current_path(spark, releases_dir) is None:
        _log.warning(
            "No model has been saved in %s: points are stored, but none is flagged.",
            releases_dir,
        )
        return NO_MODEL
    return load_release(spark, releases_dir).scorer


def load_scorer_by_name(spark: SparkSession, name: str) -> Scorer:
    """Load the scorer recorded for a historical point: a built-in rule or a possibly superseded release."""
    builtin_scorers = {scorer.name: scorer for scorer in (NO_MODEL, ELEVATION_RULE)}
    if name not in builtin_scorers and not Folder(spark, name).has(_MODEL_DIR):
        raise FileNotFoundError(
            f"Points were scored by {name}, which is no saved model. Rescore the history first."
        )
    return builtin_scorers.get(name) or _read_release(spark, name).scorer


def current_threshold(spark: SparkSession, releases_dir: str) -> float:
    """Return the current release's threshold without loading its model, or the default if there is no release."""
    path = _current_path(spark, releases_dir)
    return _read_threshold(spark, path) if path else NO_MODEL.threshold


def _calibrate_threshold(model: PipelineModel, holdout: DataFrame) -> float:
    threshold = (
        compute_error_metrics(model.transform(holdout)).first().fatigue_threshold
    )
    if threshold is None:
        _log.warning(
            "No row was held out, so the model is saved with the default threshold."
        )
        return NO_MODEL.threshold
    return threshold


def _current_path(spark: SparkSession, releases_dir: str) -> str | None:
    store = PartStore(spark, releases_dir)
    return next(map(store.path, store.current()), None)


def _read_release(spark: SparkSession, path: str) -> Release:
    model = PipelineModel.load(f"{path}/{_MODEL_DIR}")
    return Release(
        path, model, _read_threshold(spark, path), Folder(spark, path).absolute()
    )


def _read_threshold(spark: SparkSession, path: str) -> float:
    return json.loads(Folder(spark, path).read_text(_THRESHOLD_FILE))[
        "fatigue_threshold"
    ]
