"""A second-order factorisation machine (Rendle, ICDM 2010), trained on Spark by parameter averaging across shards."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod


class SparseRows(NamedTuple):
    """The non-zero features of `count` examples in COO format: example index, feature index and value."""

    count: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        row_indices = pc.list_parent_indices(features).to_numpy()
        return cls(
            len(features),
            row_indices,
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, terms, self.count)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each pass runs `steps` AdaGrad steps on every shard of about `shard_rows` examples."""

    rank: int = 8
    passes: int = 3
    steps: int = 120
    batch_rows: int = 48
    shard_rows: int = 4_096
    learning_rate: float = 0.2
    penalty: float = 1e-4
    seed: int = 0


def compute_logits(
    weights: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's logit and factor sums. Row 0 of `weights` is linear; the rest are latent factors.

    The pairwise interaction term equals (squared sum - sum of squares) / 2, so it is computed in linear time.
    """
    linear, *factors = (row[rows.features] * rows.values for row in weights)
    factor_sums = np.array([rows.sums(factor) for factor in factors])
    sum_of_squares = rows.sums(sum(factor * factor for factor in factors))
    return (
        rows.sums(linear) + (sum(factor_sums * factor_sums) - sum_of_squares) / 2,
        factor_sums,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_factorisation_machine(
    examples: DataFrame, num_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights on materialized rows with a unique `draw`, a `label` in [0, 1], `features` and `values`.

    Only one copy of the weights per shard is collected. With no examples, the model always predicts 0.5.
    """
    weights = np.zeros((1 + config.rank, num_features), np.float32)
    num_shards = math.ceil(examples.count() / config.shard_rows)
    if not num_shards:
        return weights
    weights[1:] = np.random.default_rng(config.seed).normal(0, 0.01, weights[1:].shape)
    sharded = examples.withColumn("shard", pmod("draw", lit(num_shards))).groupBy(
        "shard"
    )
    for pass_index in range(config.passes):
        weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
        results = sharded.applyInArrow(
            _make_shard_trainer(weights_bc, config, pass_index), "weights binary"
        ).collect()
        weights = np.mean(
            [np.frombuffer(row.weights, np.float32) for row in sorted(results)], axis=0
        )
        weights = weights.reshape(-1, num_features)
        weights_bc.destroy()
    return weights


def _make_shard_trainer(
    weights_bc: Broadcast, config: TrainingConfig, pass_index: int
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw").combine_chunks().to_batches()[0]
        weights = weights_bc.value.copy()
        # A non-zero initial accumulator stops rare words, whose gradients are tiny, from taking full-size steps.
        squared_gradients = np.full_like(weights, 1e-2)
        order = np.random.default_rng([config.seed, pass_index]).permutation(
            shard.num_rows
        )
        for batch_indices in np.resize(
            order, (config.steps, min(config.batch_rows, len(order)))
        ):
            batch = shard.take(batch_indices)
            active_ids, gradient = _compute_gradient(
                weights,
                SparseRows.of(batch["features"], batch["values"]),
                batch["label"],
            )
            gradient += config.penalty * weights[:, active_ids]
            squared_gradients[:, active_ids] += gradient**2
            weights[:, active_ids] -= (
                config.learning_rate
                * gradient
                / np.sqrt(squared_gradients[:, active_ids])
            )
        return pa.table({"weights": [weights.tobytes()]})

    return train_shard


def _compute_gradient(
    weights: np.ndarray, rows: SparseRows, labels: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature ids and the gradient of the mean logistic loss with respect to their weights."""
    logits, factor_sums = compute_logits(weights, rows)
    grad_terms = ((sigmoid(logits) - labels.to_numpy()) / rows.count)[
        rows.owners
    ] * rows.values
    active_ids, inverse = np.unique(rows.features, return_inverse=True)
    self_terms = (
        np.bincount(inverse, grad_terms * rows.values) * weights[1:, active_ids]
    )
    factor_grads = (
        np.array(
            [
                np.bincount(inverse, grad_terms * sums[rows.owners])
                for sums in factor_sums
            ]
        )
        - self_terms
    )
    return active_ids, np.vstack([np.bincount(inverse, grad_terms), factor_grads])
