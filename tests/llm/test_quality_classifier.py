"""Test that the quality classifier's factorisation machine computes and learns pairwise feature interactions."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from stridelake.llm.factorisation import (
    SparseRows,
    TrainingConfig,
    fit_factorisation_machine,
    compute_logits,
)
from tests.building import make_df


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 6))
    values = rng.normal(size=6)
    pairwise_sum = sum(
        weights[1:, i] @ weights[1:, j] * values[i] * values[j]
        for i, j in combinations(range(6), 2)
    )
    logits, _ = compute_logits(
        weights, SparseRows(1, np.zeros(6, int), np.arange(6), values)
    )
    assert logits == pytest.approx([weights[0] @ values + pairwise_sum])


def test_factorisation_machine_learns_xor_pattern(spark):
    cases = [([0, 2], 1.0), ([0, 3], 0.0), ([1, 2], 0.0), ([1, 3], 1.0)]
    rows = [
        (draw, label, features, [1.0, 1.0])
        for draw, (features, label) in enumerate(cases * 20)
    ]
    training_df = make_df(
        spark,
        "draw bigint, label double, features array<int>, values array<float>",
        rows,
    )
    feature_matrix = SparseRows(
        4,
        np.repeat(np.arange(4), 2),
        np.ravel([features for features, _ in cases]),
        np.ones(8),
    )
    logits, _ = compute_logits(
        fit_factorisation_machine(training_df, 4, TrainingConfig()), feature_matrix
    )
    assert (logits * [1, -1, -1, 1] > 2).all()
