"""Tests for the quality rules: text counts and the bands that reject unusually high or low compression ratios."""

import base64
import inspect
import random

import pytest
from pyspark.sql.functions import lit
from stridelake.llm.quality_rules import QualityRules
from tests.comparing import assert_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_noise_text(num_words: int) -> str:
    """Generate synthetic text from Base85-encoded random bytes."""
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


@pytest.mark.parametrize(
    ("length", "limits"), [(0, (0.5, 1.0)), (200, (0.4, 0.8)), (10**9, (0.3, 0.6))]
)
def test_band_limits_are_interpolated_by_log_length(spark, length, limits):
    rules = QualityRules(bands=[(100, 0.5, 1.0), (400, 0.3, 0.6)])
    assert_rows(spark.range(1).select(*rules.band(lit(length))), [limits])
