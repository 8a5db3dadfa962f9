"""Heuristic quality rules: word, symbol and repetition counts, and compression ratio bounds.

Repetitive text compresses far better than prose, and encoded or random data far worse. Longer prose also
compresses better, so the bounds depend on length. Chunks are checked as well as the whole document,
since a normal overall ratio can mask a low-quality section.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log2, size, when

from stridelake.llm.blocks import add_columns
from stridelake.llm.columns import text_or_empty
from stridelake.llm.words import Words, count_characters, count_lines

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
COMPRESSION_LEVEL = 3

# (text length in bytes, min ratio, max ratio) for prose, where the ratio is compressed / uncompressed size.
PROSE_COMPRESSION_BOUNDS = (
    (32, 0.70, 1.60),
    (128, 0.52, 1.10),
    (256, 0.46, 0.98),
    (512, 0.42, 0.82),
    (1_024, 0.38, 0.74),
    (4_096, 0.33, 0.68),
    (65_536, 0.24, 0.60),
    (1_048_576, 0.18, 0.56),
)
# Multi-byte scripts have a wider range of ratios: alphabets repeat their lead bytes, while ideographs have higher
# entropy. The lower and upper bounds are scaled by characters per byte raised to these powers.
_WIDE_SCRIPT_POWERS = (0.7, -0.2)

_METRICS_SCHEMA = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_bytes": "bigint",
    "characters_per_byte": "double",
    "compression_ratio": "double",
    "chunk_ratios": "array<double>",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Bounds are interpolated by log length between `bands` entries and clamped outside them."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BOUNDS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3

    def band(
        self, length: Column, characters_per_byte: Column | float = 1.0
    ) -> tuple[Column, Column]:
        """Return the minimum and maximum compression ratio for a text of `length` bytes."""
        log_length = log2(greatest(length, lit(1)))
        bounds = [lit(bound) for bound in self.bands[0][1:]]
        for (left, *starts), (right, *ends) in pairwise(self.bands):
            weight = least(
                greatest(
                    (log_length - math.log2(left)) / math.log2(right / left), lit(0)
                ),
                lit(1),
            )
            bounds = [
                bound + weight * (end - start)
                for bound, start, end in zip(bounds, starts, ends)
            ]
        return tuple(
            bound * lit(characters_per_byte) ** power
            for bound, power in zip(bounds, _WIDE_SCRIPT_POWERS)
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text metrics, the `base_failed` and `kept` flags, and the rejection reason `rejected_as`.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier
    line, and `n_repeat_words` the words in any 8-gram that occurs more than once in the text. Too few words or
    too many repeated words fail the base rules. Null text is treated as empty: its counts are 0, its ratio is null
    and it is too short. Rows are evaluated independently with no shuffle, so duplicate rows get the same result.
    """
    metrics = add_columns(
        docs,
        partial(_compute_text_metrics, rules.chunk_bytes),
        [text_or_empty()],
        _METRICS_SCHEMA,
    )
    ratio = col("compression_ratio")
    chunk_ratios = col("chunk_ratios")
    min_ratio, max_ratio = rules.band(col("n_bytes"), col("characters_per_byte"))
    min_chunk_ratio, max_chunk_ratio = rules.band(
        lit(rules.chunk_bytes), col("characters_per_byte")
    )
    num_outlier_chunks = size(
        F.filter(chunk_ratios, lambda x: ~x.between(min_chunk_ratio, max_chunk_ratio))
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(
            num_outlier_chunks > rules.max_odd_chunk_share * size(chunk_ratios),
            "odd_chunks",
        )
    )
    evaluated = metrics.withColumns(
        {"base_failed": too_short | too_many_repeats, "rejected_as": reason}
    )
    return evaluated.withColumn("kept", col("rejected_as").isNull())


def _compute_text_metrics(chunk_bytes: int, texts: pa.Array) -> dict:
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)

    def compute_compression_ratio(data: bytes) -> float | None:
        return len(compressor.compress(data)) / len(data) if data else None

    def compute_chunk_ratios(data: bytes) -> list[float]:
        """Return the compression ratio of each chunk, or an empty list if the text is shorter than one chunk.

        The last chunk is aligned to the end of the text so that all chunks are the same size.
        """
        last_start = len(data) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [
            compute_compression_ratio(data[start : start + chunk_bytes])
            for start in starts
        ]

    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    encoded = texts.cast(pa.binary()).to_pylist()
    sizes = pc.binary_length(texts).to_numpy()
    return {
        "n_words": words.per_text,
        "word_chars": np.bincount(words.owners, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": count_characters(texts, SYMBOLS),
        "n_dup_lines": count_lines(texts)[1],
        "n_repeat_words": words.in_repeated_runs(REPEAT_WINDOW_WORDS),
        "n_bytes": sizes,
        "characters_per_byte": np.maximum(pc.utf8_length(texts).to_numpy(), 1)
        / np.maximum(sizes, 1),
        "compression_ratio": list(map(compute_compression_ratio, encoded)),
        "chunk_ratios": list(map(compute_chunk_ratios, encoded)),
    }
