"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The pairwise terms capture feature interactions, such as the one between repetition and text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from stridelake.llm.arrays import to_list_array
from stridelake.llm.blocks import add_columns, map_blocks
from stridelake.llm.columns import unique_column_name, text_or_empty
from stridelake.llm.counting import sample_predicate
from stridelake.llm.factorisation import (
    SparseRows,
    TrainingConfig,
    fit_factorisation_machine,
    compute_logits,
    sigmoid,
)
from stridelake.llm.words import Words, count_lines, hash_words, count_ids_per_text
from stridelake.scratch import materialize

# Each pattern yields one statistic, the fraction of words that match it: all caps, no letters, contains a digit,
# contains a symbol, consecutive punctuation, ends a sentence, very short and very long.
_WORD_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"^\PL*$",
    r"\d",
    r"[#*$%&|<>{}=@~^\\]",
    r"[[:punct:]]{2}",
    r"[.!?]$",
    r"^\pL{1,3}$",
    r".{20}",
)
_NUM_STATISTICS = len(_WORD_PATTERNS) + 6
_NUM_BINS = 8

# Feature index layout: bias, statistics, binned statistics, hashed metadata and hashed words.
_BIN_OFFSET = 1 + _NUM_STATISTICS
_TAG_OFFSET = _BIN_OFFSET + _NUM_STATISTICS * _NUM_BINS
_TAG_FEATURES = 1 << 10
_WORD_OFFSET = _TAG_OFFSET + _TAG_FEATURES
_WORD_FEATURES = 1 << 15
FEATURE_COUNT = _WORD_OFFSET + _WORD_FEATURES

_EXAMPLE_SCHEMA = {
    "draw": "bigint",
    "label": "double",
    "features": "array<int>",
    "values": "array<float>",
}
_MODEL_SCHEMA = "weights binary, metadata array<string>"


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine weights, and the metadata columns used as features in addition to text size."""

    weights: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 30_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train on a hash-based sample of at most `max_examples` rows of `labels` (`doc_id` and a 0/1 `quality`).

        Label rows with a null or no matching document are skipped, multiple labels for a document are averaged, and
        documents are deduplicated. With no labels, every score is 0.5.
        """
        valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
        matched_labels = mean_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        candidates = matched_labels.where(
            sample_predicate(max_examples, matched_labels.count(), "doc_id")
        )
        sample = (
            candidates.withColumn("draw", xxhash64("doc_id"))
            .orderBy("draw")
            .limit(max_examples)
        )
        inputs = docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            _hash_metadata_tags(metadata).alias("tags"),
        )
        labelled = inputs.join(broadcast(sample), "doc_id")

        def build_examples(
            texts: pa.Array, tags: pa.Array, example_hashes: pa.Array, targets: pa.Array
        ) -> dict:
            rows = _extract_features(texts, tags)
            order = np.argsort(rows.owners, kind="stable")
            lengths = np.bincount(rows.owners)
            list_columns = {
                name: to_list_array(getattr(rows, name)[order], lengths)
                for name in ("features", "values")
            }
            return {"draw": example_hashes, "label": targets, **list_columns}

        columns = [
            col("text"),
            col("tags"),
            xxhash64("draw", "text", "tags"),
            col("label"),
        ]
        examples = map_blocks(
            labelled, build_examples, columns, _EXAMPLE_SCHEMA
        ).dropDuplicates(["draw"])
        return cls(
            fit_factorisation_machine(
                materialize(examples, "examples"), FEATURE_COUNT, training
            ),
            tuple(metadata),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        model_df = spark.createDataFrame(
            [(self.weights.tobytes(), list(self.metadata))], _MODEL_SCHEMA
        )
        model_df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        weights, metadata = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            np.frombuffer(weights, np.float32).reshape(-1, FEATURE_COUNT),
            tuple(metadata),
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability that a text is high quality. Null text is treated as empty.

    Rows are scored independently on their full text, with no shuffle. Identical text and metadata get the same score.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: pa.Array, tags: pa.Array) -> dict:
        return {
            "score": sigmoid(
                compute_logits(broadcast_weights.value, _extract_features(texts, tags))[
                    0
                ]
            )
        }

    return add_columns(
        docs,
        score_texts,
        [text_or_empty(), _hash_metadata_tags(model.metadata)],
        {"score": "double"},
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    row_col = unique_column_name(docs, "_row")
    scored = score_quality(docs.withColumn(row_col, struct("*")), model)
    return scored.where(col("score") >= min_score).select(f"{row_col}.*")


def _hash_metadata_tags(metadata: Sequence[str]) -> Column:
    """Hash a document's categorical features: size bucket, bytes per character and each `metadata` column."""
    size = octet_length(text_or_empty())
    tags = [
        floor(log2(size + 1)),
        ceil(try_divide(4 * size.cast("long"), length(text_or_empty()))),
    ]
    tags += map(col, metadata)
    hashes = (F.hash(lit(index), tag.cast("string")) for index, tag in enumerate(tags))
    return array(*(pmod(value, lit(_TAG_FEATURES)) for value in hashes))


def _extract_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Build sparse features. Words are weighted by sqrt(relative frequency); statistics appear raw and binned."""
    words = Words.of(texts)
    buckets = (hash_words(words.vocabulary) % np.uint64(_WORD_FEATURES)).astype(
        np.int32
    )
    text_indices, word_features, counts = count_ids_per_text(
        words.owners, buckets[words.ids]
    )

    statistics = _compute_text_statistics(texts, words)
    bins = (
        np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(int)
        + np.arange(_NUM_STATISTICS) * _NUM_BINS
    )
    indicators = np.hstack(
        [
            _BIN_OFFSET + bins,
            _TAG_OFFSET + tags.flatten().to_numpy().reshape(len(texts), -1),
        ]
    )
    features = np.hstack([np.tile(np.arange(_BIN_OFFSET), (len(texts), 1)), indicators])
    values = np.hstack(
        [
            np.ones((len(texts), 1)),
            statistics,
            np.full(indicators.shape, indicators.shape[1] ** -0.5),
        ]
    )
    return SparseRows(
        len(texts),
        np.concatenate(
            [np.repeat(np.arange(len(texts)), features.shape[1]), text_indices]
        ),
        np.concatenate([features.ravel(), _WORD_OFFSET + word_features]),
        np.concatenate(
            [values.ravel(), np.sqrt(counts / words.per_text[text_indices])]
        ).astype(np.float32),
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of ratios in [0, 1] per text, square-root transformed to spread out small values."""
    text_indices, word_ids, counts = count_ids_per_text(words.owners, words.ids)
    total_words = np.maximum(words.per_text, 1)

    def average_per_text(word_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_indices, word_values[word_ids] * counts, len(texts))
            / total_words
        )

    masks = (
        pc.match_substring_regex(words.vocabulary, pat).to_numpy(zero_copy_only=False)
        for pat in _WORD_PATTERNS
    )
    num_lines, num_duplicate_lines = count_lines(texts)
    ratios = [
        *map(average_per_text, masks),
        average_per_text(
            np.minimum(pc.utf8_length(words.vocabulary).to_numpy() / 16, 1)
        ),
        (words.per_text - np.bincount(text_indices, minlength=len(texts)))
        / total_words,
        np.bincount(text_indices, counts * (counts - 1), len(texts)) / total_words**2,
        words.in_repeated_runs(4) / total_words,
        num_lines / total_words,
        num_duplicate_lines / np.maximum(num_lines, 1),
    ]
    return np.sqrt(np.column_stack(ratios))
