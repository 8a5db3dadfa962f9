"""Language identification using rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists character n-grams by descending frequency. A document is assigned the language whose profile has
the smallest out-of-place distance to the document's top n-grams. An n-gram is one to four characters from a
lower-cased word padded with spaces, encoded as a 64-bit integer with 16 bits per character.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    zeroifnull,
)

from stridelake.llm.arrays import run_start_mask, count_unique_values
from stridelake.llm.blocks import add_columns, map_blocks
from stridelake.llm.columns import text_or_empty
from stridelake.llm.counting import frequency_bucket
from stridelake.operators.skew import lookup_join, top_n_per_key
from stridelake.scratch import materialize
from stridelake.sources.files import Folder

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_MAX_ORDER = 4
_BLANK = ord(" ")
# Code points wider than 16 bits are mapped into the surrogate range, which never occurs in valid text.
_SURROGATES = range(0xD800, 0xE000)
_WINDOW_CHARACTERS = 1 << 19
_PROFILES_FILE = "profiles.json"


@dataclass(frozen=True)
class LanguageProfiles:
    """The `size` most frequent n-grams of each language in rank order, with languages sorted alphabetically."""

    grams: dict[str, np.ndarray]
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 1_000) -> "LanguageProfiles":
        """Fit profiles on all texts with a non-null `lang`. Frequency ties are broken by encoded n-gram value."""

        def count_ngrams_by_language(texts: pa.Array, languages: pa.Array) -> dict:
            unique_languages = languages.unique()
            labels = languages.to_numpy(zero_copy_only=False)
            language_counts = [
                _count_ngrams(" ".join(texts.filter(labels == language).to_pylist()))
                for language in unique_languages.to_pylist()
            ]
            ngrams, counts = map(np.concatenate, zip(*language_counts))
            language_ids = np.repeat(
                np.arange(len(unique_languages)),
                [len(language_ngrams) for language_ngrams, _ in language_counts],
            )
            return {
                "lang": unique_languages.take(language_ids),
                "gram": ngrams,
                "uses": counts,
            }

        inputs = [text_or_empty(), col("lang").cast("string")]
        schema = {"lang": "string", "gram": "bigint", "uses": "bigint"}
        partial_counts = map_blocks(
            docs.where(col("lang").isNotNull()),
            count_ngrams_by_language,
            inputs,
            schema,
        )
        ngram_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
            "gram-counts",
        )
        ranked = top_n_per_key(
            _select_candidate_ngrams(ngram_counts, size),
            ["lang"],
            [desc("uses"), col("gram")],
            size,
        )
        profiles = ranked.groupBy("lang").agg(
            sort_array(collect_list(struct("rank", "gram")))["gram"]
        )
        profile_rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
        if len(profile_rows) > MAX_LANGUAGES:
            raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")
        return cls(
            {language: np.array(ngrams, np.int64) for language, ngrams in profile_rows},
            size,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a folder for later use on unlabelled corpora. Never overwrites existing profiles."""
        ngrams = {language: ranked.tolist() for language, ranked in self.grams.items()}
        Folder(spark, path).write_text(
            _PROFILES_FILE, json.dumps({"grams": ngrams, "size": self.size})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        payload = json.loads(Folder(spark, path).read_text(_PROFILES_FILE))
        return cls(
            {
                language: np.array(ranked, np.int64)
                for language, ranked in payload["grams"].items()
            },
            payload["size"],
        )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, max_doc_ngrams: int = 300
) -> DataFrame:
    """Predict each document's language from its text alone, adding `lang_pred` and `score`.

    The score is the relative margin between the distances to the two nearest profiles. A score of 0 is a tie,
    which is broken alphabetically. A text that is null or has no letters gets `und` with score 0, as does every
    text if there are no profiles. Each row is classified independently, using its full text.
    """
    languages = list(profiles.grams)
    profile_size = profiles.size
    broadcast_postings = docs.sparkSession.sparkContext.broadcast(
        _build_postings(profiles)
    )

    def classify_text(text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:max_doc_ngrams]]
        distances = _out_of_place_distances(
            top_ngrams, *broadcast_postings.value, len(languages), profile_size
        )
        best, second_best = np.sort(
            np.append(distances, len(top_ngrams) * profile_size)
        )[:2]
        return languages[distances.argmin()], (
            float(1 - best / second_best) if second_best else 0.0
        )

    def predict_language(texts: pa.Array) -> dict:
        return dict(
            zip(("lang_pred", "score"), zip(*map(classify_text, texts.to_pylist())))
        )

    return add_columns(
        docs,
        predict_language,
        [text_or_empty()],
        {"lang_pred": "string", "score": "double"},
    )


def _select_candidate_ngrams(ngram_counts: DataFrame, profile_size: int) -> DataFrame:
    """Keep only n-grams in the frequency buckets covering each language's top `profile_size`, to reduce sorting."""
    bucketed = ngram_counts.withColumn("level", frequency_bucket())
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy(desc("level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = (
        bucketed.groupBy("lang", "level")
        .count()
        .withColumn("ahead", zeroifnull(F.sum("count").over(preceding_window)))
    )
    return lookup_join(
        bucketed,
        bucket_counts.where(col("ahead") < profile_size),
        ["lang", "level"],
        "gram",
        "left_semi",
    )


def _build_postings(profiles: LanguageProfiles) -> tuple[np.ndarray, ...]:
    """Flatten all profiles into parallel arrays of n-gram, language index and rank, sorted by n-gram."""
    postings = sorted(
        (ngram, language_id, rank)
        for language_id, ngrams in enumerate(profiles.grams.values())
        for rank, ngram in enumerate(ngrams.tolist())
    )
    return tuple(np.array(postings, np.int64).reshape(-1, 3).T.copy())


def _out_of_place_distances(
    top_ngrams: np.ndarray,
    ngrams: np.ndarray,
    language_ids: np.ndarray,
    ranks: np.ndarray,
    num_languages: int,
    profile_size: int,
) -> np.ndarray:
    """Sum the rank differences of `top_ngrams` per language. An n-gram missing from a profile costs `profile_size`."""
    starts = ngrams.searchsorted(top_ngrams, "left")
    stops = ngrams.searchsorted(top_ngrams, "right")
    doc_ranks = np.repeat(np.arange(len(top_ngrams)), stops - starts)
    match_indices = (
        np.arange(len(doc_ranks)) + (stops - np.cumsum(stops - starts))[doc_ranks]
    )
    penalty_reductions = np.maximum(
        profile_size - np.abs(ranks[match_indices] - doc_ranks), 0
    )
    return len(top_ngrams) * profile_size - np.bincount(
        language_ids[match_indices], penalty_reductions, num_languages
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    codes_16bit = np.where(
        code_points > 0xFFFF,
        _SURROGATES.start + code_points % len(_SURROGATES),
        code_points,
    )
    code_units = np.where(is_letter, codes_16bit, _BLANK).astype(np.uint16)
    starts = range(0, len(code_units), _WINDOW_CHARACTERS)
    return _merge_counts(
        count_unique_values(
            _extract_ngrams(
                code_units[start : start + _WINDOW_CHARACTERS + _MAX_ORDER - 1]
            )
        )
        for start in starts
    )


def _extract_ngrams(code_units: np.ndarray) -> np.ndarray:
    """Return the n-grams that start in one window and have at least one letter and no interior space."""
    is_letter = code_units != _BLANK
    ngrams = code_units.astype(np.int64)
    is_valid, ngrams_by_order = is_letter, []
    for order in range(1, _MAX_ORDER + 1):
        ngrams_by_order.append(
            ngrams[:_WINDOW_CHARACTERS][is_valid[:_WINDOW_CHARACTERS]]
        )
        ngrams = ngrams[:-1] << 16 | code_units[order:]
        is_valid = (
            is_valid[:-1] & is_letter[order - 1 : -1]
            if order > 1
            else is_letter[:-1] | is_letter[1:]
        )
    return np.concatenate(ngrams_by_order)


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    first, *others = partial_counts
    if not others:
        return first
    ngrams, counts = map(np.concatenate, zip(first, *others))
    order = np.argsort(ngrams)
    starts = np.flatnonzero(run_start_mask(ngrams[order]))
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)
