"""Predefined queries. Each applies one corpus operator to a full table in `folder` and returns per-row results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from stridelake.llm import (
    bpe,
    identifiers,
    mixing,
    production,
    secret_scan,
    sharding,
    spans,
)
from stridelake.llm.impact_search import ImpactIndex, quantise_vector
from stridelake.llm.jaccard import similarity_components
from stridelake.llm.language_id import LanguageProfiles, identify_language
from stridelake.llm.production import read_corpus_table, read_documents
from stridelake.llm.quality_classifier import score_quality
from stridelake.llm.quality_rules import apply_quality_rules
from stridelake.llm.sanitising import sanitise
from stridelake.scratch import materialize, new_scratch_path


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_components(read_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size. `slot` is a document's position in its shard."""
    slotted = sharding.with_virtual_slots(read_corpus_table(spark, folder, "documents"))
    doc_metadata = materialize(
        slotted.select("doc_id", "size", "text_crc32", "virtual_slot"), "slotted"
    )
    return sharding.assign_shards(
        doc_metadata, production.NUM_SHARDS, new_scratch_path(spark, "slot-map")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the quality rules for word counts, repetition and compression ratio."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(read_documents(spark, folder))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rejected_as",
        "compression_ratio",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    encoded = bpe.encode(
        read_documents(spark, folder), production.read_merges(), round_trip=True
    )
    return encoded.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    """Return the token count and SHA-256 digest columns used to verify an encode/decode round trip."""
    digests = {"ids_sha256": "token_ids", "decoded_sha256": "decoded"}
    return [
        col("n_tokens"),
        *(sha2(column, 256).alias(name) for name, column in digests.items()),
    ]


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets that match known patterns, and any other random-looking strings."""
    docs = read_documents(spark, folder)
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_training_samples(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, model),
        col("secrets"),
        list(secret_scan.SECRET_PATTERNS),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the 25% holdout set."""
    docs = read_documents(spark, folder)
    is_held_out = production.language_holdout()
    predictions = identify_language(
        docs, LanguageProfiles.fit(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix of 150% of the corpus, with at most two passes."""
    doc_sizes = mixing.measure_documents(read_documents(spark, folder))
    weighting = mixing.weight_round_robin(*production.SOURCE_WEIGHTS)
    plan = mixing.MixPlan.fit(
        doc_sizes, weighting, [production.MIX_BUDGET], production.MAX_PASSES
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    copy_counts = plan.with_copies(doc_sizes, production.MIX_BUDGET, col("draw"))
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model trained without the 20% holdout set."""
    docs = read_documents(spark, folder)
    predicted = (
        (col("score") >= production.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    scored = score_quality(docs, production.fit_quality_model(docs, folder))
    return scored.select(
        "doc_id", production.quality_holdout().alias("held_out"), "score", predicted
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by integer inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id",
        quantise_vector(col("embedding"), production.VECTOR_SCALE).alias("vector"),
    )
    queries = vectors.where(col("vec_id") % production.QUERY_SAMPLE_INTERVAL == 0)
    return ImpactIndex.build(vectors).search(
        queries, production.NUM_NEIGHBOURS, skip_own=True
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's direct identifiers, and the terms that could be used to infer them."""
    return _build_span_report(
        sanitise(read_documents(spark, folder)),
        col("personal_data"),
        list(identifiers.IDENTIFIER_PATTERNS),
    )


def _build_span_report(
    scanned: DataFrame, detected_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each document's per-kind counts and digest of pattern-matched spans, and its full list of spans."""
    return scanned.select(
        "doc_id",
        *(
            spans.count_spans(detected_spans, kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_spans(detected_spans, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    )
