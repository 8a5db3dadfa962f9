"""Convert raw documents to training tokens: filter, deduplicate, sanitise, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns. Edge cases are handled by the operators in `stridelake.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stridelake.limits import repartition_small_input
from stridelake.llm import bpe, mixing, production
from stridelake.llm.jaccard import drop_near_duplicates
from stridelake.llm.plans import token_digest_columns
from stridelake.llm.quality_classifier import filter_by_quality_score
from stridelake.llm.sanitising import with_sanitised_text
from stridelake.scratch import materialize
from stridelake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier on labelled documents and drop low-scoring ones. Keep all if there are no labels."""
    docs = repartition_small_input(docs)
    return filter_by_quality_score(
        docs, production.fit_quality_model(docs, sf_dir), production.MIN_QUALITY_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute `n_chars`. No rows are dropped."""
    return with_sanitised_text(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero, one or two times, and repeats share the same id."""
    weighting = mixing.weight_round_robin(*production.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weighting, production.MIX_BUDGET, production.MAX_PASSES
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and of the decoded bytes."""
    encoded = bpe.encode(docs, production.read_merges(), round_trip=True)
    return encoded.select(
        "doc_id", *token_digest_columns(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = production.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
