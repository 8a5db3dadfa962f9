"""Corpus table readers and operator settings shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from stridelake.limits import repartition_small_input
from stridelake.llm.columns import in_fold
from stridelake.llm.merge_replay import Merges
from stridelake.llm.quality_classifier import QualityModel

NUM_SHARDS = 40
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_corpus_table(spark, folder, "documents"))


def read_merges(tokenizer_folder: str | None = None) -> Merges:
    """Load the multilingual BPE merges. The folder defaults to the `TOKENIZER_DIR` environment variable."""
    return Merges.read(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return in_fold(4, 2)


def quality_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from quality classifier training."""
    return in_fold(5, 0)


def fit_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return QualityModel.fit(docs, labels.where(~quality_holdout()))
