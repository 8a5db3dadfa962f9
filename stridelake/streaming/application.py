"""Streaming application that computes context, scores, alerts, windows and summaries from the three topics."""

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.operators.decoding import decode_vitals
from stridelake.operators.fatigue import Scorer
from stridelake.sources.topics import Topics
from stridelake.streaming.context import start_contexts
from stridelake.streaming.runtime import Deployment, await_queries
from stridelake.streaming.scoring import start_scoring
from stridelake.streaming.sessions import start_summaries
from stridelake.streaming.windows import start_windows


def run_application(
    spark: SparkSession, topics: Topics, scorer: Scorer, deployment: Deployment
) -> None:
    """Run the five streaming queries, each with its own subscription and checkpoint. Stop all if one fails."""

    def start_queries() -> Iterator[StreamingQuery]:
        yield start_scoring(topics.stream(spark, rules.TOPICS), scorer, deployment)
        points = decode_vitals(topics.stream(spark, [rules.POINT_TOPIC]))
        yield start_windows(points, deployment)
        yield start_summaries(points, deployment)
        yield from start_contexts(spark, topics, deployment)

    await_queries(start_queries())
