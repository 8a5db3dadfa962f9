"""End-to-end pipeline from landed payloads to the history table."""

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.jobs.ingestion import events_folder, ingest
from stridelake.operators.decoding import decode_vitals
from stridelake.operators.fatigue import Scorer
from stridelake.sources.payloads import stream_event_lines
from stridelake.sources.topics import FolderTopics
from stridelake.streaming.routing import start_routing
from stridelake.streaming.runtime import Deployment, run, await_queries
from stridelake.streaming.scoring import start_scoring
from stridelake.streaming.sessions import start_summaries


def run_history_pipeline(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint_dir: str,
    scorer: Scorer,
    whole_files: bool = False,
) -> None:
    """Ingest, route, score and summarise new activities. Each stage reads the previous stage's output."""
    deployment = Deployment(output, checkpoint_dir, interval=None)
    topics = FolderTopics(f"{output}/topics")

    def start_consumers() -> Iterator[StreamingQuery]:
        yield start_scoring(topics.stream(spark, rules.TOPICS), scorer, deployment)
        yield start_summaries(
            decode_vitals(topics.stream(spark, [rules.POINT_TOPIC])), deployment
        )

    ingest(spark, landing, output, whole_files)
    run(
        start_routing(
            stream_event_lines(spark, events_folder(output)), topics, deployment
        )
    )
    await_queries(start_consumers())
