"""Streaming job that normalises raw events and routes them to the three topics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.routing import to_messages
from stridelake.sources.topics import Topics
from stridelake.streaming.runtime import Deployment


def start_routing(
    events: DataFrame, topics: Topics, deployment: Deployment
) -> StreamingQuery:
    """Start a stateless, shuffle-free query that routes events with `event_id`, `received_at` and `body` columns."""
    return deployment.launch(
        events.sparkSession, "routing", topics.writer(to_messages(events))
    )
