"""Ingest landed payloads: assign session ids and write point, weather and air events."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from stridelake.operators.activities import latest_headers
from stridelake.operators.events import (
    WIRE_EVENT_SCHEMA,
    event_lines,
    build_recording_events,
)
from stridelake.operators.hourly import build_daily_conditions
from stridelake.operators.places import (
    SESSION_SCHEMA,
    update_counters,
    highest_counters,
    generate_session_ids,
)
from stridelake.operators.recordings import join_start_time, select_usable_channels
from stridelake.schemas import TABLES, to_ddl
from stridelake.sources.files import Folder
from stridelake.sources.payloads import PAYLOAD_KINDS, read_payloads
from stridelake.sources.stored import StoredTable

_log = logging.getLogger(__name__)

_LOAD = "load_"


class SessionRegistry:
    """Persistent store for the activity-to-session mapping and the last session number of each place."""

    def __init__(self, spark: SparkSession, output: str):
        self.sessions = StoredTable(spark, f"{output}/sessions", SESSION_SCHEMA)
        self.counters = StoredTable(
            spark,
            f"{output}/place_counters",
            TABLES["place_counters"],
            highest_counters,
        )

    def enrol(
        self, recordings: DataFrame, places: DataFrame, counters: DataFrame, label: str
    ) -> DataFrame:
        """Assign session ids to unregistered recordings, and store the new sessions and updated counters.

        Numbering continues from the given or stored counters, whichever are higher. Rerunning with the same
        label returns the sessions from the first run.
        """
        counters = highest_counters(counters.unionByName(self.counters.read()))
        if not self.sessions.has(label):
            existing_sessions = self.sessions.read()
            new_recordings = recordings.join(
                existing_sessions, "activity_id", "left_anti"
            )
            # Recover counters from existing sessions in case an interrupted run did not store them.
            self.sessions.add(
                generate_session_ids(
                    new_recordings, places, update_counters(counters, existing_sessions)
                ),
                label,
            )
        sessions = self.sessions.read_load(label)
        self.counters.add(update_counters(counters, sessions), label)
        return sessions


def events_folder(output: str) -> str:
    return f"{output}/events"


def ingest(
    spark: SparkSession, landing: str, output: str, whole_files: bool = False
) -> None:
    """Write events for all usable activities in `landing` that have not yet been ingested into `output`.

    Unusable activities are skipped. An interrupted run is completed by the next one, so its payloads
    must still be in `landing`.
    """
    payloads = {
        kind: read_payloads(spark, landing, kind, whole_files) for kind in PAYLOAD_KINDS
    }
    channels = payloads["activity_channels"]
    registry = SessionRegistry(spark, output)
    events_dir = Folder(spark, events_folder(output))
    commits_dir = Folder(spark, f"{events_dir.path}/_commits")

    def run_load(label: str) -> None:
        recordings = join_start_time(channels, latest_headers(payloads["activities"]))
        sessions = registry.enrol(
            recordings, payloads["places"], payloads["place_counters"], label
        )
        session_channels = select_usable_channels(channels).join(
            sessions.drop("place", "session_no"), "activity_id"
        )
        events = build_recording_events(
            session_channels,
            build_daily_conditions(payloads["weather_days"], payloads["air_days"]),
        )
        # Routing streams from this directory, so files stay in hidden staging until the commit marker is written.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        event_lines(events, current_timestamp()).write.text(
            f"{events_dir.path}/{staging_dir}"
        )
        commits_dir.write_text(label, staging_dir)
        events_dir.move_files(staging_dir, label)
        _log.info(
            "Wrote %d bytes of events to %s/%s.",
            events_dir.size(label),
            events_dir.path,
            label,
        )

    load_number = 1 + sum(
        name.startswith(_LOAD) for name in {*commits_dir.names(), *events_dir.names()}
    )
    if commits_dir.has(previous_label := f"{_LOAD}{load_number - 1}"):
        events_dir.move_files(commits_dir.read_text(previous_label), previous_label)
    if registry.sessions.has(pending_label := f"{_LOAD}{load_number}"):
        if (
            not registry.sessions.read_load(pending_label)
            .join(channels, "activity_id", "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"The last ingestion into {output} was interrupted, and {landing} lacks its activities."
            )
        run_load(pending_label)
        load_number += 1
    run_load(f"{_LOAD}{load_number}")


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Read all ingested events."""
    return spark.read.schema(to_ddl(WIRE_EVENT_SCHEMA)).json(
        events_folder(output), recursiveFileLookup=True
    )
