"""Test the readers for landed payloads, training files and topics. The malformed files are synthetic."""

import json

import pytest

from stridelake import rules
from stridelake.sources.payloads import read_payloads
from stridelake.sources.tables import read_table
from stridelake.sources.topics import (
    KafkaTopics,
    FolderTopics,
    from_kafka_records,
    to_kafka_records,
    open_topics,
)
from stridelake.sources.training_file import read_training_csv, write_training_csv
from tests.building import (
    timestamp_at,
    make_df,
    write_payloads,
    make_point_message,
    iso_timestamp_at,
)
from tests.comparing import assert_rows, assert_results_equal


@pytest.mark.parametrize(
    "kind", ["activities", "activity_channels", "weather_days", "air_days", "places"]
)
def test_landed_payloads_round_trip(strained, awkward, awkward_folder, tmp_path, kind):
    landing_dir = write_payloads(tmp_path, **{kind: awkward[kind]})
    assert_results_equal(
        read_payloads(strained, landing_dir, kind),
        read_table(strained, awkward_folder, kind),
    )


def test_reads_paginated_headers_and_skips_error_responses(spark, tmp_path):
    folder = tmp_path / "activities"
    folder.mkdir()
    page = [
        {"id": activity_id, "fetched_at": iso_timestamp_at(0), "kudos": 3}
        for activity_id in (1, 2)
    ]
    (folder / "page.json").write_text(json.dumps(page, indent=2))
    (folder / "refused.json").write_text('{"message": "too many requests"}')
    (folder / "cut.json").write_text('[{"id": 3, "fetch')
    headers = read_payloads(spark, str(tmp_path), "activities", whole_files=True)
    assert_rows(
        headers.select("id", "fetched_at"), [(1, timestamp_at(0)), (2, timestamp_at(0))]
    )


def test_reads_ids_and_dates_from_partition_path(spark, tmp_path):
    folder = tmp_path / "air_days" / "activity_id=7" / "date=2025-03-01"
    folder.mkdir(parents=True)
    (folder / "day.json").write_text('{"hourly": {"european_aqi": [20.5, null]}}')
    assert_rows(
        read_payloads(spark, str(tmp_path), "air_days"),
        [(7, timestamp_at(0).date(), {"european_aqi": [20.5, None]})],
    )
    assert_rows(read_payloads(spark, str(tmp_path), "weather_days"), [])


def test_training_csv_round_trip(spark, sample_folder, tmp_path):
    df = read_table(spark, sample_folder, "historical_runs")
    write_training_csv(df, str(tmp_path / "rows"))
    assert_results_equal(read_training_csv(spark, str(tmp_path / "rows")), df)


def test_training_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "runs.csv"
    csv_path.write_text(
        "heart_rate,lap,aqi,humidity,temperature,distance,elevation,cadence\n150,x,40.9,n/a,NaN,,7.5,170"
    )
    df = read_training_csv(spark, str(csv_path))
    assert_rows(df.drop("row_id"), [(170, 7.5, None, None, None, 40, 150)])
    assert df.first().row_id is not None


def test_rejects_training_csv_with_missing_feature_column(spark, tmp_path):
    csv_path = tmp_path / "runs.csv"
    csv_path.write_text("heart_rate,cadence,elevation,distance,temperature,humidity\n")
    with pytest.raises(ValueError, match="no column aqi"):
        read_training_csv(spark, str(csv_path))


def test_kafka_reader_starts_at_latest_offsets_and_tolerates_data_loss():
    assert open_topics("some/folder") == FolderTopics("some/folder")
    assert open_topics("kafka://broker:9092") == KafkaTopics("broker:9092")
    options = KafkaTopics("broker:9092").reader_options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )


def test_kafka_reader_subscribes_to_given_topics_with_optional_rate_limit():
    limited_options = open_topics(
        "kafka://broker:9092", batch_limit=500
    ).reader_options([rules.AIR_TOPIC])
    assert (limited_options["subscribe"], limited_options["maxOffsetsPerTrigger"]) == (
        rules.AIR_TOPIC,
        "500",
    )
    assert "maxOffsetsPerTrigger" not in KafkaTopics("broker:9092").reader_options()


def test_kafka_records_are_keyed_by_session(spark):
    messages = make_df(
        spark,
        "topic_messages",
        [make_point_message(1, 0), make_point_message(2, 0) | {"value": b"\xff"}],
    )
    assert_rows(to_kafka_records(messages).select("key"), [("a",), (None,)])


def test_kafka_records_get_unique_ids_in_offset_order(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 10**12)
        for topic in rules.TOPICS
        for partition in (0, 1)
    ]
    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    messages = from_kafka_records(
        make_df(
            spark,
            schema,
            [
                (*position, timestamp_at(0), str(position[2]).encode())
                for position in positions
            ],
        )
    )
    offsets = {row.message_id: int(row.value) for row in messages.collect()}
    assert [offsets[message_id] for message_id in sorted(offsets)] == [
        offset for _, _, offset in positions
    ]
