"""Test that a scoring micro-batch scans its sessions once and reuses the result in every step that needs it."""

import pytest
from pyspark.sql import DataFrame

from stridelake import rules
from stridelake.operators.fatigue import NO_MODEL
from stridelake.scratch import cached
from stridelake.sources.history import HistoryTable
from stridelake.streaming import scoring
from stridelake.streaming.feeds import scored_feed
from stridelake.streaming.runtime import run
from tests.building import make_message, make_point_message, publish
from tests.comparing import assert_rows, get_physical_plan
from tests.counting import rows_read


@pytest.fixture
def score(strained, deployment, tmp_path):
    def score_batch(*messages: dict) -> None:
        run(
            scoring.start_scoring(
                publish(tmp_path, *messages).stream(strained), NO_MODEL, deployment
            )
        )

    return score_batch


def test_feed_reads_stored_points_once(strained, deployment, score):
    with rows_read(strained, "history") as read_count:
        score(*(make_point_message(n, n, session_id=str(n % 50)) for n in range(200)))
    assert scored_feed(strained, deployment.output).read().count() == 200
    assert read_count.value == 200


def test_feed_salts_hot_session_and_keeps_latest_points(
    strained, deployment, score, monkeypatch
):
    original_newest_points = scoring.newest_points
    plans = []

    def spy_newest_points(points: DataFrame, **kwargs: object) -> DataFrame:
        plans.append(
            get_physical_plan(feed := original_newest_points(points, **kwargs))
        )
        return feed

    monkeypatch.setattr(scoring, "newest_points", spy_newest_points)
    score(
        *(make_point_message(n, -n) for n in range(1_200)),
        make_point_message(2_000, 0, session_id="b"),
    )
    feed = scored_feed(strained, deployment.output).read()
    assert_rows(feed.select("point_id"), [(n,) for n in (*range(1_000), 2_000)])
    assert "pmod(hash(point_id" in plans[0]


def test_stored_conditions_are_read_once_for_mixed_batch(strained, deployment, score):
    score(
        *(
            make_message(n, rules.AIR_TOPIC, session_id=session_id, aqi=n)
            for n, session_id in enumerate(["a", "b", None], 1)
        )
    )
    points = [
        make_point_message(n, 0, session_id=session_id)
        for n, session_id in ((4, "a"), (4, "a"), (5, None), (6, "new"))
    ]
    incomplete_points = [
        make_point_message(7, 0, timestamp=""),
        make_message(8, rules.POINT_TOPIC),
    ]
    with rows_read(strained, "session_conditions") as read_count:
        score(
            *points,
            *incomplete_points,
            make_message(9, rules.WEATHER_TOPIC, session_id="a", temperature=30),
        )
    history = HistoryTable(strained, deployment.output).read()
    assert_rows(
        history.select("point_id", "aqi"), [(4, 1), (4, 1), (5, 50), (6, 50), (7, 1)]
    )
    assert_rows(
        scored_feed(strained, deployment.output).read().select("point_id"),
        [(4,), (4,), (6,)],
    )
    conditions = scoring.session_conditions(strained, deployment.output).read()
    assert_rows(conditions, [("a", 30.0, None, 1), ("b", None, None, 2)])
    assert read_count.value == 2


def test_small_cached_shuffle_is_coalesced_to_one_partition_and_unpersisted(spark):
    with cached(spark.range(100).selectExpr("id % 10").distinct()) as df:
        assert df.count() == 10 and df.rdd.getNumPartitions() == 1
    assert not df.storageLevel.useMemory
