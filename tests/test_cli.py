"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import shlex
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stridelake import cli, commands, rules
from stridelake.jobs.training import train
from stridelake.plans.index import get_public_functions
from stridelake.scratch import new_scratch_path
from stridelake.sources.tables import read_table
from stridelake.sources.training_file import write_training_csv
from tests.building import (
    write_input_file,
    write_payloads,
    write_activities,
    make_message,
    make_point,
    make_point_message,
    publish,
    iso_timestamp_at,
)
from tests.comparing import assert_rows

RUN_ONCE_ARGS = "--output {home}/output --progress {home}/progress --once"
TOPICS_AND_MODEL_ARGS = "--topics {home}/topics --model {home}/model"


class Shell:
    """Runs CLI commands, replacing `{home}` with the base directory."""

    def __init__(self, spark: SparkSession, home: Path):
        self.spark = spark
        self.home = home

    def run(self, command: str) -> None:
        cli.execute(
            self.spark, cli.parse_arguments(shlex.split(command.format(home=self.home)))
        )

    def result(self, command: str) -> DataFrame:
        result_path = new_scratch_path(self.spark, "result")
        self.run(f"{command} --save {result_path}")
        return self.spark.read.parquet(result_path)


@pytest.fixture
def shell(spark: SparkSession, tmp_path: Path) -> Shell:
    return Shell(spark, tmp_path)


@pytest.fixture(scope="module")
def after_live(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Shell:
    """Return a CLI runner after passing two activities through `ingest`, `route` and `live`, without a model."""
    shell = Shell(spark, tmp_path_factory.mktemp("home"))
    write_activities(shell.home / "landing", 1, 2)
    shell.run("ingest --landing {home}/landing --output {home}/output")
    shell.run(
        "route --events {home}/output/events --topics {home}/topics --progress {home}/progress --once"
    )
    shell.run(f"live {TOPICS_AND_MODEL_ARGS} {RUN_ONCE_ARGS}")
    return shell


@pytest.mark.parametrize(
    ("view", "rows"),
    {
        "scored_messages": 24,
        "tracking": 24,
        "metrics": 24,
        "efficiency": 4,
        "panels": 76,
        "current_run": 12,
        "conditions": 3,
        "runners": 2,
        "fired_alerts": 0,
        "firing_alerts": 0,
        "session_picker": 2,
        "trend": 1,
        "headlines": 4,
    }.items(),
)
def test_views_read_live_application_output(after_live, view, rows):
    assert after_live.result(f"show {view} --output {{home}}/output").count() == rows


def test_streaming_query_outputs_reconcile(after_live):
    reconciliation_df = after_live.result("show reconciliation --output {home}/output")
    assert_rows(
        reconciliation_df,
        [
            (f"corsa_lido_{activity_id}", 12, 100.0, 12, 2, 31.5, 50.0, 50)
            for activity_id in (1, 2)
        ],
    )


def test_old_runs_appear_only_within_lookback_window(after_live):
    assert after_live.result("show heart_rates --output {home}/output").isEmpty()
    assert after_live.result("find-sessions --output {home}/output").isEmpty()
    sessions_df = after_live.result(
        "find-sessions --output {home}/output --days 36500 --session-id corsa_lido_2"
    )
    assert_rows(sessions_df.select("document_id"), [("session_summary_corsa_lido_2",)])


def test_score_command_shares_checkpoint_with_live_application(after_live):
    after_live.run(f"score {TOPICS_AND_MODEL_ARGS} {RUN_ONCE_ARGS}")
    assert (
        after_live.result("show scored_messages --output {home}/output").count() == 24
    )


@pytest.mark.parametrize(
    ("command", "view", "rows"),
    [
        ("score-shared --model {home}/model", "tracking", 24),
        ("log-revisions", "revisions", 4),
        ("tail", "tailed", 0),
    ],
)
def test_additional_topic_consumers(after_live, shell, command, view, rows):
    shell.run(f"{command} --topics {after_live.home}/topics {RUN_ONCE_ARGS}")
    assert shell.result(f"show {view} --output {{home}}/output").count() == rows


def test_ingest_to_history_loads_payloads_incrementally(shell):
    for activity_id, heart_rate in ((1, 100), (2, 150)):
        write_activities(shell.home / "landing", activity_id, heart_rate=heart_rate)
        path_args = (
            "--landing {home}/landing --output {home}/out --progress {home}/done"
        )
        sessions_df = shell.result(
            f"ingest-to-history {path_args} --scorer elevation-rule"
        )
    metrics_df = sessions_df.select(
        "session_id", "scored_points", "flagged_points", "max_temperature"
    )
    assert_rows(
        metrics_df, [("corsa_lido_1", 12, 0, 31.5), ("corsa_lido_2", 12, 12, 31.5)]
    )
    for view in ("fired_alerts", "live_alerts"):
        assert_rows(
            shell.result(f"show {view} --output {{home}}/out").select("flagged_points"),
            [(10,)],
        )


def send(shell: Shell, *events: dict, then: str) -> None:
    write_payloads(shell.home, events=list(events))
    shell.run(
        "route --events {home}/events --topics {home}/topics --progress {home}/progress --once"
    )
    shell.run(f"{then} {TOPICS_AND_MODEL_ARGS} {RUN_ONCE_ARGS}")


def make_run_event(session_id: str, second: int) -> dict:
    metadata = {
        "stream_type": "run",
        "session_id": session_id,
        "event_no": second,
        "time": iso_timestamp_at(second),
    }
    return metadata | {"lat": 37.5, "lon": 15.0, "hr": 150}


def make_weather_event(session_id: str, second: int, temperature: float) -> dict:
    return {
        "stream_type": "weather",
        "session_id": session_id,
        "time": iso_timestamp_at(second),
        "temp": temperature,
    }


def test_backfill_after_duplicate_events_adds_no_rows_and_flags_no_fallback_points(
    shell,
):
    send(
        shell,
        *(
            make_run_event(session_id, second)
            for session_id in "aab"
            for second in (1, 2)
        ),
        then="score",
    )
    send(shell, make_weather_event("a", 2, 30), then="score")
    assert shell.result("backfill --output {home}/output").count() == 2
    history_df = shell.result("show scored_messages --output {home}/output")
    assert history_df.select("message_id").distinct().count() == 6
    scores_df = history_df.groupBy(
        "session_id", "temperature", "expected_hr", "fatigue_alert"
    ).count()
    assert_rows(
        scores_df,
        [
            ("a", 20.0, 150.0, False, 2),
            ("a", 30.0, 150.0, False, 2),
            ("b", 20.0, 150.0, False, 2),
        ],
    )


def test_backfill_and_rescore_preserve_shared_conditions(spark, shell, awkward_folder):
    send(shell, make_weather_event("a", 0, 30), then="score-shared")
    send(
        shell,
        make_run_event("a", 1),
        make_run_event("silent", 1),
        make_run_event("late", 1),
        then="score-shared",
    )
    send(shell, make_weather_event("late", 0, 12), then="score-shared")
    train(
        read_table(spark, awkward_folder, "historical_runs"), str(shell.home / "model")
    )
    for command in ("backfill", "rescore --model {home}/model"):
        shell.run(f"{command} --output {{home}}/output")
        history_df = shell.result("show scored_messages --output {home}/output")
        assert_rows(
            history_df.select("session_id", "temperature"),
            [("a", 30.0), ("silent", 30.0), ("late", 12.0)],
        )


def test_repair_resends_and_quarantines_idempotently(shell):
    repairable_message = make_message(
        2,
        rules.POINT_TOPIC,
        session_id="a",
        lat="37.5",
        lon=15,
        hr=150.9,
        time="soon",
        lap=3,
    )
    topics = publish(
        shell.home,
        make_point_message(1, 0),
        repairable_message,
        unrepairable_message := make_point_message(3, 0, heart_rate="n/a"),
    )
    for _ in range(2):
        shell.run(
            f"repair --topics {topics.path} --resend-to {{home}}/topics {RUN_ONCE_ARGS}"
        )
    quarantined_df = shell.result("show quarantined --output {home}/output")
    assert_rows(
        quarantined_df.select("message_id", "value", "reason"),
        [(3, unrepairable_message["value"], "no_heart_rate")],
    )
    shell.run(f"score {TOPICS_AND_MODEL_ARGS} {RUN_ONCE_ARGS}")
    scored_df = shell.result("show scored_messages --output {home}/output")
    assert_rows(
        scored_df.select("message_id", "latitude", "heart_rate"), [(2, 37.5, 150)]
    )
    with pytest.raises(ValueError, match="one writer"):
        shell.run(
            f"repair --topics {topics.path} --resend-to {topics.path} {RUN_ONCE_ARGS}"
        )


def test_history_views_filter_by_session_and_time_range(shell):
    runs = [("a", 0, 100), ("b", 60, 170), ("c", 40 * 86_400, 120)]
    points = [
        make_point_message(second, second, session_id=session_id, heart_rate=heart_rate)
        for session_id, second, heart_rate in runs
    ]
    shell.run(
        f"live --topics {publish(shell.home, *points).path} --model {{home}}/model {RUN_ONCE_ARGS}"
    )

    def query_view(view: str, filter_args: str, *columns: str) -> DataFrame:
        return shell.result(
            f"show {view} --output {{home}}/output {filter_args}"
        ).select(*columns)

    assert_rows(
        query_view("trend", "--session-id b", "sessions", "mean_hr"), [(1, 170.0)]
    )
    time_range_args = f"--since 2025-01-15 --until {iso_timestamp_at(0)}"
    assert_rows(
        query_view("trend", time_range_args, "sessions", "mean_hr"),
        [(0, None), (1, 100.0)],
    )
    headlines_df = query_view(
        "headlines", "--session-id b --until 2025-03-02", "measure", "headline", "band"
    )
    assert_rows(
        headlines_df, [("avg_hr", 170.0, "red"), ("avg_cadence", 160.0, "yellow")] * 2
    )
    panel_df = query_view(
        "history_panel", "--since 2025-03-01", "mean_hr", "headline_hr"
    )
    assert_rows(panel_df, [(135.0, 127.5), (120.0, 127.5)])
    with pytest.raises(ValueError, match="takes no session"):
        query_view("tracking", "--session-id b")
    assert_rows(
        shell.result("compact --output {home}/output").select("points", "files_after"),
        [(2, 1), (1, 1)],
    )


def test_train_validate_and_rescore(spark, shell, sample_folder, capsys):
    write_training_csv(
        read_table(spark, sample_folder, "historical_runs"), str(shell.home / "runs")
    )
    shell.run("train --training-file {home}/runs --model {home}/model")
    rmse = dict(shell.result("validate --model {home}/model").collect())["rmse"]
    shell.run(
        f"load-archive --tables {sample_folder} --label archive --output {{home}}/output --scorer elevation-rule"
    )
    shell.run("rescore --output {home}/output --model {home}/model")
    history_df = shell.result("show scored_messages --output {home}/output")
    assert_rows(history_df.select("fatigue_threshold").distinct(), [(round(rmse, 2),)])
    assert shell.result("backfill --output {home}/output").isEmpty()

    shell.run("retrain --output {home}/output --model {home}/model")
    assert "fatigue_threshold" in capsys.readouterr().out
    shell.run("list-unused --stored {home}/model")
    assert capsys.readouterr().out.startswith(f"{shell.home}/model/release/1-")


def test_table_job_commands(shell):
    write_input_file(
        shell.home,
        "run_points",
        [make_point(1, 0), make_point(2, 0), make_point(3, 1, heart_rate=None)],
    )
    assert shell.result("report clean_points --tables {home}").count() == 2
    assert (
        shell.result(
            f"follow unique_points --tables {shell.home} {RUN_ONCE_ARGS}"
        ).count()
        == 2
    )
    summaries_df = shell.result(
        "merge-summaries --tables {home} --label today --output {home}/output"
    )
    assert_rows(summaries_df.select("session_id", "points_count"), [("a", 3)])


def test_update_catalog(shell):
    write_activities(shell.home, 1, 2)
    assert (
        shell.result("update-catalog --landing {home} --output {home}/output").count()
        == 2
    )


@pytest.mark.parametrize("command", get_public_functions(commands).values())
def test_command_help_includes_docstring(command: Callable, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_arguments([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in capsys.readouterr().out


@pytest.mark.parametrize(
    "line", ["", "ingest --landing somewhere", "report no_such_plan --tables somewhere"]
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
