"""End-to-end tests for the CLI commands, chained as an operator would run them."""

from __future__ import annotations

import shlex
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, row_multiset, expected, to_tuples
from tripline import jobs
from tripline.cli import main
from tripline.sources.datasets import LOG_COLUMNS
from tripline.sources.table import UNTIMED, open_table
from tripline.streaming.monitor import (
    ProducerMonitor,
    TrailingMonitor,
    TransitionMonitor,
)
from tripline.streaming.patterns import NewTemplates
from tripline.streaming.timeouts import ErrorBursts

TOPIC_ARGS = "--source {data}/log_topic.parquet --progress {here}/progress"


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    """Provide a function that runs a CLI command and returns its stdout lines.

    `{here}` expands to the test's temporary directory and `{data}` to the input directory.
    """

    def run_command(command: str) -> list[str]:
        main([arg.format(here=tmp_path, data=odd_dir) for arg in shlex.split(command)])
        return capsys.readouterr().out.splitlines()

    return run_command


def list_partition_dates(store: Path) -> set[str]:
    return {
        file.parents[1].name.partition("=")[2]
        for file in store.glob("log_date=*/*/*.parquet")
    }


def test_expire_reports_unreclaimed_space_for_store_from_another_run(
    spark, run, tmp_path, odd_dir
):
    run("load --logs {data}/all_logs.parquet --store {here}")
    (report,) = run("expire --store {here} --now 2025-06-09T06:00")
    retained_df = spark.read.parquet(str(tmp_path)).select(*LOG_COLUMNS)
    assert_matches_sql(retained_df, "retention_cleanup", odd_dir)
    assert list_partition_dates(tmp_path) == {"2025-06-08", "2025-06-09", UNTIMED}
    size, directory = report.split("\t")
    assert (
        int(size)
        >= sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))
        > 0
    )


def test_commands_that_depend_on_arrival_order(spark, run, tmp_path, odd_dir):
    run("load --logs {data}/all_logs.parquet --store {here}/store")
    run(
        f"watch new-templates {TOPIC_ARGS} --output {{here}}/new --learn-from {{here}}/store"
    )
    new_templates_df = NewTemplates(spark, str(tmp_path / "new")).read()
    assert_matches_sql(new_templates_df, "stream_new_templates", odd_dir)
    output_lines = run(
        "monitor-reads --source {data}/log_reads.parquet --progress {here}/p --output {here}/reads"
        " --console"
    )
    outcomes = expected("lagging_partition_alerts", odd_dir)["outcome"].to_pylist()
    assert (
        sum(line.startswith("ALERT!") for line in output_lines)
        == outcomes.count("alert")
        > 100
    )
    run("tidy {here}/reads/alerts {here}/reads/late --now 2030-01-01")
    assert open_table(spark, str(tmp_path / "reads" / "late")).read().isEmpty()


def test_transcript_prints_all_lines(run, odd_dir):
    input_args = (
        "--captured {data}/log_topic.parquet --events {data}/app_events.parquet"
    )
    lines = sorted(to_tuples(expected("console_transcript", odd_dir)))
    expected_lines = [" ".join(filter(None, line[2:])) for line in lines]
    assert run(f"transcript {input_args} --output {{here}} --console") == expected_lines


@pytest.mark.parametrize(
    "command, job, sql",
    [
        ("monitor", TrailingMonitor, "trailing_alert_monitor"),
        ("monitor --grace 600", TrailingMonitor, "trailing_alert_monitor"),
        ("monitor-producers", ProducerMonitor, "stream_producer_alerts"),
        ("monitor-transitions", TransitionMonitor, "stream_alert_transitions"),
        (
            "monitor-patterns --bursts --rules {data}/pattern_rules.parquet",
            lambda spark, path: open_table(spark, f"{path}/alerts"),
            "stream_pattern_bursts",
        ),
        ("watch error-bursts", ErrorBursts, "stream_error_bursts"),
    ],
)
def test_streaming_commands_match_reference_sql(
    spark, run, tmp_path, odd_dir, command, job, sql
):
    run(f"{command} {TOPIC_ARGS} --output {{here}}/out")
    assert_matches_sql(job(spark, str(tmp_path / "out")).read(), sql, odd_dir)


def test_runs_jobs_by_name(spark, run, tmp_path, odd_dir):
    run("run offset_gaps --data {data} --save {here}/gaps")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), "offset_gaps", odd_dir
    )
    assert "ERROR" in "".join(run("run recent_errors --data {data}"))
    assert "ERROR" not in "".join(
        run("run recent_errors --data {data} --as-of 2030-01-01")
    )


def test_compacts_reads_and_expires_alert_table(spark, run, tmp_path, odd_dir):
    run(f"monitor-producers {TOPIC_ARGS} --output {{here}}")
    run("compact {here}/alerts")
    run("show {here}/alerts --save {here}/copy")
    alerts = spark.read.parquet(str(tmp_path / "copy"))
    assert_matches_sql(alerts, "stream_producer_alerts", odd_dir)
    run("expire-days {here}/alerts --now 2025-06-12T03:00")
    retained_rows = row_multiset(ProducerMonitor(spark, str(tmp_path)).read())
    assert retained_rows == row_multiset(
        alerts.where("arrived_at >= TIMESTAMP '2025-06-11 00:00:00Z'")
    )
    assert 0 < len(retained_rows) < alerts.count()


def test_saved_model_predictions_match_freshly_trained_model(
    spark, run, tmp_path, odd_dir
):
    run("load --logs {data}/all_logs.parquet --store {here}/store")
    training_args = (
        "--store {here}/store --tickets {data}/incidents.parquet --now 2025-06-09"
    )
    for model_type, job, columns in [
        ("levels", jobs.infer_log_levels, ["msg_id", "predicted_level"]),
        ("incidents", jobs.incident_minute_scores, ["minute", "score"]),
        ("early-warning", jobs.incident_early_warning, ["minute", "score"]),
    ]:
        model_args = f"{model_type} --model {{here}}/{model_type}"
        result_path = str(tmp_path / f"{model_type}-result")
        run(f"train {model_args} {training_args}")
        run(
            f"predict {model_args} --captured {{data}}/log_topic.parquet --save {result_path}"
        )
        expected_df = job(spark, odd_dir).withColumnRenamed("arrival_minute", "minute")
        assert row_multiset(
            spark.read.parquet(result_path).select(columns)
        ) == row_multiset(expected_df.select(columns))
    run(
        f"monitor-incidents {TOPIC_ARGS} --model {{here}}/incidents --output {{here}}/live"
    )
    run("show {here}/live/scores --save {here}/live-result")
    streaming_path, batch_path = (
        str(tmp_path / f"{name}-result") for name in ("live", "incidents")
    )
    assert row_multiset(spark.read.parquet(streaming_path)) == row_multiset(
        spark.read.parquet(batch_path)
    )


def test_jobs_run_on_captured_topic_and_live_store(spark, run, tmp_path, odd_dir):
    run(f"capture {TOPIC_ARGS} --output {{here}}/log_topic.parquet")
    run("load --logs {data}/all_logs.parquet --store {here}/all_logs")
    run("run window_surprise_scores --data {here} --save {here}/scores")
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert_matches_sql(scores, "window_surprise_scores", odd_dir)


def test_stream_deletes_only_its_own_expired_files(spark, run, tmp_path):
    run("load --logs {data}/all_logs.parquet --store {here}/store")
    preexisting_files = {
        file.parts[-3:] for file in tmp_path.glob("store/**/*.parquet")
    }
    run(
        f"process {TOPIC_ARGS} --store {{here}}/store --output {{here}}/batches --keep 24"
    )
    assert list_partition_dates(tmp_path / "store") == {UNTIMED}
    assert preexisting_files < {
        file.parts[-3:] for file in tmp_path.glob("store/**/*.parquet")
    }
    assert preexisting_files > {
        file.parts[-3:] for file in tmp_path.glob("store/_retired/**/*.parquet")
    }
