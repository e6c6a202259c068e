"""Tests that ML jobs are accurate on held-out data and do not leak future data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_table, row_multiset, expected
from tripline import jobs
from tripline.functions.times import timestamp_lit, utc
from tripline.operators.records import read_records
from tripline.plans.learning.forecast import forecast_day
from tripline.plans.learning.incidents import score_incident_minutes, warn_of_incidents
from tripline.plans.learning.levels import LevelModel
from tripline.plans.learning.templates import assign_templates, learn_templates
from tripline.sources.datasets import LOG_COLUMNS, read_table


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_log_level_inference_beats_majority_class_baseline(spark, data_dir, given_dir):
    records = expected("topic_records", data_dir).to_pandas().dropna(subset="message")
    predictions = jobs.infer_log_levels(spark, data_dir).toArrow().to_pandas()
    merged = records.merge(predictions, on="msg_id", validate="1:1")
    assert len(merged) == len(records) == len(predictions)
    assert merged.predicted_level.isin(["INFO", "WARNING", "ERROR"]).all()
    assert merged.groupby("message").predicted_level.nunique().max() == 1
    labelled = merged.dropna(subset="logged_level")
    assert labelled.equals(
        merged[merged.log_level.str.upper().isin(["INFO", "WARNING", "ERROR"])]
    )
    if data_dir == given_dir:
        baseline_errors = len(labelled) - labelled.logged_level.value_counts().max()
        assert (
            labelled.logged_level != labelled.predicted_level
        ).sum() <= baseline_errors / 3


@pytest.mark.parametrize(
    "examples, level", [([], "INFO"), ([("warning", "disk full")], "WARNING")]
)
def test_level_model_handles_minimal_training_data(spark, examples, level):
    model = LevelModel.learn(
        spark.createDataFrame(examples, "log_level string, message string")
    )
    df = spark.createDataFrame([("",), ("never seen",)], "message string")
    assert row_multiset(model.predict(df).select("predicted_level")) == {(level,): 2}


@pytest.mark.parametrize(
    "job, columns, least_area",
    [
        (
            jobs.incident_minute_scores,
            ["arrival_minute", "records", "in_incident"],
            0.9,
        ),
        (jobs.incident_early_warning, ["arrival_minute", "incident_ahead"], 0.85),
    ],
)
def test_incident_scores_meet_minimum_auc(
    spark, data_dir, given_dir, job, columns, least_area
):
    result = job(spark, data_dir).toArrow()
    labels = expected("labelled_minutes", data_dir).select(columns)
    assert_same_table(result.drop_columns("score"), labels)
    scored = result.to_pandas()
    assert scored.score.between(0, 1).all()
    if data_dir == given_dir:
        assert area_under_curve(scored.score, scored[columns[-1]]) >= least_area


@pytest.mark.parametrize("score", [score_incident_minutes, warn_of_incidents])
def test_scores_ignore_future_records_and_incidents(spark, given_dir, score):
    history, incidents = (
        read_table(spark, given_dir, name) for name in ("all_logs", "incidents")
    )
    records = read_records(spark, given_dir)
    cutoff = utc("2025-06-09")
    noon = timestamp_lit(utc("2025-06-10 12:00"))
    with_future_df = score(history, incidents, records, cutoff).where(
        F.col("arrival_minute") < noon
    )
    without_future_df = score(
        history.where(F.col("log_ts") < timestamp_lit(cutoff)).repartition(3),
        incidents.where(F.col("opened_at") < timestamp_lit(cutoff)),
        records.where(F.col("arrived_at") < noon),
        cutoff,
    )
    columns = ["arrival_minute", "score"]
    assert row_multiset(without_future_df.select(columns)) == row_multiset(
        with_future_df.select(columns)
    )


def test_forecast_beats_mean_baseline_without_leakage(spark, data_dir, given_dir):
    day = utc("2025-06-08")
    logs = read_table(spark, data_dir, "all_logs")
    hourly_counts = Counter(
        (time - day) // timedelta(hours=1)
        for level, _, _, time in row_multiset(logs).elements()
        if time and (level or "").upper() == "INFO"
    )
    rows = sorted(row_multiset(jobs.forecast_hourly_volume(spark, data_dir)).elements())
    assert [row[:2] for row in rows] == [
        (day + timedelta(hours=h), hourly_counts[h]) for h in range(24)
    ]
    history_only_rows = sorted(
        row_multiset(
            forecast_day(logs.where(F.col("log_ts") < timestamp_lit(day)), day)
        )
    )
    assert [row[2] for row in rows] == [
        row[2] for row in history_only_rows if row[2] >= 0
    ]
    if data_dir == given_dir:
        baseline = sum(hourly_counts[h] for h in range(-144, 0)) / 144
        absolute_error = sum(abs(actual - forecast) for _, actual, forecast in rows)
        assert absolute_error <= 0.7 * sum(
            abs(actual - baseline) for _, actual, _ in rows
        )


def test_forecast_learns_daily_seasonality_from_full_history(spark):
    # Two rows per hour from 08:00 to 18:00, on five days over a month before the forecast day.
    day = utc("2025-06-08")
    times = [
        day + timedelta(days=-days_ago, hours=h)
        for days_ago in range(40, 45)
        for h in range(8, 18)
    ]
    rows = [("INFO", time) for time in [*times, *times, utc("1970-01-01")]]
    logs = spark.createDataFrame(rows, "log_level string, log_ts timestamp")
    forecasts = [
        forecast for _, _, forecast in sorted(row_multiset(forecast_day(logs, day)))
    ]
    assert forecasts == [0] * 8 + [2] * 10 + [0] * 6


def test_suggests_known_causes_for_new_incidents(spark, given_dir, odd_dir):
    incidents = read_table(spark, given_dir, "incidents")
    is_new = F.col("opened_at") >= timestamp_lit(utc("2025-06-09"))
    known_causes = {
        cause for (cause,) in row_multiset(incidents.where(~is_new).select("cause"))
    } - {None}
    suggestions = list(
        row_multiset(jobs.suggest_incident_causes(spark, given_dir)).elements()
    )
    assert Counter(row[:2] for row in suggestions) == row_multiset(
        incidents.where(is_new)["incident_id", "cause"]
    )
    assert {suggested for *_, suggested in suggestions} <= known_causes
    assert (
        np.mean(
            [
                cause == suggested
                for _, cause, suggested in suggestions
                if cause in known_causes
            ]
        )
        >= 0.8
    )
    assert {
        row[2] for row in row_multiset(jobs.suggest_incident_causes(spark, odd_dir))
    } == {None}


def test_traffic_clusters_are_deterministic_and_compact(spark, data_dir):
    windows = jobs.cluster_traffic_windows(spark, data_dir)
    assert_matches_sql(windows.drop("state_id"), "window_shares", data_dir)
    result = row_multiset(windows)
    assert result == row_multiset(jobs.cluster_traffic_windows(spark, data_dir))
    points = np.array([row[1:5] for row in result])
    labels = np.array([row[5] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_templates_mask_variable_tokens(spark):
    services = ["basket", "catalog", "coupon", "mailer", "größe"]
    expected_templates = {
        f"Queue of {name} holds {len(name)}": "Queue of <*> holds <*>"
        for name in services
    }
    expected_templates |= {
        f"Bad token in /{name}/{name}.cfg": "Bad token in /<*>/<*>.cfg"
        for name in services
    }
    for depth in (1, 3_000):
        frames = "".join(f"\n  at {services[n % 5]}.run({n})" for n in range(depth))
        expected_templates[f"Crashed{frames}\nCaused by disk"] = (
            "Crashed\n  at <*>.run(<*>)\nCaused by disk"
        )
    expected_templates |= {
        "Upload 3fa9 lost": "Upload <*> lost",
        "Upload face lost": "Upload <*> lost",
        "User 1 viewed it": "User <*> viewed it",
        "User 2 bought it": "User <*> bought it",
        "": "",
    } | {name: name for name in services}
    logs = spark.createDataFrame(
        [(text,) for text in [*expected_templates, *expected_templates, None]],
        "message string",
    )
    result_df = assign_templates(logs, learn_templates(logs)).select(
        "message", "template"
    )
    assert row_multiset(result_df) == dict.fromkeys(expected_templates.items(), 2)


def test_every_stored_message_matches_its_template(spark, given_dir):
    result_df = jobs.mine_message_templates(spark, given_dir)
    logs = read_table(spark, given_dir, "all_logs").dropna(subset="message")
    assert row_multiset(result_df.select(*LOG_COLUMNS)) == row_multiset(logs)
    pairs = row_multiset(result_df.select("message", "template"))
    assert len({template for _, template in pairs}) < len(pairs) / 50
    for message, template in pairs:
        line_regex = "|".join(
            re.escape(line).replace(r"<\*>", r"\S+") for line in template.split("\n")
        )
        assert all(re.fullmatch(line_regex, line) for line in message.split("\n"))
