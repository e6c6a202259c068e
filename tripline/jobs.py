"""Registry of lazily imported jobs. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from importlib import import_module

_JOBS_BY_MODULE = {
    "plans.alerting.batches": ["sized_batch_alerts"],
    "plans.alerting.cooldown": ["alerts_with_cooldown"],
    "plans.alerting.rules": [
        "pattern_rule_backtest",
        "rule_threshold_alerts",
        "uncovered_error_templates",
    ],
    "plans.alerting.stored": [
        "alert_top_messages",
        "error_share_alerts",
        "error_spike_scores",
        "polled_error_alerts",
        "recent_errors",
        "replay_stored_alerts",
    ],
    "plans.alerting.trailing": [
        "alert_episodes",
        "alert_setting_sweep",
        "batch_versus_trailing_alerts",
        "phantom_alerts_by_hour",
        "trailing_error_counts",
    ],
    "plans.daily.chain": ["daily_run"],
    "plans.daily.incremental": ["daily_runs_resumed"],
    "plans.diagnosis.context": [
        "error_context",
        "payment_failures_after_server_errors",
    ],
    "plans.diagnosis.incidents": [
        "incident_detection_delay",
        "incident_impact",
        "incident_signatures",
        "unticketed_alert_runs",
    ],
    "plans.diagnosis.outages": ["correlate_outages", "root_cause_ranking"],
    "plans.learning.causes": ["suggest_incident_causes"],
    "plans.learning.forecast": ["forecast_hourly_volume"],
    "plans.learning.incidents": ["incident_early_warning", "incident_minute_scores"],
    "plans.learning.levels": ["infer_log_levels"],
    "plans.learning.states": ["cluster_traffic_windows"],
    "plans.learning.surprise": ["window_surprise_scores"],
    "plans.learning.templates": ["mine_message_templates"],
    "plans.quality.consumer": ["consumer_lag_episodes"],
    "plans.quality.gaps": ["offset_gaps", "producer_silences"],
    "plans.quality.lag": [
        "approx_lag_percentiles",
        "arrival_lag_by_hour",
        "producer_clock_skew",
    ],
    "plans.quality.payloads": [
        "level_spelling_census",
        "payload_key_drift",
        "producer_resends",
        "quarantine_bad_records",
    ],
    "plans.quality.stalls": ["broker_stalls"],
    "plans.reports.messages": [
        "approx_frequent_messages",
        "search_logs",
        "stack_frame_hotspots",
        "top_error_templates",
    ],
    "plans.reports.transcript": ["console_transcript"],
    "plans.reports.volume": ["error_rate_by_minute", "log_volume_rollup"],
    "plans.shop.fields": ["extract_message_fields"],
    "plans.shop.payments": ["order_payment_outcomes", "payments_by_hour"],
    "plans.shop.shoppers": ["approx_active_users", "product_funnel", "user_sessions"],
    "plans.store.archive": ["backfill_from_archive", "repair_archive_timestamps"],
    "plans.store.layout": ["compact_store_by_day", "export_wire_files"],
    "plans.store.repeats": ["merge_redelivered_messages", "repeated_stored_rows"],
    "plans.store.retention": [
        "retention_cleanup",
        "summarize_then_expire",
        "thin_routine_logs",
    ],
    "streaming.alert_upkeep": ["compact_alert_tables"],
    "streaming.database": [
        "append_to_existing_database",
        "expire_database_rows",
        "ingest_to_database",
    ],
    "streaming.ingest": [
        "error_log_feed",
        "ingest_logs",
        "ingest_with_batch_alerts",
        "stream_drop_redeliveries",
    ],
    "streaming.monitor": [
        "lagging_partition_alerts",
        "stream_alert_transitions",
        "stream_producer_alerts",
        "trailing_alert_monitor",
    ],
    "streaming.patterns": [
        "pattern_alert_monitor",
        "stream_new_templates",
        "stream_pattern_bursts",
    ],
    "streaming.publish": ["publish_app_events"],
    "streaming.scores": ["stream_incident_scores"],
    "streaming.summaries": ["stream_hourly_upsert", "stream_window_counts"],
    "streaming.timeouts": [
        "stream_error_bursts",
        "stream_producer_silences",
        "stream_unrecovered_payments",
    ],
}
_MODULE_BY_JOB = {
    job: module for module, jobs in _JOBS_BY_MODULE.items() for job in jobs
}

__all__ = list(_MODULE_BY_JOB)


def __getattr__(name: str):
    if name not in _MODULE_BY_JOB:
        raise AttributeError(f"there is no job {name}")
    return getattr(import_module(f"tripline.{_MODULE_BY_JOB[name]}"), name)
