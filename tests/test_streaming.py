"""Tests for streaming queries under late data, redelivery and failures between writes."""

import os
from datetime import timedelta

from shortlist.operators.drift import DriftSettings
from shortlist.plans.monitor import DriftMonitor
from shortlist.queries import drift_sql, streams
from shortlist.queries.dataset import Dataset
from shortlist.sources.inputs import (
    FEEDBACK,
    MODEL_FEATURES,
    PREDICTIONS,
    REQUESTS,
    TELEMETRY,
)
from shortlist.sources.model_store import ModelStore
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table
from shortlist.streaming import ledger, serving
from shortlist.streaming.drift import AppendOnlyDriftMonitor, RevisingDriftMonitor
from shortlist.streaming.quality import HourlyQualityMonitor
from shortlist.streaming.replay import StreamInbox, replay
from shortlist.streaming.telemetry import GaugeMonitor, ServiceMetricsMonitor
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    interrupted_at,
    collect_rows,
    run_sql,
)
from tests.traffic import call, event, prediction, request


def test_redelivered_request_is_not_rescored_after_model_rollover(
    spark, awkward, feeder, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "m"))
    log = PredictionLog(spark, str(tmp_path / "log"))
    feed = feeder(
        lambda stream: serving.start_ranking_stream(stream, store, log, str(tmp_path)),
        REQUESTS,
    )
    requests_by_version = {
        "1.0": [request(1, "x")],
        "2.0": [request(1, "x"), request(2, "x", ts=at(-9999))],
    }
    for version, requests in requests_by_version.items():
        store.import_version(awkward.read(MODEL_FEATURES), awkward.words, version)
        store.deploy(version)
        feed(requests)
    logged_df = log.read().select("id", "request_id", "model_version")
    assert collect_rows(logged_df) == [(1, 1, "1.0"), (2, 2, "2.0")]


def test_out_of_order_feedback_does_not_overwrite_newer_outcome(
    spark, feeder, tmp_path
):
    log = PredictionLog(spark, str(tmp_path / "log"))
    log.start_from(create_df(spark, PREDICTIONS.schema, [prediction(1, at(0))]))
    output_path = str(tmp_path)
    feed = feeder(
        lambda stream: serving.start_feedback_stream(stream, log, output_path), FEEDBACK
    )
    for batch in (
        [call(1, at(9), True)],
        [call(2, at(8), False), call(1, at(9), True)],
    ):
        feed(batch)
        assert collect_rows(log.read().select("actual_outcome", "feedback_id")) == [
            (True, 1)
        ]


def test_feedback_is_reassigned_to_late_prediction_in_another_hour(
    spark, feeder, tmp_path
):
    monitor = HourlyQualityMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, PREDICTIONS, FEEDBACK)

    def read_hourly_counts():
        return collect_rows(
            monitor.hours.read().select("hour_start", "labelled", "true_positives")
        )

    feed([], [call(1, at(70), True)])
    assert read_hourly_counts() == []
    feed([prediction(1, at(0), 0.9)], [call(1, at(70), True)])
    assert read_hourly_counts() == [(at(0), 1, 1)]
    with interrupted_at("hours"):
        feed([prediction(2, at(65), 0.1)], [])
    feed()
    assert read_hourly_counts() == [(at(60), 1, 0)]


def test_revised_ticks_match_batch_after_failure(spark, feeder, stored_calls, tmp_path):
    settings = DriftSettings(label_delay=timedelta(minutes=10))
    feedback_path = stored_calls(call(1, at(7), True))
    monitor = RevisingDriftMonitor(
        spark, feedback_path, str(tmp_path / "stream"), settings
    )
    feed = feeder(monitor.start, PREDICTIONS)
    first_batch = [
        prediction(1, at(-9)),
        prediction(2, at(-2), 0.9),
        prediction(3, at(-1), 0.1, False, "B"),
    ]
    superseding_prediction = prediction(4, at(6), local="Sul")

    feed(first_batch)
    assert monitor.metrics.read().count() == 15
    with interrupted_at("metrics"):
        feed([superseding_prediction, first_batch[0]])
    feed()

    log_path = str(tmp_path / "predictions")
    create_df(
        spark, PREDICTIONS.schema, [*first_batch, superseding_prediction]
    ).write.parquet(log_path)
    batch_monitor = DriftMonitor(
        spark, log_path, feedback_path, str(tmp_path / "batch"), settings
    )
    batch_monitor.run()
    assert batch_monitor.metrics.read().count() == 20
    assert_same_rows(monitor.metrics.read(), batch_monitor.metrics.read())


def test_feedback_stored_between_batches_updates_its_tick(
    spark, feeder, stored_calls, tmp_path
):
    monitor = RevisingDriftMonitor(spark, stored_calls(), str(tmp_path / "drift"))
    feed = feeder(monitor.start, PREDICTIONS)
    feed(
        [
            prediction(1, at(-9)),
            prediction(2, at(-4), 0.9),
            prediction(3, at(-4), 0.1, None, "B"),
        ]
    )
    stored_calls(call(1, at(-2), True), call(2, at(-1), False, "B"))
    feed([prediction(4, at(1), applicant="C")])

    f1_df = monitor.metrics.read().filter("metric_name = 'model_f1_score'")
    assert collect_rows(f1_df.select("tick", "metric_value")) == [(at(0), 1)]


def test_append_only_drift_emits_ticks_once_and_quarantines_late_rows(
    spark, feeder, stored_calls, tmp_path
):
    monitor = AppendOnlyDriftMonitor(spark, stored_calls(), str(tmp_path / "drift"))
    feed = feeder(monitor.start, PREDICTIONS)

    def read_local_drift():
        metrics_df = monitor.metrics.read().filter("feature_name = 'local'")
        return collect_rows(metrics_df.select("tick", "metric_value"))

    feed([prediction(1, at(-7)), prediction(2, at(-2)), prediction(3, at(5.5))])
    assert read_local_drift() == [
        (at(0), 0)
    ], "the tick at five is still within its grace"
    late_row = prediction(4, at(-1), local="x")
    grace_period_row = prediction(5, at(4), local="x")
    with interrupted_at("metrics"):
        feed([late_row, grace_period_row, prediction(6, at(6))])
    feed()
    assert read_local_drift() == [
        (at(0), 0),
        (at(5), 2 / 3),
    ], "the late row is in the open baseline"
    assert collect_rows(monitor.late_rows().select("id")) == [(4,)]


def test_append_only_drift_tolerates_future_timestamps_and_includes_late_rows_in_baseline(
    spark, feeder, stored_calls, tmp_path
):
    monitor = AppendOnlyDriftMonitor(spark, stored_calls(), str(tmp_path / "drift"))
    feed = feeder(monitor.start, PREDICTIONS)
    feed([prediction(1, at(1)), prediction(2, at(2)), prediction(3, at(9999))])
    feed([prediction(4, at(20_000))])
    feed(
        [
            prediction(5, at(-1), local="x"),
            prediction(6, at(3), local="x"),
            prediction(7, at(4)),
        ]
    )
    assert monitor.metrics.read().isEmpty()
    monitor.close()

    assert collect_rows(monitor.late_rows().select("id")) == [(5,)]
    drift_df = (
        monitor.metrics.read()
        .filter("feature_name = 'local'")
        .select("tick", "metric_value")
    )
    assert collect_rows(drift_df) == [(at(5), 0.75)]


def test_append_only_drift_matches_batch_for_ticks_unaffected_by_late_rows(
    spark, larger_sample_dir, tmp_path
):
    dataset = Dataset(spark, larger_sample_dir)
    monitor = AppendOnlyDriftMonitor(spark, dataset.path(FEEDBACK), str(tmp_path))
    replay(monitor.start, dataset.read(PREDICTIONS), instalments=5)
    monitor.close()
    late_times = [ts for (ts,) in collect_rows(monitor.late_rows().select("ts"))]

    def collect_unaffected_ticks(metrics):
        lookback = monitor.settings.reach
        return [
            row
            for row in collect_rows(metrics)
            if not any(t < row[0] <= t + lookback for t in late_times)
        ]

    actual = collect_unaffected_ticks(monitor.metrics.read())
    assert late_times and len(actual) > 1000
    expected = collect_unaffected_ticks(
        run_sql(drift_sql.MONITOR_DRIFT, larger_sample_dir)
    )
    assert_same_rows(
        create_df(spark, monitor.metrics.read().schema.toDDL(), actual), expected
    )


def test_append_only_drift_keys_are_unique_and_subset_of_batch_keys(spark, sample_dir):
    metrics_df = streams.stream_frozen_drift_ticks(spark, sample_dir)
    feature_rows = collect_rows(metrics_df.filter("feature_name IS NOT NULL"))
    keys = [row[:2] for row in feature_rows]
    assert 0 < len(keys) == len(set(keys))
    assert set(keys) <= {
        row[:2] for row in collect_rows(run_sql(drift_sql.MONITOR_DRIFT, sample_dir))
    }


def test_events_are_counted_exactly_once_across_batches_and_failure(
    spark, feeder, tmp_path
):
    monitor = ServiceMetricsMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, TELEMETRY)
    error_event = event(1, at(0), "http_requests_total", status_code="503")
    feed([error_event, event(2, at(5000), "http_request_duration_seconds", 0.25)])
    with interrupted_at("minutes"):
        feed([error_event, event(3, at(0.5), "http_requests_total")])
    feed([])
    assert_same_rows(
        monitor.minutes.read().drop("server_errors", "durations", "seconds"),
        [
            (at(0), "api", "", 2, 2 / 60, 50.0, None),
            (at(5000), "api", "", 0, 0.0, 0.0, 0.25),
        ],
    )


def test_past_hour_partitions_are_compacted_while_streaming(
    spark, feeder, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "_MOST_FOLDERS", 2)
    monitor = ServiceMetricsMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, TELEMETRY)
    for event_ids in ((0, 1), (2, 3), (0, 2, 5)):
        feed([event(n, at(60 * (n % 2)), "http_requests_total") for n in event_ids])
    assert sorted(Table(spark, str(tmp_path / "events")).periods().values()) == [1, 3]
    request_counts_df = monitor.minutes.read().select("minute_start", "requests")
    assert collect_rows(request_counts_df) == [(at(0), 2), (at(60), 3)]


def test_gauge_values_persist_across_restarts(spark, feeder, tmp_path):
    monitor = GaugeMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, TELEMETRY)
    feed([event(5, at(0), "model_version", 2.0)])
    feed([event(4, at(0), "model_version", 1.0), event(6, at(1), "model_version")])
    assert collect_rows(monitor.gauges.read()) == [
        ("api", "a", "model_version", "", 2.0, at(0), 5)
    ]


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    inbox = tmp_path / "inbox"
    monitor = GaugeMonitor(spark, str(tmp_path / "gauges"))
    for event_id, modified_at in ((1, at(0)), (2, at(-100_000))):
        folder = inbox / f"delivery{event_id}"
        gauge_event = event(event_id, at(event_id), "model_version", float(event_id))
        create_df(spark, TELEMETRY.schema, [gauge_event]).write.parquet(str(folder))
        for file in folder.iterdir():
            os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        monitor.start(TELEMETRY.stream(spark, str(inbox))).awaitTermination()
    assert collect_rows(monitor.gauges.read().select("value")) == [(2.0,)]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    inbox = StreamInbox(spark, TELEMETRY.schema, str(tmp_path / "inbox"))
    monitor = GaugeMonitor(spark, str(tmp_path))
    inbox.deliver(create_df(spark, TELEMETRY.schema, []))
    query = monitor.start(inbox.stream(), every=timedelta(milliseconds=200))
    try:
        inbox.deliver(
            create_df(spark, TELEMETRY.schema, [event(1, at(0), "model_version", 3.0)])
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_rows(monitor.gauges.read().select("value")) == [(3.0,)]
