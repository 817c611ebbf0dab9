"""A small batch scans only the historical partitions relevant to it."""

import pytest

from shortlist.period import Period
from shortlist.plans.monitor import refresh_dashboard
from shortlist.plans.outcomes import FeedbackApplier
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS, TELEMETRY
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table
from shortlist.streaming.drift import RevisingDriftMonitor
from shortlist.streaming.quality import HourlyQualityMonitor
from shortlist.streaming.telemetry import ServiceMetricsMonitor
from tests.helpers import at, create_df, collect_rows
from tests.traffic import call, event, prediction

MINUTES_PER_DAY = 24 * 60
MONTH_OF_PREDICTIONS = [
    prediction(age, at(-age * MINUTES_PER_DAY), 0.9, None, f"A{age}")
    for age in range(30)
]


@pytest.fixture
def watch(monkeypatch):
    """Return a function that records day or hour partition scans for the given table folders."""

    def track_scans(*table_names):
        scanned, original_scan = set(), Table._scan

        def scan_spy(table, manifest, folders):
            if table.path.rpartition("/")[2] in table_names:
                scanned.update(folder.rpartition("=")[2] for folder in folders)
            return original_scan(table, manifest, folders)

        monkeypatch.setattr(Table, "_scan", scan_spy)
        return scanned

    return track_scans


@pytest.mark.parametrize("strangers", [0, 300])
def test_feedback_scans_only_partitions_with_matching_pairs(
    spark, tmp_path, watch, strangers
):
    log = PredictionLog(spark, str(tmp_path / "log"))
    log.start_from(create_df(spark, PREDICTIONS.schema, MONTH_OF_PREDICTIONS))
    applier = FeedbackApplier(spark, log, str(tmp_path))
    applier.process(create_df(spark, FEEDBACK.schema, [call(1, at(1), False, "A0")]))

    scanned = watch("predictions")
    unmatched = [call(10 + i, at(1), True, f"B{i}") for i in range(strangers)]
    applier.process(
        create_df(spark, FEEDBACK.schema, [call(2, at(1), True, "A29"), *unmatched])
    )
    assert scanned == {"2025-02-10"}
    assert collect_rows(log.read().select("id", "actual_outcome").dropna()) == [
        (0, False),
        (29, True),
    ]


def test_hourly_quality_scans_only_partitions_with_matching_pairs(
    spark, feeder, tmp_path, watch
):
    monitor = HourlyQualityMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, PREDICTIONS, FEEDBACK)
    feed(MONTH_OF_PREDICTIONS, [])

    scanned = watch("events")
    feed([], [call(1, at(1), True, "A29")])
    assert scanned == {"2025-02-10", "2025-03-11"}
    hours = monitor.hours.read().select("hour_start", "true_positives")
    assert collect_rows(hours) == [(at(-29 * MINUTES_PER_DAY), 1)]


def test_feedback_for_daily_scored_pair_scans_only_latest_partitions(
    spark, feeder, tmp_path, watch
):
    monitor = HourlyQualityMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, PREDICTIONS, FEEDBACK)
    daily_predictions = [
        prediction(age, at(-age * MINUTES_PER_DAY), 0.9) for age in range(3, 30)
    ]
    feed(
        daily_predictions,
        [call(1, at(-9 * MINUTES_PER_DAY), True), call(2, at(-MINUTES_PER_DAY), True)],
    )

    scanned = watch("events")
    feed([], [call(3, at(0), False)])
    assert scanned == {"2025-03-08", "2025-03-10", "2025-03-11"}
    hours = monitor.hours.read().select(
        "hour_start", "true_positives", "false_positives"
    )
    assert collect_rows(hours) == [
        (at(-9 * MINUTES_PER_DAY), 1, 0),
        (at(-3 * MINUTES_PER_DAY), 0, 1),
    ]


def test_late_event_does_not_rescan_intermediate_partitions(
    spark, feeder, tmp_path, watch
):
    monitor = ServiceMetricsMonitor(spark, str(tmp_path))
    feed = feeder(monitor.start, TELEMETRY)
    hourly_events = [
        event(hour, at(30 - 60 * hour), "http_requests_total") for hour in range(10)
    ]
    feed(hourly_events)

    scanned = watch("events", "minutes")
    feed([hourly_events[0], hourly_events[9] | {"event_id": 99}])
    assert scanned == {"2025-03-11T03", "2025-03-11T12"}
    request_counts = collect_rows(
        monitor.minutes.read().select("minute_start", "requests")
    )
    assert [requests for _, requests in request_counts] == [2] + [1] * 9


def test_late_prediction_recomputes_only_affected_ticks(
    spark, feeder, stored_calls, tmp_path, watch
):
    monitor = RevisingDriftMonitor(spark, stored_calls(), str(tmp_path / "drift"))
    feed = feeder(monitor.start, PREDICTIONS)
    feed([prediction(hour, at(24 - 60 * hour)) for hour in range(10)])

    scanned = watch("observed", "panes")
    feed([prediction(20, at(26)), prediction(21, at(26 - 540), local="x")])
    assert scanned == {"2025-03-11T03", "2025-03-11T12"}
    drift = (
        monitor.metrics.read()
        .filter("feature_name = 'local'")
        .select("tick", "metric_value")
    )
    assert collect_rows(drift) == [(at(30 - 540), 1), (at(30), 0)]


def test_refreshing_one_tick_skips_old_partitions(spark, tmp_path, watch):
    def success_event(event_id, ts):
        return event(event_id, ts, "successful_predictions_total")

    telemetry = Table(spark, str(tmp_path / "telemetry"), "ts")
    output = str(tmp_path / "dashboard")
    old_events = [
        success_event(1, at(-2 * MINUTES_PER_DAY)),
        success_event(2, at(-7)),
        event(3, at(-MINUTES_PER_DAY), "model_version", 2.0),
    ]
    telemetry.append(create_df(spark, TELEMETRY.schema, old_events * 2))
    refresh_dashboard(spark, telemetry.path, output)
    telemetry.append(
        create_df(
            spark, TELEMETRY.schema, [success_event(4, at(-6)), success_event(5, at(9))]
        )
    )

    scanned = watch("telemetry")
    dashboard = refresh_dashboard(spark, telemetry.path, output, Period(at(10), at(11)))
    assert scanned == {"2025-03-11"}
    metrics = dashboard.read(Period(at(10))).select(
        "model_version", "successes", "successes_per_min"
    )
    assert collect_rows(metrics) == [(2.0, 4, 1)]
