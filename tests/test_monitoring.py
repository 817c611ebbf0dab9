"""Tests for the drift table and dashboard: hand-computed metrics, reruns and incremental runs."""

from datetime import timedelta

import pytest

from shortlist.operators.drift import DriftSettings, is_quality_metric
from shortlist.period import Period
from shortlist.plans.monitor import DriftMonitor, MonitorReport, refresh_dashboard
from shortlist.queries import drift_sql, telemetry_sql
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS, TELEMETRY
from tests.awkward_data import BURST_TIMES
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    interrupted_at,
    collect_rows,
    run_sql,
)
from tests.traffic import call, prediction


@pytest.fixture
def monitor_of(spark, tmp_path):
    def build(predictions, calls=(), **settings):
        paths = str(tmp_path / "predictions"), str(tmp_path / "feedback")
        create_df(spark, PREDICTIONS.schema, predictions).write.mode("append").parquet(
            paths[0]
        )
        create_df(spark, FEEDBACK.schema, calls).write.mode("append").parquet(paths[1])
        return DriftMonitor(
            spark, *paths, str(tmp_path / "drift"), DriftSettings(**settings)
        )

    return build


def metrics_at(monitor, tick):
    return {
        name: value
        for ts, name, value, _ in collect_rows(monitor.metrics.read())
        if ts == tick
    }


def test_single_tick_matches_hand_computed_metrics(monitor_of):
    monitor = monitor_of(
        [
            prediction(
                5, at(-15), 0.8, True, nivel_profissional="Sênior", cv_completo="PYTHON"
            ),
            prediction(1, at(-9), 0.2, False, nivel_profissional="Júnior"),
            prediction(2, at(-5), 0.7, True, nivel_profissional="Sênior", local="Sul"),
            prediction(3, at(-2), 0.3, False, nivel_profissional="Pleno", local="Sul"),
            prediction(4, at(0), 0.9, False),
        ]
    )
    assert monitor.run() == MonitorReport(evaluated=3, skipped=3)

    metrics = metrics_at(monitor, at(0))
    assert len(metrics) == 15
    assert (
        metrics["data_drift_nivel_profissional"] == 0
    ), "a tie goes to the value seen first"
    assert metrics["data_drift_local"] == 1
    assert metrics["data_drift_skill_python"] == 0.5
    assert metrics["model_f1_score"] == 1
    assert metrics["concept_drift_f1_drop"] == pytest.approx(-0.53)
    skipped = monitor.windows.read().filter("NOT evaluated").select("tick")
    assert collect_rows(skipped) == [(at(-10),), (at(10),), (at(15),)]


def test_windows_keywords_and_label_delay_are_configurable(monitor_of):
    monitor = monitor_of(
        [
            prediction(1, at(-25, -1), cv_completo="go"),
            prediction(2, at(-25)),
            prediction(3, at(-10), 0.6, cv_completo="Go"),
            prediction(4, at(-1), 0.6, applicant="B"),
        ],
        [
            call(1, at(59), True),
            call(2, at(59), False, "B"),
            call(3, at(60), True, "B"),
        ],
        recent=timedelta(minutes=10),
        baseline=timedelta(minutes=15),
        keywords=["Go"],
        threshold=0.5,
        baseline_f1=1.0,
        label_delay=timedelta(hours=1),
    )
    monitor.run(Period(at(0), at(1)))
    metrics = metrics_at(monitor, at(0))
    assert metrics["data_drift_skill_go"] == 0.5
    assert metrics["concept_drift_f1_drop"] == pytest.approx(1 / 3)


def test_incremental_runs_and_reruns_match_full_run(
    spark, awkward, awkward_dir, tmp_path
):
    log_path = str(tmp_path / "predictions")
    monitor = DriftMonitor(
        spark, log_path, awkward.path(FEEDBACK), str(tmp_path / "drift")
    )
    mid_tick = BURST_TIMES[1] + timedelta(minutes=2)
    for period in (Period(end=mid_tick), Period(start=mid_tick)):
        awkward.read(PREDICTIONS).filter(period.holds("ts")).write.mode(
            "append"
        ).parquet(log_path)
        monitor.catch_up()
    assert (
        monitor.catch_up().evaluated == 0
    ), "nothing has arrived, so nothing is computed again"
    monitor.run(Period(BURST_TIMES[0], mid_tick))
    assert_same_rows(
        monitor.metrics.read(), run_sql(drift_sql.MONITOR_DRIFT, awkward_dir)
    )
    assert_same_rows(
        monitor.windows.read(), run_sql(drift_sql.DRIFT_WINDOWS, awkward_dir)
    )


def test_catch_up_processes_late_predictions_and_feedback(spark, monitor_of, tmp_path):
    recent = [prediction(1, at(-6)), prediction(2, at(-4), 0.9)]
    recent += [prediction(3, at(-4), 0.1, False, "B")]
    monitor = monitor_of([prediction(0, at(-400)), *recent])
    monitor.catch_up()
    late = [prediction(10 + n, at(n - 200), local=str(n % 3)) for n in range(30)]
    monitor_of(
        [*late, prediction(50, at(-500)), prediction(51, at(90))],
        [call(1, at(-1), True)],
    )
    assert monitor.catch_up(end=at(-180)).evaluated == 2
    assert monitor.catch_up().evaluated == 4

    full = DriftMonitor(
        spark, monitor.predictions_path, monitor.feedback_path, f"{tmp_path}/full"
    )
    full.run()
    assert metrics_at(full, at(0))["model_f1_score"] == 1
    assert_same_rows(monitor.metrics.read(), full.metrics.read())
    assert_same_rows(monitor.windows.read(), full.windows.read())


def test_files_from_failed_catch_up_are_processed_on_retry(monitor_of):
    monitor = monitor_of(
        [prediction(1, at(-6)), prediction(2, at(-4)), prediction(3, at(90))]
    )
    monitor.catch_up()
    monitor_of([prediction(4, at(-3), local="Sul")])
    with interrupted_at("metrics"):
        monitor.catch_up()
    monitor.catch_up()
    assert metrics_at(monitor, at(0))["data_drift_local"] == 0.5


def test_restate_inserts_and_deletes_only_quality_metrics(monitor_of):
    monitor = monitor_of(
        [
            prediction(1, at(-6)),
            prediction(2, at(-2), 0.9, True),
            prediction(3, at(-1), 0.9, False, "B"),
            prediction(4, at(1), 0.9, True, "C"),
            prediction(5, at(2), 0.9, None, "D"),
        ],
        [call(1, at(90), True, "B"), call(2, at(90), False, "D")],
    )
    monitor.run()
    before = monitor.metrics.read()
    with interrupted_at("metrics"):
        monitor.restate()
    assert_same_rows(monitor.metrics.read(), before)

    action_counts = monitor.restate().groupBy("tick", "action").count()
    assert collect_rows(action_counts) == [
        (at(0), "deleted", 5),
        (at(5), "inserted", 5),
    ]
    after = monitor.metrics.read()
    assert_same_rows(
        after.filter(~is_quality_metric()), before.filter(~is_quality_metric())
    )
    assert collect_rows(monitor.restate().groupBy("tick", "action").count()) == [
        (at(5), "kept", 5)
    ]


def test_dashboard_refreshed_in_overlapping_periods_matches_full_run(
    spark, awkward, awkward_dir, tmp_path
):
    gap_ts = BURST_TIMES[1] + timedelta(hours=3)
    for period in (
        Period(start=gap_ts),
        Period(end=gap_ts),
        Period(BURST_TIMES[1], BURST_TIMES[2]),
    ):
        table = refresh_dashboard(spark, awkward.path(TELEMETRY), str(tmp_path), period)
    assert_same_rows(
        table.read(), run_sql(telemetry_sql.SERVICE_DASHBOARD, awkward_dir)
    )
