"""Tests for stateful streaming queries: output, state eviction and late data handling."""

from datetime import UTC, datetime

import pytest

from shortlist.operators import drift, telemetry
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS, TELEMETRY
from shortlist.streaming import telemetry as streaming_telemetry
from shortlist.streaming.concept_drift import ConceptDriftMonitor
from shortlist.streaming.data_drift import DataDriftMonitor
from shortlist.streaming.runner import count_state_rows
from shortlist.streaming.telemetry import TotalsMonitor
from tests.helpers import assert_same_rows, at, create_df, interrupted_at, collect_rows
from tests.traffic import call, event, prediction


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that appends rows to an input table and returns the table's path."""

    def append_rows(table, *rows):
        path = str(tmp_path / table.name)
        create_df(spark, table.schema, rows).coalesce(1).write.mode("append").parquet(
            path
        )
        return path

    return append_rows


def run_until_caught_up(monitor, *streams):
    query = monitor.start(*streams, partitions=2)
    query.awaitTermination()
    return query


def test_data_drift_matches_batch_evicts_closed_ticks_and_quarantines_late_rows(
    spark, store, tmp_path
):
    def compute_batch_drift(rows):
        settings = monitor.settings
        observed_df = drift.observe(
            create_df(spark, PREDICTIONS.schema, rows), settings
        )
        return drift.compute_tick_metrics(
            drift.count_feature_values(observed_df, settings), settings
        )

    on_time_rows = [prediction(n, at(n), local=str(n * n % 7 % 2)) for n in range(280)]
    monitor = DataDriftMonitor(
        spark, store(PREDICTIONS, *on_time_rows[:70]), str(tmp_path / "drift")
    )
    initial_state_size = count_state_rows(run_until_caught_up(monitor))

    late_row = prediction(900, at(12), local="late")
    future_row = prediction(901, datetime(2200, 1, 1, tzinfo=UTC))
    store(PREDICTIONS, *on_time_rows[69:], late_row, future_row)
    with interrupted_at("metrics"):
        run_until_caught_up(monitor)
    assert 0 < count_state_rows(run_until_caught_up(monitor)) <= initial_state_size

    batch_df = compute_batch_drift(on_time_rows)
    assert_same_rows(monitor.metrics.read(), batch_df.filter(batch_df.tick <= at(275)))
    assert collect_rows(monitor.set_aside.read().select("id")) == [
        (69,),
        (900,),
        (901,),
    ]
    assert_same_rows(
        monitor.settled(), compute_batch_drift([*on_time_rows, late_row, future_row])
    )


def test_concept_drift_joins_feedback_to_predictions_and_revises_ticks_for_late_rows(
    spark, store, tmp_path, monkeypatch
):
    def read_first_tick():
        ticks_df = monitor.ticks.read().select(
            "tick", "predictions", "answered", "labelled", "f1"
        )
        return [row[1:] for row in collect_rows(ticks_df) if row[0] == at(0)]

    log_path = store(PREDICTIONS, prediction(1, at(-9)), prediction(2, at(-4), 0.9))
    feedback_path = store(FEEDBACK, call(1, at(-1), False, "B"))
    monitor = ConceptDriftMonitor(
        spark, log_path, feedback_path, str(tmp_path / "quality")
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            monitor, "_stored", lambda times: pytest.fail("The inputs were read again")
        )
        run_until_caught_up(monitor)
        store(PREDICTIONS, prediction(3, at(-3), 0.1, True, "B"), prediction(4, at(60)))
        store(
            FEEDBACK,
            call(2, at(-2), True),
            call(3, at(0), False),
            call(4, at(60), True, "C"),
        )
        with interrupted_at("ticks"):
            run_until_caught_up(monitor)
        query = run_until_caught_up(monitor)
    assert read_first_tick() == [(2, 2, 2, 1.0)]
    state_sizes = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_sizes["symmetricHashJoin"] == 0
    assert (
        count_state_rows(query) == 6
    ), "only the two events of the open window are still in the state"

    store(PREDICTIONS, prediction(5, at(-3), 0.2), prediction(6, at(66)))
    run_until_caught_up(monitor)
    assert read_first_tick() == [
        (3, 2, 2, None)
    ], "the late prediction has taken the call over"
    monitor.flush()
    assert collect_rows(monitor.ticks.read().select("tick")) == [(at(0),), (at(70),)]


def test_hot_join_key_does_not_inflate_join_state(spark, store, tmp_path):
    predictions = [prediction(n, at(-5, 2 * n), 0.9) for n in range(3000)]
    feedback = [call(n, at(-5, 2 * n + 1), n % 4 == 0) for n in range(0, 3000, 2)]
    log_path = store(
        PREDICTIONS, *predictions, prediction(-1, at(-6)), prediction(-2, at(60))
    )
    feedback_path = store(FEEDBACK, *feedback, call(-1, at(60), True, "B"))
    monitor = ConceptDriftMonitor(
        spark, log_path, feedback_path, str(tmp_path / "quality")
    )
    batches = run_until_caught_up(monitor).recentProgress

    expected_metrics = 0.5, 0.5, 1.0, 2 / 3, 0.47 - 2 / 3
    assert_same_rows(
        monitor.ticks.read(), [(at(0), 3000, 1500, 1500, *expected_metrics)]
    )
    states = [state for batch in batches for state in batch.stateOperators]
    assert (
        sum(s.numRowsUpdated for s in states if s.operatorName == "symmetricHashJoin")
        <= 3
    )


def test_totals_match_batch_across_restarts_failures_and_redelivery(
    spark, store, tmp_path, monkeypatch
):
    def latency_event(event_id, value):
        return event(event_id, at(-event_id * 9999), "latency", value, kind="histogram")

    def restart_and_verify(*events):
        monitor = TotalsMonitor(spark, str(tmp_path / "totals"), bounds)
        query = run_until_caught_up(
            monitor, TELEMETRY.stream(spark, store(TELEMETRY, *events))
        )
        batch_df = telemetry.compute_lifetime_totals(
            TELEMETRY.read(spark, store(TELEMETRY)), bounds
        )
        assert_same_rows(
            monitor.totals(), telemetry.to_exposition_rows(batch_df, bounds)
        )
        return monitor, query

    monkeypatch.setattr(streaming_telemetry, "_APPENDS_PER_MERGE", 2)
    bounds = [0.5, 2]
    first_batch = [
        event(1, at(0), "checks", 7.0),
        latency_event(2, 0.5),
        latency_event(3, None),
    ]
    restart_and_verify(*first_batch)
    with interrupted_at("updates"):
        restart_and_verify(*first_batch, latency_event(4, -1.0))
    monitor, query = restart_and_verify(
        *first_batch, latency_event(5, 9.0), event(6, at(-99_999), "checks")
    )

    assert collect_rows(
        monitor.totals().select("metric", "le", "events", "total_sum")
    ) == [
        ("checks", "", 2, None),
        ("latency", "+Inf", 3, 8.5),
        ("latency", "0.5", 2, 8.5),
        ("latency", "2.0", 2, 8.5),
    ]
    assert (
        count_state_rows(query) == 5 + 2
    ), "a key per counted event, and a row per series"
    assert all(
        "rocksdbSstFileSize" in s.customMetrics
        for s in query.lastProgress.stateOperators
    )
    with pytest.raises(ValueError, match="other bounds"):
        TotalsMonitor(spark, monitor.output, [1])
