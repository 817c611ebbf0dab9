"""Maintain the drift table and the service dashboard, processing any range of ticks in one batch."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.clock import FIVE_MINUTES
from shortlist.operators import drift, telemetry
from shortlist.operators.drift import DriftSettings
from shortlist.operators.feedback import with_final_outcomes
from shortlist.period import (
    ALL_TIME,
    MICROSECOND,
    Period,
    Periods,
    TimeRanges,
    parse_instant,
)
from shortlist.session import materialize
from shortlist.sources.files import Folder, VersionedFolder
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS, TELEMETRY
from shortlist.sources.table import Table
from shortlist.streaming import runner

logger = logging.getLogger(__name__)

_PENDING_TICKS_FILE = "due.json"


@dataclass(frozen=True)
class MonitorReport:
    """Counts of the ticks a run evaluated and of those it skipped because a window was empty."""

    evaluated: int
    skipped: int


class DriftMonitor:
    """Maintains ``metrics``, plus ``windows`` with the window sizes of every tick, skipped or not.

    ``predictions_path`` contains predictions as originally logged, without later feedback.
    """

    def __init__(
        self,
        spark: SparkSession,
        predictions_path: str,
        feedback_path: str,
        output: str,
        settings: DriftSettings = DriftSettings(),
    ) -> None:
        self.spark = spark
        self.predictions_path = predictions_path
        self.feedback_path = feedback_path
        self.output = output
        self.settings = settings
        self.metrics = Table(spark, f"{output}/metrics", "tick")
        self.windows = Table(spark, f"{output}/windows", "tick")
        self._notes = VersionedFolder(Folder(spark, f"{output}/due"))

    def run(self, ticks: Period = ALL_TIME) -> MonitorReport:
        """Compute the ticks in a period, overwriting any stored results for them."""
        return self._run(ticks, span=ticks)

    def catch_up(self, end: datetime | None = None) -> MonitorReport:
        """Compute missing ticks and recompute those affected by new files, however late they arrive.

        The result matches a full run. Ticks at or after ``end`` are deferred to a later catch-up.
        Spark's file source discovers the new files, and only their timestamps are read from it.
        """
        prediction_times = PREDICTIONS.stream(self.spark, self.predictions_path).select(
            "ts"
        )
        feedback_times = FEEDBACK.stream(self.spark, self.feedback_path).select(
            "feedback_ts"
        )
        query = runner.start(
            prediction_times.union(feedback_times),
            self._note_arrivals,
            self._notes.folder.path,
        )
        query.awaitTermination()

        stored_span = ALL_TIME
        missing_periods = [ALL_TIME]
        if self.windows.manifest().folders:
            stored_span = Period.spanning(self.windows.read(), "tick")
            missing_periods = [
                Period(end=stored_span.start),
                Period(start=stored_span.end),
            ]
        ticks = Periods(self._due() + missing_periods)
        report = self._run(ticks.within(Period(end=end)), span=stored_span)

        self._set_due(ticks.within(Period(start=end)).parts if end else [])
        return report

    def restate(self, ticks: Period = ALL_TIME) -> DataFrame:
        """Recompute the quality metrics of stored ticks with all feedback and return the changes."""
        input_period = Period(ticks.widened(before=self.settings.reach).start)
        log = PREDICTIONS.read(self.spark, self.predictions_path, input_period)
        log_with_outcomes = with_final_outcomes(
            log, FEEDBACK.read(self.spark, self.feedback_path, input_period)
        )
        stored_metrics = self.metrics.read(ticks)
        quality = drift.compute_tick_metrics(
            drift.count_confusion_cells(log_with_outcomes, self.settings), self.settings
        )
        quality = materialize(quality.join(stored_metrics, "tick", "left_semi"))
        self.metrics.replace_period(
            quality.union(stored_metrics.filter(~drift.is_quality_metric())), ticks
        )
        return drift.diff_metrics(
            stored_metrics.filter(drift.is_quality_metric()), quality
        )

    def _note_arrivals(self, event_times: DataFrame) -> None:
        ticks = Periods.around(event_times, "ts").widened(
            self.settings.label_delay, self.settings.reach
        )
        self._set_due(Periods(self._due() + ticks.parts).parts)

    def _due(self) -> list[Period]:
        """Return the tick ranges that are pending recomputation."""
        state_folder = self._notes.current()
        spans = (
            state_folder.read_json(_PENDING_TICKS_FILE)["ticks"] if state_folder else []
        )
        return [
            Period(*[bound and parse_instant(bound) for bound in span])
            for span in spans
        ]

    def _set_due(self, ticks: Sequence[Period]) -> None:
        spans = [
            [bound and str(bound) for bound in astuple(period)] for period in ticks
        ]
        with self._notes.publishing() as staging_folder:
            staging_folder.write_json(_PENDING_TICKS_FILE, {"ticks": spans})

    def _run(self, ticks: TimeRanges, span: Period) -> MonitorReport:
        """Recompute ``ticks``. Those in ``span`` count as skipped even outside the log's range."""
        input_ranges = self.settings.inputs_of(ticks)
        log = PREDICTIONS.read(self.spark, self.predictions_path, input_ranges)
        feedback = FEEDBACK.read(self.spark, self.feedback_path, input_ranges)
        counts = materialize(drift.compute_pane_counts(log, feedback, self.settings))
        self.windows.replace_period(
            drift.compute_window_sizes(counts, self.settings, span), ticks
        )
        self.metrics.replace_period(
            drift.compute_tick_metrics(counts, self.settings), ticks
        )

        tick_counts = dict(
            self.windows.read(ticks).groupBy("evaluated").count().collect()
        )
        report = MonitorReport(
            evaluated=tick_counts.get(True, 0), skipped=tick_counts.get(False, 0)
        )
        logger.info("Monitored drift into %s: %s", self.metrics.path, report)
        return report


def refresh_dashboard(
    spark: SparkSession, telemetry_path: str, output: str, ticks: Period = ALL_TIME
) -> Table:
    """Compute the dashboard for a period of ticks, overwriting any stored results for them.

    Running totals come from a table of per-tick counts, so events are read only for these ticks and
    any earlier ones not yet aggregated. A late event is included once its tick is refreshed.
    """
    windows = Table(spark, f"{output}/windows", "tick")
    watermark_str = windows.manifest().marks.get("counted_until")
    watermark = watermark_str and parse_instant(watermark_str)
    refresh_period = Period(
        watermark and ticks.start and min(watermark, ticks.start), ticks.end
    )
    events = TELEMETRY.read(
        spark, telemetry_path, refresh_period.widened(before=FIVE_MINUTES)
    )
    counts = materialize(
        telemetry.aggregate_dashboard_windows(events).filter(
            refresh_period.holds("tick")
        )
    )
    # The latest tick may still receive events, so the next refresh aggregates it again.
    if ALL_TIME.overlaps(span := Period.spanning(counts, "tick")):
        latest_tick = min(span.end - MICROSECOND, datetime.now(UTC))
        watermark_str = str(max(watermark or latest_tick, latest_tick))
    windows.replace_period(counts, refresh_period, counted_until=watermark_str)

    table = Table(spark, output, "tick")
    table.replace_period(
        telemetry.build_dashboard(windows.read(Period(end=ticks.end)), ticks), ticks
    )
    return table
