"""Revising and append-only monitors that maintain the drift table from a prediction stream."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators import drift
from shortlist.operators.drift import DriftSettings
from shortlist.period import MICROSECOND, Period, Periods, round_down
from shortlist.session import materialize
from shortlist.sources.inputs import FEEDBACK
from shortlist.sources.table import Table
from shortlist.streaming import runner
from shortlist.streaming.ledger import EventLedger
from shortlist.streaming.watermark import GRACE_PERIOD

_MAX_OUTLIER_FRACTION = 0.1


class RevisingDriftMonitor:
    """Keeps ``metrics`` equal to the batch result by recomputing ticks affected by late rows."""

    def __init__(
        self,
        spark: SparkSession,
        feedback_path: str,
        output: str,
        settings: DriftSettings = DriftSettings(),
    ) -> None:
        self.spark = spark
        self.feedback_path = feedback_path
        self.output = output
        self.settings = settings
        self.metrics = Table(spark, f"{output}/metrics", "tick")
        self._observed = Table(spark, f"{output}/observed", "ts", hourly=True)
        self._panes = Table(spark, f"{output}/panes", "pane", hourly=True)

    def start(
        self, predictions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the streaming query over prediction log rows."""
        return runner.start(predictions, self.process, self.output, every)

    def process(self, batch: DataFrame) -> None:
        """Add a micro-batch to the pane counts and recompute the affected ticks.

        Outcomes can change after a row is logged, so confusion counts are recomputed rather than
        accumulated, including for the tick that has just closed.
        """
        settings = self.settings
        observations = _deduplicate_and_decode(batch, settings)
        ledger = EventLedger(self._observed, ["id"], self._panes, drift.add_up)
        ledger.post(
            observations,
            lambda new_rows, _: drift.count_feature_values(new_rows, settings),
        )

        batch_periods = Periods.around(observations, "ts")
        tick_periods = batch_periods.widened(
            settings.recent + settings.label_delay, settings.reach
        )
        input_periods = settings.inputs_of(tick_periods)
        feedback = FEEDBACK.read(self.spark, self.feedback_path, input_periods)
        confusion_counts = drift.count_on_time_confusion_cells(
            self._observed.read(input_periods), feedback, settings
        )
        counts = self._panes.read(input_periods).union(confusion_counts)
        self.metrics.replace_period(
            drift.compute_tick_metrics(counts, settings), tick_periods
        )


class AppendOnlyDriftMonitor:
    """Appends each tick to ``metrics`` once, when it closes, and never revises it.

    A tick closes once event time is ``grace`` past it. After a gap longer than the baseline window,
    rows advance event time only if there are several and they make up a tenth of a batch, so
    outliers with future timestamps do not close ticks. Call :meth:`close` when traffic ends.

    A row that arrives after its tick has closed is available from :meth:`late_rows` and still
    counts toward the baselines of open ticks. Spark's built-in watermark would silently drop it.
    """

    def __init__(
        self,
        spark: SparkSession,
        feedback_path: str,
        output: str,
        settings: DriftSettings = DriftSettings(),
        grace: timedelta = GRACE_PERIOD,
    ) -> None:
        self.spark = spark
        self.feedback_path = feedback_path
        self.output = output
        self.settings = settings
        self.wait = grace + settings.label_delay
        self.metrics = Table(spark, f"{output}/metrics", "tick")
        self._observed = Table(spark, f"{output}/observed", "ts", hourly=True)

    def start(
        self, predictions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the streaming query over prediction log rows."""
        return runner.start(predictions, self.process, self.output, every)

    def late_rows(self) -> DataFrame:
        """Return the log rows that arrived after their tick had closed."""
        return self._observed.read().filter("late").drop("late")

    def process(self, batch: DataFrame) -> None:
        """Store a micro-batch of log rows and emit the ticks that it closes."""
        observations = _deduplicate_and_decode(batch, self.settings)
        is_late = ~Period(start=self._last_closed()).holds("ts")
        self._observed.append_unseen(observations.withColumn("late", is_late), ["id"])
        if max_event_time := self._traffic_reached(observations):
            self.close(min(max_event_time, datetime.now(UTC)) - self.wait)

    def close(self, cutoff: datetime | None = None) -> None:
        """Emit the open ticks up to and including ``cutoff``, which defaults to now.

        Do not call this directly while the stream is running.
        """
        last_closed = self._last_closed()
        cutoff_tick = round_down(cutoff or datetime.now(UTC), self.settings.recent)
        if self._observed.exists() and (
            last_closed is None or cutoff_tick > last_closed
        ):
            tick_period = Period(
                last_closed and last_closed + MICROSECOND, cutoff_tick + MICROSECOND
            )
            self.metrics.append(
                self._metrics(tick_period), last_closed=cutoff_tick.isoformat()
            )

    def _last_closed(self) -> datetime | None:
        last_closed_iso = self.metrics.manifest().marks.get("last_closed")
        return last_closed_iso and datetime.fromisoformat(last_closed_iso)

    def _traffic_reached(self, batch: DataFrame) -> datetime | None:
        """Return the max event time of the last contiguous, non-outlier range of stored rows."""
        (percentile_micros,) = batch.agg(
            F.percentile_approx(F.unix_micros("ts"), 1 - _MAX_OUTLIER_FRACTION)
        ).first()
        trusted_period = Period(
            end=Period.through(percentile_micros, percentile_micros).end
        )
        max_gap = self.settings.baseline
        stored_df = self._observed.read(
            Period(start=self._last_closed()).widened(before=max_gap)
        )
        for period in reversed(Periods.around(stored_df, "ts", bridged=max_gap).parts):
            if (
                period.overlaps(trusted_period)
                and period.start < period.end - MICROSECOND
            ):
                return period.end - MICROSECOND
        return None

    def _metrics(self, tick_period: Period) -> DataFrame:
        input_period = self.settings.inputs_of(tick_period)
        observations = self._observed.read(input_period)
        feedback = FEEDBACK.read(self.spark, self.feedback_path, input_period)
        confusion_counts = drift.count_on_time_confusion_cells(
            observations, feedback, self.settings
        )
        counts = drift.count_feature_values(observations, self.settings).union(
            confusion_counts
        )
        return drift.compute_tick_metrics(counts, self.settings).filter(
            tick_period.holds("tick")
        )


def _deduplicate_and_decode(batch: DataFrame, settings: DriftSettings) -> DataFrame:
    """Decode a batch's payloads and deduplicate by ``id``, since log compaction redelivers rows."""
    return materialize(drift.observe(batch, settings).dropDuplicates(["id"]))
