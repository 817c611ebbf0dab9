"""Model quality and concept drift per tick, from a stream-stream join of predictions and feedback.

On-time feedback falls in the same window as its prediction, so the join is bounded by that window
and Spark evicts the state of both sides when it closes. Each side is pre-aggregated to one small
row per pair and window, so the join is one-to-one however often a pair is scored or gets feedback.

Two cases are instead recomputed from the stored inputs in the same micro-batch: a closed window
that receives a late row, and a *contested* pair, meaning one rescored after receiving feedback.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.domain import PAIR_KEY_COLUMNS
from shortlist.functions.clock import bucket_start, event_sort_key
from shortlist.operators.drift import DriftSettings, apply_on_time_feedback
from shortlist.operators.joins import lookup_join
from shortlist.operators.tick_quality import (
    add_up,
    confusion_cell_flags,
    compute_quality_panes,
    compute_tick_quality,
)
from shortlist.period import MICROSECOND, Period, Periods, TimeRanges, parse_instant
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS
from shortlist.sources.table import Table
from shortlist.streaming import watermark

_SCORED_COLUMNS = ("ts", "predicted_probability", "actual_outcome")


class ConceptDriftMonitor:
    """Writes each tick to ``ticks`` once event time on both streams is ``grace`` past it.

    Late rows trigger recomputation of the affected ticks, so the output is independent of arrival
    order. While either stream is idle, ticks stay open and their state is retained; use
    :meth:`flush` to write their partial results.
    """

    def __init__(
        self,
        spark: SparkSession,
        predictions_path: str,
        feedback_path: str,
        output: str,
        settings: DriftSettings = DriftSettings(),
        grace: timedelta = watermark.GRACE_PERIOD,
    ) -> None:
        if settings.label_delay:
            raise ValueError(
                "The join ends with each window, so it cannot wait for delayed labels"
            )
        self.spark = spark
        self.predictions_path = predictions_path
        self.feedback_path = feedback_path
        self.output = output
        self.settings = settings
        self.grace = grace
        self.ticks = Table(spark, f"{output}/ticks", "tick")
        self._panes = Table(spark, f"{output}/panes", "pane")

    def start(
        self,
        every: timedelta | None = None,
        max_files: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over the prediction and feedback files."""
        predictions = PREDICTIONS.stream(self.spark, self.predictions_path, max_files)
        predictions = predictions.select("id", *PAIR_KEY_COLUMNS, *_SCORED_COLUMNS)
        feedback = FEEDBACK.stream(self.spark, self.feedback_path, max_files).dropna()
        feedback = feedback.withColumnsRenamed(
            {"feedback_id": "id", "feedback_ts": "ts"}
        )
        events = predictions.selectExpr("false AS is_call", "id", "ts")
        events = events.union(feedback.selectExpr("true", "id", "ts"))
        panes = self._closing_panes(
            self._in_windows(predictions), self._in_windows(feedback)
        )
        return watermark.start(
            panes,
            events,
            self._in_windows(events),
            self._store,
            self.output,
            every,
            partitions,
        )

    def flush(self) -> None:
        """Write partial results for open ticks, which the stream later overwrites.

        Do not call this while the stream is running.
        """
        closed_until = self._panes.manifest().marks.get("closed_until")
        open_periods = Periods(
            [Period(start=closed_until and parse_instant(closed_until))]
        )
        self._replace(
            compute_quality_panes(*self._stored(open_periods), self.settings),
            open_periods,
        )

    def _in_windows(self, events: DataFrame) -> DataFrame:
        return watermark.add_tumbling_window(events, self.settings.recent, self.grace)

    def _closing_panes(self, predictions: DataFrame, feedback: DataFrame) -> DataFrame:
        """Build quality panes from logged outcomes, adjusted by feedback on uncontested pairs."""
        sort_key = event_sort_key("ts", "id")
        latest_predictions = predictions.groupBy("window", *PAIR_KEY_COLUMNS).agg(
            F.min("ts").alias("first_scored"),
            *[F.max_by(c, sort_key).alias(c) for c in _SCORED_COLUMNS],
        )
        latest_feedback = feedback.groupBy("window", *PAIR_KEY_COLUMNS).agg(
            F.min("ts").alias("first_call"),
            F.max("ts").alias("last_call"),
            F.max_by("was_hired", sort_key).alias("was_hired"),
        )
        joined = latest_predictions.join(
            latest_feedback, ["window", *PAIR_KEY_COLUMNS]
        ).filter("first_scored <= last_call")
        contested_key = F.when(
            F.col("first_call") < F.col("ts"), F.struct(*PAIR_KEY_COLUMNS)
        ).alias("contested")
        feedback_deltas = joined.select("window", contested_key, *self._answer_counts())

        count_columns = [F.lit(1).alias("predictions"), F.lit(0).alias("answered")]
        count_columns += [
            flag.alias(c)
            for c, flag in confusion_cell_flags("actual_outcome", self.settings).items()
        ]
        logged_counts = predictions.dropDuplicates(["id", "window"]).select(
            "window", self._pane(), *count_columns
        )
        combined = feedback_deltas.unionByName(logged_counts, allowMissingColumns=True)
        panes = add_up(combined, "window", "pane", "contested")
        return panes.withColumn("window", F.col("window.start"))

    def _answer_counts(self) -> list[Column]:
        """Return the count deltas that ``was_hired`` applies to its prediction's pane."""
        new_flags, old_flags = (
            confusion_cell_flags(name, self.settings)
            for name in ("was_hired", "actual_outcome")
        )
        deltas = [(new_flags[cell] - old_flags[cell]).alias(cell) for cell in new_flags]
        return [
            self._pane(),
            F.lit(0).alias("predictions"),
            F.lit(1).alias("answered"),
            *deltas,
        ]

    def _store(self, closed_panes: DataFrame, dropped_rows: DataFrame) -> None:
        closed_periods = self._times_of(closed_panes)
        revised_periods = self._times_of(
            dropped_rows.withColumn("window", self._window("ts"))
        )
        if not closed_periods.parts and not revised_periods.parts:
            return
        panes = closed_panes.filter("contested IS NULL").drop("window", "contested")
        contested_pairs = closed_panes.filter("contested IS NOT NULL").select(
            "window", "contested.*"
        )
        if (contested_periods := self._times_of(contested_pairs)).parts:
            panes = panes.unionByName(
                self._answers_of(contested_pairs, contested_periods)
            )
        if revised_periods.parts:
            recomputed_panes = compute_quality_panes(
                *self._stored(revised_periods), self.settings
            )
            panes = panes.filter(~revised_periods.holds("pane")).unionByName(
                recomputed_panes
            )
        marks = {
            "closed_until": str(period.end) for period in closed_periods.parts[-1:]
        }
        self._replace(
            add_up(panes, "pane"),
            Periods(closed_periods.parts + revised_periods.parts),
            **marks,
        )

    def _answers_of(self, pairs: DataFrame, periods: Periods) -> DataFrame:
        """Compute count deltas for the given pairs and windows by replaying their stored events."""
        predictions, feedback = [
            lookup_join(
                df.withColumn("window", self._window(time_column)),
                pairs,
                *pairs.columns,
                how="semi",
            )
            for df, time_column in zip(self._stored(periods), ("ts", "feedback_ts"))
        ]
        predictions = predictions.withColumn("stored", F.col("actual_outcome"))
        labeled = apply_on_time_feedback(predictions, feedback, self.settings).filter(
            "feedback_id IS NOT NULL"
        )
        outcome_columns = {
            "was_hired": F.col("actual_outcome"),
            "actual_outcome": F.col("stored"),
        }
        return labeled.withColumns(outcome_columns).select(*self._answer_counts())

    def _replace(self, panes: DataFrame, periods: Periods, **marks) -> None:
        """Overwrite the panes of whole windows, then recompute the ticks that depend on them."""
        self._panes.replace_period(panes, periods, **marks)
        tick_periods = periods.widened(after=self.settings.reach)
        input_panes = self._panes.read(self.settings.inputs_of(tick_periods))
        self.ticks.replace_period(
            compute_tick_quality(input_panes, self.settings), tick_periods
        )

    def _stored(self, periods: TimeRanges) -> tuple[DataFrame, DataFrame]:
        predictions = PREDICTIONS.read(
            self.spark, self.predictions_path, periods
        ).dropDuplicates(["id"])
        return predictions, FEEDBACK.read(self.spark, self.feedback_path, periods)

    def _times_of(self, rows: DataFrame) -> Periods:
        """Return window-aligned time ranges covering every ``window`` in ``rows``."""
        return Periods.around(rows, "window").widened(
            after=self.settings.recent - MICROSECOND
        )

    def _window(self, time_column: str) -> Column:
        return bucket_start(time_column, self.settings.recent)

    def _pane(self) -> Column:
        return bucket_start("ts", self.settings.pane).alias("pane")
