"""Data drift from chained windowed aggregations, emitting each tick once when it closes.

Rows are counted per pane and feature value, the panes are summed into each tick's sliding window,
and each window is reduced to one metric per feature. The state store holds only open panes and
ticks, and stored rows are never reread.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.functions.clock import event_sort_key, shift_timestamp
from shortlist.operators import drift
from shortlist.operators.drift import DriftSettings
from shortlist.period import ALL_TIME, Period, Periods
from shortlist.sources.inputs import PREDICTIONS
from shortlist.sources.table import Table
from shortlist.streaming import watermark


class DataDriftMonitor:
    """Appends each tick's data drift to ``metrics`` once event time is ``grace`` past it.

    ``set_aside`` records the ID and timestamp of each late, duplicate or future-dated row. These
    rows do not change emitted ticks, but :meth:`settled` accounts for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        predictions_path: str,
        output: str,
        settings: DriftSettings = DriftSettings(),
        grace: timedelta = watermark.GRACE_PERIOD,
    ) -> None:
        self.spark = spark
        self.predictions_path = predictions_path
        self.output = output
        self.settings = settings
        self.grace = grace
        self.metrics = Table(spark, f"{output}/metrics", "tick")
        self.set_aside = Table(spark, f"{output}/set_aside", "ts")

    def start(
        self,
        every: timedelta | None = None,
        max_files: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over the prediction log files."""
        predictions = PREDICTIONS.stream(self.spark, self.predictions_path, max_files)
        events = predictions.select("id", "ts")
        tick_metrics = self._closing_ticks(
            self._in_panes(drift.observe(predictions, self.settings))
        )
        return watermark.start(
            tick_metrics,
            events,
            self._in_panes(events),
            self._store,
            self.output,
            every,
            partitions,
        )

    def settled(self) -> DataFrame:
        """Return data drift for the entire log, reconciled to match the batch job.

        Only ticks that are still open or near a ``set_aside`` row are recomputed from the log.
        """
        emitted_metrics = self.metrics.read()
        emitted_period = Period.spanning(emitted_metrics, "tick")
        open_period = (
            Period(start=emitted_period.end)
            if emitted_period.overlaps(ALL_TIME)
            else ALL_TIME
        )
        stale_periods = Periods.around(self.set_aside.read(), "ts").widened(
            after=self.settings.reach
        )
        tick_periods = Periods([open_period, *stale_periods.parts])

        predictions = PREDICTIONS.read(
            self.spark, self.predictions_path, self.settings.inputs_of(tick_periods)
        )
        observations = drift.observe(predictions, self.settings).dropDuplicates(["id"])
        recomputed_metrics = drift.compute_tick_metrics(
            drift.count_feature_values(observations, self.settings), self.settings
        )
        return emitted_metrics.filter(~tick_periods.holds("tick")).union(
            recomputed_metrics.filter(tick_periods.holds("tick"))
        )

    def _in_panes(self, rows: DataFrame) -> DataFrame:
        # A single future timestamp would advance the watermark and make all real traffic late.
        valid_df = rows.filter(
            F.col("ts") <= shift_timestamp(F.current_timestamp(), self.grace)
        )
        return watermark.add_tumbling_window(valid_df, self.settings.pane, self.grace)

    def _closing_ticks(self, observations: DataFrame) -> DataFrame:
        settings = self.settings
        panes = (
            observations.select("id", "ts", "window", "features")
            .dropDuplicates(["id", "window"])
            .select("*", F.explode("features").alias("feature", "value"))
            .groupBy("window", "feature", "value")
            .agg(
                F.count("*").alias("rows"),
                F.min(event_sort_key("ts", "id")).alias("first_seen"),
            )
        )
        tick_panes = panes.withColumn("pane", F.col("window.start")).select(
            watermark.sliding_window(settings.reach, settings.recent).alias("tick"),
            "pane",
            "feature",
            "value",
            "rows",
            "first_seen",
        )
        window_counts = drift.with_window_counts(
            tick_panes, F.col("tick.end"), settings
        )
        return drift.compute_window_metrics(window_counts, settings).withColumn(
            "tick", F.col("tick.end")
        )

    def _store(self, closed_ticks: DataFrame, dropped_rows: DataFrame) -> None:
        for table, df, keys in (
            (self.set_aside, dropped_rows, ["id"]),
            (self.metrics, closed_ticks, ["tick", "metric_name"]),
        ):
            if not (table.exists() and df.isEmpty()):
                table.append_unseen(df, keys)
