"""Hourly model quality from two independent streams: predictions and feedback."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.domain import BASELINE_F1, PAIR_KEY_COLUMNS, HIRE_THRESHOLD
from shortlist.functions.measures import CONFUSION_CELLS
from shortlist.operators import quality
from shortlist.operators.feedback import with_final_outcomes
from shortlist.session import materialize
from shortlist.sources.pair_index import PairIndex
from shortlist.sources.table import Table
from shortlist.streaming import runner
from shortlist.streaming.ledger import EventLedger

_EVENT_KEY = ["is_call", "id"]


class HourlyQualityMonitor:
    """Maintains hourly quality metrics in ``hours``, including late and out-of-order feedback.

    An event only affects the outcomes of its own job-applicant pair. Each batch therefore
    recomputes just those pairs, with and without the new events, and merges the delta into the
    hourly metrics. It reads only those pairs' daily partitions since their previous prediction.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = HIRE_THRESHOLD,
        baseline_f1: float = BASELINE_F1,
    ) -> None:
        self.output = output
        self.threshold = threshold
        self.baseline_f1 = baseline_f1
        self._events = Table(spark, f"{output}/events", "ts")
        self._by_pair = PairIndex(self._events, f"{output}/pair_buckets", "NOT is_call")
        self.hours = Table(spark, f"{output}/hours", "hour_start")

    def start(
        self,
        predictions_df: DataFrame,
        feedback_df: DataFrame,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start one query on the union of both streams, so that the tables have a single writer."""
        prediction_events_df = predictions_df.selectExpr(
            "false AS is_call",
            "id",
            "ts",
            *PAIR_KEY_COLUMNS,
            "predicted_probability",
            "actual_outcome",
        )
        feedback_events_df = feedback_df.dropna().selectExpr(
            "true AS is_call",
            "feedback_id AS id",
            "feedback_ts AS ts",
            *PAIR_KEY_COLUMNS,
            "was_hired",
        )
        events_df = prediction_events_df.unionByName(
            feedback_events_df, allowMissingColumns=True
        )
        return runner.start(events_df, self._process, self.output, every)

    def _process(self, batch_df: DataFrame) -> None:
        ledger = EventLedger(self._events, _EVENT_KEY, self.hours, self._add_up)
        ledger.post(batch_df.distinct(), self._effect)

    def _effect(self, pending_df: DataFrame, is_counted: Column) -> DataFrame:
        events_df = materialize(self._by_pair.rows_affected_by(pending_df, "ts"))
        after_df = self._confusion(events_df)
        before_df = self._confusion(events_df.filter(is_counted))
        return after_df.union(
            before_df.withColumns({cell: -F.col(cell) for cell in CONFUSION_CELLS})
        )

    def _confusion(self, events_df: DataFrame) -> DataFrame:
        log_df = events_df.filter("NOT is_call").drop("was_hired")
        column_mapping = {"id": "feedback_id", "ts": "feedback_ts"}
        feedback_df = events_df.filter("is_call").withColumnsRenamed(column_mapping)
        return quality.compute_hourly_confusion(
            with_final_outcomes(log_df, feedback_df), self.threshold
        )

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        """Sum the confusion counts per hour and compute quality metrics.

        An hour is dropped if its last outcome was reassigned to a late prediction.
        """
        hourly_df = counts_df.groupBy("hour_start").agg(
            *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
        )
        return quality.compute_hourly_quality(
            hourly_df.filter(F.greatest(*CONFUSION_CELLS) > 0), self.baseline_f1
        )
