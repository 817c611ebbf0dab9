"""Apply reported hiring outcomes to the stored prediction log."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators.feedback import (
    filter_accepted_feedback,
    filter_rejected_feedback,
    with_target_predictions,
)
from shortlist.period import Period, Periods
from shortlist.session import materialize
from shortlist.sources.pair_index import PairIndex
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table

_FEEDBACK_KEY = ["feedback_id"]


class FeedbackApplier:
    """Records outcomes in ``log`` and writes rejected feedback to ``output/rejected``."""

    def __init__(self, spark: SparkSession, log: PredictionLog, output: str) -> None:
        self.log = log
        self.rejected = Table(spark, f"{output}/rejected", "feedback_ts")
        self._by_pair = PairIndex(log.predictions, f"{output}/pair_buckets")

    def process(self, feedback: DataFrame) -> None:
        """Apply feedback that has not been applied yet, regardless of the age of its predictions.

        Only day partitions that may contain the target predictions are read, and the log is updated
        atomically. Feedback rejected for having no matching prediction is retried on redelivery,
        so ``rejected`` can be replayed later. Rows are deleted from that table once accepted.
        """
        new_feedback = materialize(
            self.log.calls.unseen(feedback.distinct(), _FEEDBACK_KEY)
        )
        feedback_with_targets = materialize(
            with_target_predictions(new_feedback, self._possible_targets(new_feedback))
        )
        had_rejections = bool(self.rejected.manifest().folders)
        self.rejected.append_unseen(
            filter_rejected_feedback(feedback_with_targets), _FEEDBACK_KEY
        )
        self.log.calls.append(filter_accepted_feedback(feedback_with_targets))
        if had_rejections:
            self._withdraw_refusals(feedback)

    def _possible_targets(self, feedback: DataFrame) -> DataFrame:
        """Read the predictions that the feedback may refer to.

        The index is skipped when feedback covers most logged days, as in a bulk load, because it
        gives no benefit there.
        """
        feedback_periods = Periods.around(feedback, "feedback_ts")
        if not feedback_periods.parts:
            return self.log.predictions.read(feedback_periods)
        until_last_feedback = Period(end=feedback_periods.parts[-1].end)
        days = set(filter(until_last_feedback.overlaps, self.log.predictions.periods()))
        if 2 * sum(map(feedback_periods.overlaps, days)) > len(days) > 1:
            return self.log.predictions.read(until_last_feedback)
        return self._by_pair.rows_affected_by(
            feedback, "feedback_ts", until_last_feedback
        )

    def _withdraw_refusals(self, feedback: DataFrame) -> None:
        accepted = self.log.calls.read_around(feedback)
        stale = materialize(
            self.rejected.read_around(feedback).join(accepted, _FEEDBACK_KEY, "semi")
        )
        if not stale.isEmpty():
            self.rejected.merge(
                stale, lambda rows: rows.join(stale, _FEEDBACK_KEY, "left_anti")
            )
