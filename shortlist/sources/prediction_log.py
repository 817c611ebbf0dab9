"""Storage for the prediction log.

Predictions include both inputs and are by far the largest table, while feedback can refer to a
prediction of any age. Predictions are therefore append-only: accepted feedback is stored in a
separate narrow table, and the two are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.feedback import apply_feedback
from shortlist.period import ALL_TIME, Period
from shortlist.sources.table import Table

_ID_LIMIT = 2**63
_ID_RANGE_BITS = 48


class PredictionLog:
    """The ``predictions`` and ``calls`` (feedback) tables at ``path``, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.predictions = Table(spark, f"{path}/predictions", "ts")
        self.calls = Table(spark, f"{path}/calls", "feedback_ts")

    def start_from(self, existing_log: DataFrame) -> None:
        """Initialize the log with the rows of an existing log, preserving their IDs."""
        if self.predictions.exists():
            raise FileExistsError(
                f"The log at {self.predictions.path} has been started already"
            )
        null_column_types = {
            "request_id": "bigint",
            "applicant_index": "int",
            "model_version": "string",
        }
        seed_df = existing_log.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        )
        self.predictions.append(seed_df, free_ids=_find_free_id_range(existing_log))

    def unlogged(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose ``request_id`` has no predictions in the log yet."""
        return self.predictions.unseen(requests, ["request_id"])

    def append(self, predictions: DataFrame, ids: int) -> None:
        """Append predictions atomically. Filter with :meth:`unlogged` first.

        Each row must have a unique ``id`` in ``[0, ids)``, which is offset into an unused ID range.
        """
        first_id, id_limit = self.predictions.manifest().marks.get(
            "free_ids", (1, _ID_LIMIT)
        )
        if first_id + ids > id_limit:
            raise OverflowError(
                f"The log at {self.predictions.path} has run out of ids"
            )
        rekeyed_df = predictions.withColumn("id", F.col("id").cast("bigint") + first_id)
        self.predictions.append(rekeyed_df, free_ids=(first_id + ids, id_limit))

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read a period's predictions, each with its outcome and the ``feedback_id`` that set it."""
        predictions = self.predictions.read(period)
        if not self.calls.exists():
            return predictions.withColumn("feedback_id", F.lit(None).cast("bigint"))
        feedback = self.calls.read(Period(start=period.start)).filter(
            period.holds("prediction_ts")
        )
        return apply_feedback(predictions, feedback)


def _find_free_id_range(rows: DataFrame) -> tuple[int, int]:
    """Find a large half-open range of unused positive IDs.

    For sequential IDs, this is everything above the current maximum.
    """
    id_buckets = rows.filter("id > 0").groupBy(F.shiftright("id", _ID_RANGE_BITS))
    used_ranges = sorted(
        id_buckets.agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    )
    gaps = zip(
        [1, *(row.high + 1 for row in used_ranges)],
        [*(row.low for row in used_ranges), _ID_LIMIT],
    )
    return max(gaps, key=lambda gap: gap[1] - gap[0])
