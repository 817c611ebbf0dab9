"""Backfill the prediction log from the historical candidacies in the exports."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import PAIR_KEY_COLUMNS, WordLists
from shortlist.model import Model
from shortlist.operators import history
from shortlist.operators.exports import Exports
from shortlist.operators.requests import to_predictions
from shortlist.period import Period
from shortlist.session import materialize
from shortlist.sources.files import staged
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table

logger = logging.getLogger(__name__)

# Far above the sequential ids of live requests and feedback events, to avoid collisions.
FIRST_BACKFILL_ID = 2**62

_BOTH_FOUND_CONDITION = "job_found AND applicant_found"


@dataclass(frozen=True)
class BackfillReport:
    """Candidacy counts by result. One missing both job and applicant counts as ``unknown_job``."""

    unknown_job: int
    unknown_applicant: int
    predictions: int
    hired: int
    not_hired: int


class Backfill:
    """Backfills ``log`` and writes ``requests``, ``feedback`` and ``origins`` under ``output``.

    ``origins`` maps each request to its source candidacy.
    """

    def __init__(
        self, spark: SparkSession, model: Model, log: PredictionLog, output: str
    ) -> None:
        self.model = model
        self.log = log
        self.requests = Table(spark, f"{output}/requests", "ts")
        self.feedback = Table(spark, f"{output}/feedback", "feedback_ts")
        self.origins = Table(spark, f"{output}/origins")
        self._numbers = Table(spark, f"{output}/numbers")

    def run(
        self,
        exports: Exports,
        words: WordLists,
        start: datetime,
        first_id: int = FIRST_BACKFILL_ID,
    ) -> BackfillReport:
        """Generate traffic from ``start``, with request and feedback ids starting at ``first_id``.

        Each candidacy gets a stable id and timestamp, and its request, prediction and feedback are
        written once. A rerun adds only missing rows, even after a failure or on changed exports.
        """
        candidacies = history.get_historical_candidacies(exports, words)
        self._number(candidacies, start, first_id)
        assigned_ids = self._numbers.read()
        with staged(
            history.build_historical_traffic(
                candidacies, assigned_ids, exports, self.model
            )
        ) as traffic:
            matched = traffic.filter(_BOTH_FOUND_CONDITION)
            self.requests.append_unseen(history.to_requests(matched), ["request_id"])
            self._update_origins(
                matched.select("request_id", *PAIR_KEY_COLUMNS, "list_position")
            )
            self._log(self.log.unlogged(matched))
            self.feedback.append_unseen(history.to_feedback(matched), ["feedback_id"])
            report = _build_report(traffic)
        logger.info("Backfilled %s: %s", self.log.predictions.path, report)
        return report

    def _number(self, candidacies: DataFrame, start: datetime, first_id: int) -> None:
        """Assign the next ids to new candidacies. Raise if they collide with logged request ids."""
        existing = self._numbers.read() if self._numbers.exists() else None
        if existing is not None and (used_ids := _get_request_id_range(existing)):
            first_id = max(first_id, used_ids.stop)
            start = max(start, Period.spanning(existing, "ts").end)
        assigned_ids = materialize(
            history.assign_request_ids(candidacies, existing, start, first_id)
        )
        if self.log.predictions.exists() and (
            ids := _get_request_id_range(assigned_ids)
        ):
            has_id_collision = F.col("request_id").between(ids[0], ids[-1])
            if not self.log.predictions.read().filter(has_id_collision).isEmpty():
                raise ValueError(
                    f"The log has requests with ids from {ids[0]} to {ids[-1]}"
                )
        self._numbers.append(assigned_ids)

    def _update_origins(self, origins: DataFrame) -> None:
        if self.origins.exists():
            origins = origins.union(
                self.origins.read().join(origins, "request_id", "left_anti")
            )
        self.origins.replace(origins)

    def _log(self, traffic: DataFrame) -> None:
        ids = _get_request_id_range(traffic)
        traffic_with_ids = traffic.withColumn("id", F.col("request_id") - ids.start)
        self.log.append(to_predictions(traffic_with_ids, self.model), len(ids))


def _get_request_id_range(rows: DataFrame) -> range:
    """Return the range from the minimum to the maximum request id, inclusive."""
    min_id, max_id = rows.agg(F.min("request_id"), F.max("request_id")).first()
    return range(0) if min_id is None else range(min_id, max_id + 1)


def _build_report(traffic: DataFrame) -> BackfillReport:
    totals = traffic.selectExpr(
        "count_if(NOT job_found) AS unknown_job",
        "count_if(job_found AND NOT applicant_found) AS unknown_applicant",
        f"count_if({_BOTH_FOUND_CONDITION}) AS predictions",
        f"count_if({_BOTH_FOUND_CONDITION} AND was_hired) AS hired",
        f"count_if({_BOTH_FOUND_CONDITION} AND NOT was_hired) AS not_hired",
    )
    return BackfillReport(**totals.first().asDict())
