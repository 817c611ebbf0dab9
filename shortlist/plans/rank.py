"""Serve scoring requests: validate, score, log and rank them."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT_CODE
from shortlist.model import Model
from shortlist.operators import requests as intake
from shortlist.operators.ordered import to_sequential_ids
from shortlist.session import materialize
from shortlist.sources.files import staged
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table

_REQUEST_KEY = ["request_id"]


class RequestRanker:
    """Logs predictions to ``log`` and writes ``rankings`` and ``rejected`` under ``output``."""

    def __init__(
        self, spark: SparkSession, model: Model, log: PredictionLog, output: str
    ) -> None:
        self.model = model
        self.log = log
        self.rankings = Table(spark, f"{output}/rankings", "ts")
        self.rejected = Table(spark, f"{output}/rejected", "ts")

    def process(self, requests: DataFrame) -> None:
        """Process requests idempotently, appending only the rows missing from each table.

        Rankings are derived from the log, so the two stay consistent even if a run fails between
        the writes and is retried with a different model.
        """
        with _stage_validated_requests(requests) as validated:
            self.rejected.append_unseen(
                intake.filter_rejected_requests(validated), _REQUEST_KEY
            )
            _log_valid_requests(validated, self.model, self.log)
            self._rank(intake.filter_valid_requests(validated))

    def _rank(self, valid_requests: DataFrame) -> None:
        unranked_ids = self.rankings.unseen(valid_requests, _REQUEST_KEY).select(
            *_REQUEST_KEY
        )
        predictions = self.log.predictions.read_around(valid_requests).join(
            unranked_ids, _REQUEST_KEY, "left_semi"
        )
        self.rankings.append(intake.rank_predictions(predictions))


def log_requests(requests: DataFrame, model: Model, log: PredictionLog) -> None:
    """Score and log the valid requests that are not logged yet, without ranking them."""
    with _stage_validated_requests(requests) as validated:
        _log_valid_requests(validated, model, log)


def validate_requests(requests: DataFrame, output: str) -> DataFrame:
    """Append requests to the typed ``valid`` table or ``rejected``; return validation results."""
    spark = requests.sparkSession
    with staged(intake.parse_and_validate_requests(requests)) as validated:
        for name, rows in (
            ("valid", intake.filter_valid_requests(validated)),
            ("rejected", intake.filter_rejected_requests(validated)),
        ):
            Table(spark, f"{output}/{name}", "ts").append_unseen(rows, _REQUEST_KEY)
        return materialize(intake.summarize_validation(validated))


def _stage_validated_requests(requests: DataFrame) -> AbstractContextManager[DataFrame]:
    validated = intake.parse_and_validate_requests(requests)
    return staged(validated.withColumn("stamp", F.monotonically_increasing_id()))


def _log_valid_requests(validated: DataFrame, model: Model, log: PredictionLog) -> None:
    """Score and log new valid requests, preallocating id blocks so rows can be written directly."""
    new_requests = log.unlogged(intake.filter_valid_requests(validated))
    request_index, request_count = to_sequential_ids(new_requests, "stamp")
    max_applicants = (
        validated.agg(F.max(F.array_size(f"applicants.{APPLICANT_CODE}"))).first()[0]
        or 0
    )
    log.append(
        intake.score_requests(new_requests, model, request_index * max_applicants),
        request_count * max_applicants,
    )
