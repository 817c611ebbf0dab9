"""Serve requests and apply feedback as they arrive, reusing the batch job logic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shortlist.plans.outcomes import FeedbackApplier
from shortlist.plans.rank import RequestRanker
from shortlist.sources.model_store import ModelStore
from shortlist.sources.prediction_log import PredictionLog
from shortlist.streaming import runner


def start_ranking_stream(
    requests_df: DataFrame,
    store: ModelStore,
    log: PredictionLog,
    output: str,
    version: str | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score, log and rank a stream of requests. ``version`` defaults to the deployed model.

    To roll out a new model, deploy it and restart the query. Already logged requests are unchanged.
    """
    ranker = RequestRanker(requests_df.sparkSession, store.load(version), log, output)
    return runner.start(requests_df, ranker.process, output, every)


def start_feedback_stream(
    feedback_df: DataFrame,
    log: PredictionLog,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Apply streaming hiring feedback to the prediction log. Outcomes are visible after each batch."""
    applier = FeedbackApplier(feedback_df.sparkSession, log, output)
    return runner.start(feedback_df, applier.process, output, every)
