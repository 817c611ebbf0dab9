"""Replay stored tables through the streaming jobs and return their final output tables.

Each job is stopped and resumed between input batches.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shortlist.period import Period
from shortlist.plans.rank import RequestRanker
from shortlist.queries.dataset import SERVING_VERSION, Dataset
from shortlist.queries.log import OUTCOME_COLUMNS
from shortlist.session import estimate_parallelism, scratch_folder
from shortlist.sources.inputs import (
    FEEDBACK,
    MODEL_FEATURES,
    PREDICTIONS,
    REQUESTS,
    TELEMETRY,
)
from shortlist.sources.model_store import ModelStore
from shortlist.sources.prediction_log import PredictionLog
from shortlist.streaming import runner, serving
from shortlist.streaming.concept_drift import ConceptDriftMonitor
from shortlist.streaming.data_drift import DataDriftMonitor
from shortlist.streaming.drift import AppendOnlyDriftMonitor, RevisingDriftMonitor
from shortlist.streaming.quality import HourlyQualityMonitor
from shortlist.streaming.replay import StreamInbox, deliver_batches, replay
from shortlist.streaming.telemetry import (
    GaugeMonitor,
    ServiceMetricsMonitor,
    TotalsMonitor,
)

# The previous serving model version and the time it was replaced.
RETIRED_VERSION = "1.0"
ROLLOVER = datetime(2025, 3, 11, 16, tzinfo=UTC)


def stream_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests through the serving model and return the rankings."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "rank")
    ranker = RequestRanker(
        spark, dataset.model(), PredictionLog(spark, f"{output_dir}/log"), output_dir
    )
    replay(
        lambda stream: runner.start(stream, ranker.process, output_dir),
        dataset.read(REQUESTS),
    )
    return ranker.rankings.read().drop("ts")


def stream_model_rollover(
    spark: SparkSession, data_dir: str, rollover: datetime = ROLLOVER
) -> DataFrame:
    """Return the predictions of a scoring stream restarted with a new model at ``rollover``."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "rollover")
    store = ModelStore(spark, f"{output_dir}/models")
    log = PredictionLog(spark, f"{output_dir}/log")
    requests_df = dataset.read(REQUESTS)
    inbox = StreamInbox(spark, requests_df.schema, f"{output_dir}/inbox")
    serving_periods = {
        RETIRED_VERSION: Period(end=rollover),
        SERVING_VERSION: Period(start=rollover),
    }
    for version, period in serving_periods.items():
        store.import_version(dataset.read(MODEL_FEATURES), dataset.words, version)
        store.deploy(version)
        inbox.deliver(requests_df.filter(period.holds("ts")))
        serving.start_ranking_stream(
            inbox.stream(), store, log, output_dir
        ).awaitTermination()
    return log.read().selectExpr(
        "request_id",
        "applicant_index",
        "model_version",
        "predicted_probability AS probability",
    )


def stream_apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feedback into the prediction log and return each prediction's outcome."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "feedback")
    log = PredictionLog(spark, f"{output_dir}/log")
    log.start_from(dataset.read(PREDICTIONS))
    replay(
        lambda stream: serving.start_feedback_stream(stream, log, output_dir),
        dataset.read(FEEDBACK),
    )
    return log.read().select(*OUTCOME_COLUMNS)


def stream_monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return drift metrics, updating ticks that get late rows."""
    dataset = Dataset(spark, data_dir)
    monitor = RevisingDriftMonitor(
        spark, dataset.path(FEEDBACK), scratch_folder(spark, "drift")
    )
    replay(monitor.start, dataset.read(PREDICTIONS))
    return monitor.metrics.read()


def stream_frozen_drift_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only drift metrics emitted as each tick closes, excluding late rows."""
    dataset = Dataset(spark, data_dir)
    monitor = AppendOnlyDriftMonitor(
        spark, dataset.path(FEEDBACK), scratch_folder(spark, "drift")
    )
    replay(monitor.start, dataset.read(PREDICTIONS), instalments=5)
    monitor.close()
    return monitor.metrics.read()


def stream_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data drift from a watermarked stream, reconciled for late rows and open ticks."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "drift")
    predictions_df = dataset.read(PREDICTIONS)
    for (log_inbox,) in deliver_batches(predictions_df):
        monitor = DataDriftMonitor(spark, log_inbox.path, output_dir)
        monitor.start(
            partitions=estimate_parallelism(predictions_df)
        ).awaitTermination()
    return DataDriftMonitor(spark, dataset.path(PREDICTIONS), output_dir).settled()


def stream_concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model quality per tick from a time-bounded join of prediction and feedback streams."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "quality")
    predictions_df = dataset.read(PREDICTIONS)
    for log_inbox, feedback_inbox in deliver_batches(
        predictions_df, dataset.read(FEEDBACK)
    ):
        monitor = ConceptDriftMonitor(
            spark, log_inbox.path, feedback_inbox.path, output_dir
        )
        monitor.start(
            partitions=estimate_parallelism(predictions_df)
        ).awaitTermination()
    monitor = ConceptDriftMonitor(
        spark, dataset.path(PREDICTIONS), dataset.path(FEEDBACK), output_dir
    )
    monitor.flush()
    return monitor.ticks.read()


def stream_settled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay predictions and feedback as two streams and return hourly model quality."""
    dataset = Dataset(spark, data_dir)
    monitor = HourlyQualityMonitor(spark, scratch_folder(spark, "quality"))
    replay(monitor.start, dataset.read(PREDICTIONS), dataset.read(FEEDBACK))
    return monitor.hours.read().drop("true_negatives")


def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all telemetry and return request rate, error rate and latency by endpoint and minute."""
    monitor = ServiceMetricsMonitor(spark, scratch_folder(spark, "service"))
    replay(monitor.start, Dataset(spark, data_dir).read(TELEMETRY))
    return monitor.minutes.read().drop("server_errors", "durations", "seconds")


def stream_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all telemetry and return lifetime counters and cumulative histograms per instance."""
    monitor = TotalsMonitor(spark, scratch_folder(spark, "totals"))
    events_df = Dataset(spark, data_dir).read(TELEMETRY)
    replay(
        lambda stream: monitor.start(
            stream, partitions=estimate_parallelism(events_df)
        ),
        events_df,
    )
    return monitor.totals()


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all telemetry and return each instance's latest gauge values."""
    monitor = GaugeMonitor(spark, scratch_folder(spark, "gauges"))
    replay(monitor.start, Dataset(spark, data_dir).read(TELEMETRY))
    return monitor.gauges.read()
