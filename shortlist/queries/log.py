"""Queries that read the prediction log and apply feedback to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, PAIR_KEY_COLUMNS
from shortlist.operators import feedback, telemetry
from shortlist.operators.payloads import decode_payloads
from shortlist.period import Period, parse_instant
from shortlist.plans.outcomes import FeedbackApplier
from shortlist.queries.dataset import Dataset
from shortlist.session import materialize, scratch_folder
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS, TELEMETRY
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table

OUTCOME_COLUMNS = (
    "id",
    "ts",
    *PAIR_KEY_COLUMNS,
    "predicted_probability",
    "actual_outcome",
    "feedback_id",
)

DEFAULT_PERIOD = Period(
    parse_instant("2025-03-10T17:00"), parse_instant("2025-03-11T14:00")
)


def log_range_scan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the log partitioned by day, then read ``period`` from the partitions it overlaps."""
    predictions_df = Dataset(spark, data_dir).read(PREDICTIONS)
    prediction_log = PredictionLog(spark, scratch_folder(spark, "log"))
    prediction_log.start_from(predictions_df)
    return prediction_log.read(period).select(*predictions_df.columns)


def decode_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the categorical features and applicant text from each log row's payloads."""
    decoded_df = decode_payloads(Dataset(spark, data_dir).read(PREDICTIONS))
    applicant_text = F.col(APPLICANT.text).alias("applicant_text")
    return decoded_df.select(
        "id", *CATEGORICAL_COLUMNS, applicant_text, "payloads_readable"
    )


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each job-applicant pair."""
    return feedback.get_latest_predictions(Dataset(spark, data_dir).read(PREDICTIONS))


def apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, apply all feedback to it, and return every row's outcome."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "feedback")
    prediction_log = PredictionLog(spark, f"{output_dir}/log")
    prediction_log.start_from(dataset.read(PREDICTIONS))
    FeedbackApplier(spark, prediction_log, output_dir).process(dataset.read(FEEDBACK))
    return prediction_log.read().select(*OUTCOME_COLUMNS)


def feedback_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feedback call, and also write invalid and orphan calls to a reject table."""
    dataset = Dataset(spark, data_dir)
    feedback_df = materialize(
        feedback.with_target_predictions(
            dataset.read(FEEDBACK), dataset.read(PREDICTIONS)
        )
    )
    reject_table = Table(spark, scratch_folder(spark, "rejected"), "feedback_ts")
    reject_table.replace(feedback.filter_rejected_feedback(feedback_df))
    return feedback.classify_feedback(feedback_df)


def feedback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feedback coverage and latency, and how much arrives before the tick."""
    dataset = Dataset(spark, data_dir)
    return feedback.feedback_coverage(dataset.read(PREDICTIONS), dataset.read(FEEDBACK))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of prediction and accepted feedback counts and each service's mean response time."""
    dataset = Dataset(spark, data_dir)
    totals_df = feedback.compute_traffic_totals(
        dataset.read(PREDICTIONS), dataset.read(FEEDBACK)
    )
    response_times_df = telemetry.compute_mean_response_times(
        dataset.read(TELEMETRY)
    ).select(F.struct("*"))
    return totals_df.withColumn("times", response_times_df.scalar()).select(
        *totals_df.columns, "times.*"
    )
