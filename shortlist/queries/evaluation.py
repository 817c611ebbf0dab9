"""Evaluation metrics for logged predictions.

The curves and the classification report use the outcomes stored in the log. The other reports
apply all feedback first.
"""

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators import evaluation, quality
from shortlist.operators.feedback import apply_feedback, with_target_predictions
from shortlist.operators.payloads import decode_payloads
from shortlist.queries.dataset import Dataset
from shortlist.sources.inputs import FEEDBACK, PREDICTIONS


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.classification_report(_read_score_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    summary_df = evaluation.summarize_metrics(_read_score_counts(spark, data_dir))
    return summary_df.select("positives", "negatives", "roc_auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return evaluation.precision_recall_curve(_read_score_counts(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact trapezoidal area under the precision-recall curve."""
    return evaluation.summarize_metrics(_read_score_counts(spark, data_dir)).select(
        "thresholds", "pr_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly ROC AUC over a trailing 24-hour window from binned scores."""
    return quality.compute_trailing_roc_auc(Dataset(spark, data_dir).read(PREDICTIONS))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the threshold that maximizes F1 with the current threshold."""
    score_counts = evaluation.count_logged_outcomes_by_score(
        Dataset(spark, data_dir).settled_log()
    )
    return evaluation.compare_thresholds(score_counts)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with observed hire rates, by day and 0.1-wide score bin."""
    return quality.compute_calibration(Dataset(spark, data_dir).settled_log())


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-job ranking metrics: how highly the logged scores ranked hired applicants."""
    return quality.ranking_quality(Dataset(spark, data_dir).settled_log())


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model metrics segmented by seniority, education, language and location."""
    dataset = Dataset(spark, data_dir)
    predictions_df = dataset.read(PREDICTIONS)
    feedback_df = with_target_predictions(dataset.read(FEEDBACK), predictions_df)
    return quality.compute_segment_quality(
        apply_feedback(decode_payloads(predictions_df, texts=()), feedback_df)
    )


def settled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quality metrics and concept drift, including all late-arriving feedback."""
    confusion_counts = quality.compute_hourly_confusion(
        Dataset(spark, data_dir).settled_log()
    )
    return quality.compute_hourly_quality(confusion_counts).drop("true_negatives")


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_logged_outcomes_by_score(
        Dataset(spark, data_dir).read(PREDICTIONS)
    )
