"""Ratios and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.domain import RANK_DECIMALS

# Column names for the cells of a confusion matrix.
CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-logit))


def descending_score_key(score: Column | str) -> Column:
    """Return an ascending sort key that puts the highest score first; near-equal scores tie."""
    return -F.round(score, RANK_DECIMALS)


def predicts_hire(probability: str, threshold: float) -> Column:
    """Predict a hire when the probability is at or above the threshold."""
    return F.col(probability) >= threshold


def confusion_cell(label: Column, predicted: Column) -> Column:
    """Return the name of a row's confusion matrix cell, or null if its label is null."""
    tp, fp, fn, tn = CONFUSION_CELLS
    hired = F.when(predicted, tp).otherwise(fn)
    not_hired = F.when(predicted, fp).otherwise(tn)
    return F.when(label, hired).when(~label, not_hired)


def positive_class_metrics(
    true_positives: Column, predicted_positives: Column, positives: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the true, predicted and actual positive counts."""
    return {
        "precision": safe_divide(true_positives, predicted_positives),
        "recall": safe_divide(true_positives, positives),
        "f1": safe_divide(2 * true_positives, predicted_positives + positives),
    }


def classification_metrics(baseline_f1: float) -> dict[str, Column]:
    """Compute accuracy, precision, recall, F1 and F1 drop from the confusion matrix columns.

    All are null unless both classes and a predicted hire occur, as they mean little otherwise.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    predicted_positives = tp + fp
    positives = tp + fn
    negatives = fp + tn
    metrics = {
        "accuracy": safe_divide(tp + tn, positives + negatives),
        **positive_class_metrics(tp, predicted_positives, positives),
    }
    metrics["f1_drop"] = baseline_f1 - metrics["f1"]
    is_meaningful = F.least(predicted_positives, positives, negatives) > 0
    return {name: F.when(is_meaningful, metric) for name, metric in metrics.items()}
