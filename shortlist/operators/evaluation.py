"""Exact binary classification metrics for predicted scores.

All metrics build on :func:`count_outcomes_by_score`, which aggregates tied scores into one row. The
curves use cumulative sums over the distinct scores, computed in ranges so that no single task
processes all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import HIRE_THRESHOLD
from shortlist.functions.measures import positive_class_metrics, predicts_hire
from shortlist.operators.ordered import RunningAggregate, with_running_aggregates
from shortlist.session import materialize


def count_outcomes_by_score(
    rows: DataFrame, score: Column, outcome: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score``, ignoring null outcomes."""
    by_score = rows.filter(outcome.isNotNull()).groupBy(
        *group_cols, score.alias("score")
    )
    return by_score.agg(
        F.count_if(outcome).alias("positives"), F.count_if(~outcome).alias("negatives")
    )


def count_logged_outcomes_by_score(
    log: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`count_outcomes_by_score` to the prediction log."""
    return count_outcomes_by_score(
        log, F.col("predicted_probability"), F.col("actual_outcome"), group_cols
    )


def roc_auc() -> Column:
    """Return an aggregate expression for ROC AUC over score counts with cumulative ``hits``.

    This is the probability that a positive scores higher than a negative, with ties counted as
    half. The result is null unless both classes are present.
    """
    concordant_pairs = F.col("negatives") * (F.col("hits") - F.col("positives") / 2)
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def summarize_metrics(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = HIRE_THRESHOLD,
    decimals: int | None = None,
) -> DataFrame:
    """Compute totals, positive-class metrics at ``threshold``, ROC AUC and PR AUC per group.

    ``pr_auc`` is the trapezoidal area starting at (recall 0, precision 1), not average precision.
    If ``decimals`` is set, scores are rounded to that many places before computing the AUCs.
    """
    predicted_label = predicts_hire("score", threshold).cast("int")
    row_count = F.col("positives") + F.col("negatives")
    counts = counts.withColumns(
        {
            "chosen": predicted_label * row_count,
            "chosen_hits": predicted_label * counts.positives,
        }
    )
    if decimals is not None:
        counts = counts.groupBy(
            *group_cols, F.round("score", decimals).alias("score")
        ).agg(
            *[
                F.sum(name).alias(name)
                for name in counts.drop(*group_cols, "score").columns
            ]
        )
    prev_precision = F.try_divide(
        F.col("hits") - F.col("positives"), F.col("selected") - row_count
    )
    mean_precision = (
        F.col("hits") / F.col("selected") + F.coalesce(prev_precision, F.lit(1.0))
    ) / 2
    pr_auc = F.try_divide(
        F.sum(F.col("positives") * mean_precision), F.sum("positives")
    )
    by_group = _with_cumulative_counts(counts, group_cols).groupBy(*group_cols)
    totals = by_group.agg(
        F.count("*").alias("thresholds"),
        _sum_or_zero("positives").alias("positives"),
        _sum_or_zero("negatives").alias("negatives"),
        _sum_or_zero("chosen").alias("selected"),
        _sum_or_zero("chosen_hits").alias("hits"),
        roc_auc().alias("roc_auc"),
        pr_auc.alias("pr_auc"),
    )
    return totals.withColumns(
        positive_class_metrics(totals.hits, totals.selected, totals.positives)
    )


def precision_recall_curve(counts: DataFrame) -> DataFrame:
    """Compute precision and recall using each distinct score as the ``threshold``.

    The endpoint (precision 1, recall 0) is included with a null threshold.
    """
    counts = materialize(counts)
    totals = counts.agg(F.sum("positives").alias("hires"))
    points = _with_cumulative_counts(counts, ()).select(
        F.col("score").alias("threshold"),
        (F.col("hits") / F.col("selected")).alias("precision"),
        F.coalesce(F.try_divide("hits", totals.scalar()), F.lit(1.0)).alias("recall"),
    )
    return points.union(
        totals.filter("hires IS NOT NULL").selectExpr("NULL", "1D", "0D")
    )


def compare_thresholds(
    counts: DataFrame, current_threshold: float = HIRE_THRESHOLD
) -> DataFrame:
    """Compute metrics at the 'current' threshold and the 'best' (the highest that maximizes F1)."""
    counts = materialize(counts)
    total_positives = F.lit(counts.agg(_sum_or_zero("positives")).first()[0])
    f1 = positive_class_metrics(F.col("hits"), F.col("selected"), total_positives)["f1"]
    current_counts = [
        F.max(
            F.when(predicts_hire("score", current_threshold), F.col(name)).otherwise(0)
        ).alias(name)
        for name in ("selected", "hits")
    ]
    operating_points = _with_cumulative_counts(counts, ()).agg(
        F.struct(F.lit(float(current_threshold)).alias("score"), *current_counts).alias(
            "current"
        ),
        F.max_by(F.struct("score", "selected", "hits"), F.struct(f1, "score")).alias(
            "best"
        ),
    )
    return (
        operating_points.filter("best IS NOT NULL")
        .selectExpr("explode(map('current', current, 'best', best)) AS (choice, cut)")
        .selectExpr("choice", "cut.score AS threshold", "cut.selected", "cut.hits")
        .withColumns(
            positive_class_metrics(F.col("hits"), F.col("selected"), total_positives)
        )
    )


def classification_report(
    counts: DataFrame, threshold: float = HIRE_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    predicted_positive = predicts_hire("score", threshold)
    confusion_matrix = counts.agg(
        _sum_or_zero(F.when(predicted_positive, F.col("positives"))).alias("hits"),
        _sum_or_zero(F.when(predicted_positive, F.col("negatives"))).alias(
            "false_alarms"
        ),
        _sum_or_zero(F.when(~predicted_positive, F.col("positives"))).alias("misses"),
        _sum_or_zero(F.when(~predicted_positive, F.col("negatives"))).alias(
            "rejections"
        ),
    )
    class_counts = confusion_matrix.selectExpr(
        """stack(2, '0', rejections, rejections + misses, rejections + false_alarms,
                    '1', hits, hits + false_alarms, hits + misses
           ) AS (class, correct, predicted, support)"""
    ).filter("predicted + support > 0")
    metrics = positive_class_metrics(
        class_counts.correct, class_counts.predicted, class_counts.support
    )

    # Each report row is a weighted mean over classes. Accuracy equals support-weighted recall.
    weighted_metrics = class_counts.withColumns(metrics).selectExpr(
        "support",
        """stack(4, class, 1L, precision, recall, f1,
                    'macro avg', 1L, precision, recall, f1,
                    'weighted avg', support, precision, recall, f1,
                    'accuracy', support, NULL, NULL, recall
           ) AS (line, weight, precision, recall, f1)""",
    )
    return weighted_metrics.groupBy("line").agg(
        *[
            F.expr(f"sum(weight * {name}) / sum(weight)").alias(name)
            for name in metrics
        ],
        F.sum("support").alias("support"),
    )


def _with_cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the number of rows (``selected``) and positives (``hits``) at or above each score."""
    return with_running_aggregates(
        counts,
        group_cols,
        [-F.col("score")],
        selected=RunningAggregate(F.col("positives") + F.col("negatives")),
        hits=RunningAggregate("positives"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
