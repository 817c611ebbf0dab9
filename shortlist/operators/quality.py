"""Model quality reports that compare logged predictions with their outcomes.

The functions expect log rows with the relevant feedback already applied to ``actual_outcome``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT_CODE, BASELINE_F1, HIRE_THRESHOLD, JOB_CODE
from shortlist.functions.clock import DAY, HOUR, bucket_start, ticks_covering, utc_day
from shortlist.functions.measures import (
    CONFUSION_CELLS,
    confusion_cell,
    predicts_hire,
    classification_metrics,
)
from shortlist.operators import evaluation
from shortlist.operators.feedback import get_latest_predictions
from shortlist.operators.ordered import RunningAggregate, with_running_aggregates
from shortlist.operators.vocabulary import unpivot_categories


def compute_hourly_confusion(
    log: DataFrame, threshold: float = HIRE_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix for each hour with at least one labelled row."""
    cell = confusion_cell(
        log.actual_outcome, predicts_hire("predicted_probability", threshold)
    )
    labelled = log.filter("actual_outcome IS NOT NULL").withColumn("cell", cell)
    return labelled.groupBy(bucket_start("ts", HOUR).alias("hour_start")).agg(
        *[F.count_if(F.col("cell") == name).alias(name) for name in CONFUSION_CELLS]
    )


def compute_hourly_quality(
    confusion: DataFrame, baseline_f1: float = BASELINE_F1
) -> DataFrame:
    """Add classification metrics and the F1 drop to :func:`compute_hourly_confusion` output."""
    return confusion.select(
        "hour_start",
        F.expr(" + ".join(CONFUSION_CELLS)).alias("labelled"),
        *CONFUSION_CELLS,
        *[
            metric.alias(name)
            for name, metric in classification_metrics(baseline_f1).items()
        ],
    )


def compute_calibration(log: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed hire rate, by day and score band."""
    band = F.least(
        F.floor(F.col("predicted_probability") * num_bands), F.lit(num_bands - 1)
    ).cast("int")
    labelled_score = F.when(
        F.col("actual_outcome").isNotNull(), F.col("predicted_probability")
    )
    return log.groupBy(utc_day("ts").alias("day"), band.alias("band")).agg(
        F.count("*").alias("predictions"),
        F.count("actual_outcome").alias("labelled"),
        F.avg(labelled_score).alias("mean_probability"),
        F.avg(F.col("actual_outcome").cast("int")).alias("hire_rate"),
    )


def ranking_quality(log: DataFrame, top_k: int = 5) -> DataFrame:
    """Compute per-job ranking metrics for hires, using each applicant's latest prediction."""
    latest = get_latest_predictions(log).selectExpr(
        JOB_CODE,
        APPLICANT_CODE,
        "predicted_probability",
        "actual_outcome IS TRUE AS hired",
    )
    ranked = with_running_aggregates(
        latest,
        [JOB_CODE],
        [-F.col("predicted_probability"), APPLICANT_CODE],
        rank=RunningAggregate(F.lit(1)),
        hires_so_far=RunningAggregate(F.col("hired").cast("int")),
    )
    hire_rank = F.when(F.col("hired"), F.col("rank"))
    return ranked.groupBy(JOB_CODE).agg(
        F.count("*").alias("applicants"),
        F.count(hire_rank).alias("hires"),
        F.count_if(hire_rank <= top_k).alias(f"hires_in_top_{top_k}"),
        F.min(hire_rank).alias("first_hire_rank"),
        F.avg(F.col("hires_so_far") / hire_rank).alias("average_precision"),
    )


def compute_segment_quality(
    decoded_log: DataFrame, threshold: float = HIRE_THRESHOLD
) -> DataFrame:
    """Compute positive-class metrics and ROC AUC for each value of each categorical column."""
    segment_keys = ["category", "category_value"]
    unpivoted = unpivot_categories(
        decoded_log, "predicted_probability", "actual_outcome"
    )
    counts = evaluation.count_logged_outcomes_by_score(unpivoted, segment_keys)
    return evaluation.summarize_metrics(counts, segment_keys, threshold).selectExpr(
        *segment_keys,
        "positives + negatives AS labelled",
        "positives AS hires",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def compute_trailing_roc_auc(
    log: DataFrame, window: timedelta = DAY, num_bins: int = 2048
) -> DataFrame:
    """Compute ROC AUC over a trailing window every hour, treating scores in the same bin as ties.

    The log is pre-aggregated into hourly bins, so the cost per tick does not depend on traffic.
    """
    hourly_counts = evaluation.count_outcomes_by_score(
        log.withColumn("hour_start", bucket_start("ts", HOUR)),
        F.floor(F.col("predicted_probability") * num_bins),
        F.col("actual_outcome"),
        ["hour_start"],
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    windowed_counts = hourly_counts.withColumn(
        "tick", F.explode(ticks_covering("hour_start", window, HOUR))
    )
    score_desc_window = Window.partitionBy("tick").orderBy(F.desc("score"))
    return (
        windowed_counts.groupBy("tick", "score")
        .agg(*totals)
        .withColumn("hits", F.sum("positives").over(score_desc_window))
        .groupBy("tick")
        .agg(*totals, evaluation.roc_auc().alias("roc_auc"))
    )
