"""Model quality at each tick, using only feedback received before the tick.

Such feedback falls in the same recent window as the prediction it targets, so each window can be
aggregated independently into *quality panes*. Each pane holds the prediction count, the number of
predictions with feedback, and the confusion matrix counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions import clock
from shortlist.functions.measures import (
    CONFUSION_CELLS,
    confusion_cell,
    predicts_hire,
    classification_metrics,
)
from shortlist.operators.drift import DriftSettings, apply_on_time_feedback

COUNT_COLUMNS = ("predictions", "answered", *CONFUSION_CELLS)


def confusion_cell_flags(
    outcome_col: str, settings: DriftSettings
) -> dict[str, Column]:
    """Return a 0/1 flag per confusion matrix cell, comparing the prediction to ``outcome_col``."""
    predicted = predicts_hire("predicted_probability", settings.threshold)
    cell = confusion_cell(F.col(outcome_col), predicted)
    return {name: cell.eqNullSafe(name).cast("int") for name in CONFUSION_CELLS}


def add_up(counts: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum the quality pane count columns by ``group_keys``."""
    return counts.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def compute_quality_panes(
    log: DataFrame, feedback: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Aggregate the prediction log and its on-time feedback into quality panes."""
    has_feedback = F.col("feedback_id").isNotNull().cast("int")
    cell_flags = confusion_cell_flags("actual_outcome", settings)
    count_exprs = {"predictions": F.lit(1), "answered": has_feedback, **cell_flags}
    outcomes = apply_on_time_feedback(log, feedback, settings).withColumns(count_exprs)
    return add_up(outcomes, clock.bucket_start("ts", settings.pane).alias("pane"))


def compute_tick_quality(panes: DataFrame, settings: DriftSettings) -> DataFrame:
    """Compute recent counts and quality metrics for ticks with both baseline and recent data."""
    ticks = F.explode(clock.ticks_covering("pane", settings.reach, settings.recent))
    is_recent = clock.shift_timestamp("pane", settings.recent) >= F.col("tick")
    totals = (
        panes.withColumn("tick", ticks)
        .groupBy("tick")
        .agg(
            F.bool_or(~is_recent).alias("has_baseline"),
            *[
                F.sum(F.when(is_recent, F.col(name))).alias(name)
                for name in COUNT_COLUMNS
            ],
        )
    )
    return totals.filter("has_baseline AND predictions > 0").select(
        "tick",
        "predictions",
        "answered",
        sum(map(F.col, CONFUSION_CELLS)).alias("labelled"),
        *[
            value.alias(name)
            for name, value in classification_metrics(settings.baseline_f1).items()
        ],
    )
