"""Compute data drift, model quality and concept drift at every tick of the prediction log.

At tick T, the *recent* window is ``[T - recent, T)`` and the *baseline* window immediately precedes
it. A tick is skipped if either window is empty.

The log is first pre-aggregated into *pane counts*: row counts per short time bucket (pane), feature
and value. The counts are additive, so overlapping windows never duplicate log rows, and a streaming
query can maintain the same counts incrementally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, BASELINE_F1, CATEGORICAL_COLUMNS, HIRE_THRESHOLD
from shortlist.functions import clock
from shortlist.functions.arrays import array_literal
from shortlist.functions.measures import (
    CONFUSION_CELLS,
    confusion_cell,
    predicts_hire,
    classification_metrics,
)
from shortlist.functions.text import skill_positions
from shortlist.operators.feedback import apply_feedback, with_target_predictions
from shortlist.operators.joins import lookup_join
from shortlist.operators.ordered import with_rank
from shortlist.operators.payloads import decode_payloads, with_parsed_payload
from shortlist.operators.ticks import fill_missing_ticks
from shortlist.period import ALL_TIME, Period, TimeRanges
from shortlist.session import materialize, repartition_small_input

# Maps each model quality metric to its name in the drift table.
QUALITY_METRICS = {
    "f1": "model_f1_score",
    "accuracy": "model_accuracy_score",
    "precision": "model_precision_score",
    "recall": "model_recall_score",
    "f1_drop": "concept_drift_f1_drop",
}

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-9

# Pseudo-feature holding a row's confusion matrix cell, or null if the row has no outcome.
_CONFUSION_FEATURE = "verdict"
_PANE_KEY = ("pane", "feature", "value")
_EVALUATED_CONDITION = "recent_rows > 0 AND baseline_rows > 0"


@dataclass(frozen=True)
class DriftSettings:
    """Drift monitor configuration. The tick interval equals the ``recent`` window length.

    Feedback is included in a tick if it arrives before the tick plus ``label_delay``.
    """

    recent: timedelta = timedelta(minutes=5)
    baseline: timedelta = timedelta(minutes=10)
    keywords: Sequence[str] = ("python",)
    threshold: float = HIRE_THRESHOLD
    baseline_f1: float = BASELINE_F1
    label_delay: timedelta = timedelta()

    def __post_init__(self) -> None:
        if min(self.recent, self.baseline) <= timedelta():
            raise ValueError("Both windows need a positive length")

    @property
    def reach(self) -> timedelta:
        """The total lookback of a tick, covering both windows."""
        return self.recent + self.baseline

    @property
    def pane(self) -> timedelta:
        """The pane length: the greatest common divisor of the two window lengths."""
        return timedelta(
            microseconds=math.gcd(*map(clock.micros, (self.recent, self.baseline)))
        )

    def inputs_of(self, ticks: TimeRanges) -> TimeRanges:
        """Return the time ranges of the predictions and feedback that the given ticks depend on."""
        return ticks.widened(self.reach, self.label_delay)


def observe(log: DataFrame, settings: DriftSettings) -> DataFrame:
    """Replace the payloads with a ``features`` map of category values and keyword flags."""
    map_args = [
        column for name in CATEGORICAL_COLUMNS for column in (F.lit(name), name)
    ]
    for keyword in dict.fromkeys(map(str.lower, settings.keywords)):
        has_keyword = F.lower(APPLICANT.text).contains(keyword)
        map_args += [F.lit(f"skill_{keyword}"), has_keyword.cast("string")]
    decoded = decode_payloads(log, texts=[APPLICANT] if settings.keywords else ())
    passthrough_cols = [name for name in log.columns if name in decoded.columns]
    return decoded.select(*passthrough_cols, F.create_map(*map_args).alias("features"))


def count_feature_values(observations: DataFrame, settings: DriftSettings) -> DataFrame:
    """Count rows per pane, feature and value, recording the first occurrence as ``first_seen``."""
    feature_values = observations.select(
        clock.bucket_start("ts", settings.pane).alias("pane"),
        clock.event_sort_key("ts", "id").alias("first_seen"),
        F.lit(1).alias("rows"),
        "features",
    ).select("*", F.explode("features").alias("feature", "value"))
    return add_up(feature_values)


def count_confusion_cells(outcomes: DataFrame, settings: DriftSettings) -> DataFrame:
    """Count rows per pane and confusion matrix cell, using ``actual_outcome`` as the label."""
    predicted = predicts_hire("predicted_probability", settings.threshold)
    confusion_cells = outcomes.select(
        clock.bucket_start("ts", settings.pane).alias("pane"),
        F.lit(_CONFUSION_FEATURE).alias("feature"),
        confusion_cell(F.col("actual_outcome"), predicted).alias("value"),
        F.lit(None).cast("decimal(38, 0)").alias("first_seen"),
        F.lit(1).alias("rows"),
    )
    return add_up(confusion_cells)


def count_on_time_confusion_cells(
    log: DataFrame, feedback: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Run :func:`count_confusion_cells`, ignoring feedback that is too late for a row's tick."""
    return count_confusion_cells(
        apply_on_time_feedback(log, feedback, settings), settings
    )


def apply_on_time_feedback(
    log: DataFrame, feedback: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Apply to the log only the feedback that arrived in time for its target prediction's tick."""
    tick = clock.next_tick("prediction_ts", settings.recent)
    is_on_time = F.col("feedback_ts") < clock.shift_timestamp(
        tick, settings.label_delay
    )
    return apply_feedback(
        log, with_target_predictions(feedback, log).filter(is_on_time)
    )


def add_up(counts: DataFrame) -> DataFrame:
    """Sum pane counts by pane, feature and value, keeping the earliest ``first_seen``."""
    grouped = counts.groupBy(*_PANE_KEY)
    return grouped.agg(
        F.sum("rows").alias("rows"), F.min("first_seen").alias("first_seen")
    )


def compute_pane_counts(
    log: DataFrame, feedback: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Aggregate a log into the pane counts required by :func:`compute_tick_metrics`."""
    confusion_counts = count_on_time_confusion_cells(log, feedback, settings)
    return count_feature_values(observe(log, settings), settings).union(
        confusion_counts
    )


def compute_tick_metrics(counts: DataFrame, settings: DriftSettings) -> DataFrame:
    """Compute the drift table rows for every tick whose windows overlap the given pane counts.

    A feature's drift is the absolute change in the share of its baseline mode. Keyword features are
    binary, so their drift is also the change in the share of applicants who mention the keyword.
    """
    return compute_window_metrics(explode_panes_to_windows(counts, settings), settings)


def explode_panes_to_windows(panes: DataFrame, settings: DriftSettings) -> DataFrame:
    """Emit each pane once per ``tick`` that covers it, then apply :func:`with_window_counts`."""
    ticks = clock.ticks_covering("pane", settings.reach, settings.recent)
    return with_window_counts(
        panes.withColumn("tick", F.explode(ticks)), F.col("tick"), settings
    )


def with_window_counts(
    panes: DataFrame, tick: Column, settings: DriftSettings
) -> DataFrame:
    """Assign each pane's ``rows`` to ``recent`` or ``baseline``, by its window at ``tick``."""
    is_recent = clock.shift_timestamp("pane", settings.recent) >= tick
    with_recent = panes.withColumn(
        "recent", F.when(is_recent, F.col("rows")).otherwise(0)
    )
    return with_recent.withColumn("baseline", F.col("rows") - F.col("recent"))


def compute_window_metrics(
    window_counts: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Compute tick metrics from counts already assigned to windows. Supports streaming input."""
    share_change = F.expr(
        "abs(mode.recent / recent_rows - mode.baseline / baseline_rows)"
    )
    data_drift = _metric_struct(
        F.concat(F.lit("data_drift_"), "feature"), share_change, F.col("feature")
    )
    quality = [
        _metric_struct(F.lit(QUALITY_METRICS[name]), metric, F.lit(None))
        for name, metric in classification_metrics(settings.baseline_f1).items()
    ]
    metrics = F.when(
        F.col("feature") == _CONFUSION_FEATURE, F.array(*quality)
    ).otherwise(F.array(data_drift))
    feature_stats = _aggregate_by_feature(
        _aggregate_window_counts(window_counts)
    ).filter(_EVALUATED_CONDITION)
    return feature_stats.select("tick", F.inline(metrics)).filter(
        "metric_value IS NOT NULL"
    )


def compute_window_sizes(
    counts: DataFrame, settings: DriftSettings, period: Period = ALL_TIME
) -> DataFrame:
    """Return both windows' row counts and an ``evaluated`` flag per tick, with gaps zero-filled."""
    confusion_counts = explode_panes_to_windows(
        counts.filter(F.col("feature") == _CONFUSION_FEATURE), settings
    )
    feature_stats = _aggregate_by_feature(_aggregate_window_counts(confusion_counts))
    sizes = feature_stats.select("tick", "recent_rows", "baseline_rows")
    filled = fill_missing_ticks(sizes, settings.recent, period).fillna(0)
    return filled.withColumn("evaluated", F.expr(_EVALUATED_CONDITION))


def compute_category_shares(log: DataFrame, settings: DriftSettings) -> DataFrame:
    """Compute the recent and baseline share of each category value per evaluated tick."""
    counts = count_feature_values(
        observe(log, replace(settings, keywords=())), settings
    )
    value_counts = materialize(
        _aggregate_window_counts(explode_panes_to_windows(counts, settings))
    )
    feature_stats = _aggregate_by_feature(value_counts).filter(_EVALUATED_CONDITION)
    return lookup_join(
        value_counts, feature_stats, "tick", "feature", how="inner"
    ).selectExpr(
        "tick",
        "feature AS category",
        "value AS category_value",
        "recent / recent_rows AS recent_share",
        "baseline / baseline_rows AS baseline_share",
        "value = mode.value AS is_baseline_mode",
    )


def compute_skill_drift(
    log: DataFrame, skills: Sequence[str], settings: DriftSettings
) -> DataFrame:
    """Compute the recent and baseline share of applicants with each skill per evaluated tick."""
    # Append a sentinel index (one past the last skill) to every row, so its count is the row total.
    total_index = len(skills)
    positions = F.array_append(
        skill_positions(F.lower(APPLICANT.text), skills), total_index
    )
    pane_counts = (
        with_parsed_payload(repartition_small_input(log), APPLICANT)
        .select("ts", F.explode(positions).alias("position"))
        .groupBy(clock.bucket_start("ts", settings.pane).alias("pane"), "position")
        .agg(F.count("*").alias("rows"))
    )
    tick_counts = (
        explode_panes_to_windows(pane_counts, settings)
        .groupBy("tick", "position")
        .agg(
            F.expr("struct(sum(recent) AS recent, sum(baseline) AS baseline)").alias(
                "rows"
            )
        )
        .groupBy("tick")
        .agg(
            F.expr("map_from_entries(collect_list(struct(position, rows)))").alias(
                "rows"
            )
        )
        .filter(f"rows[{total_index}].recent > 0 AND rows[{total_index}].baseline > 0")
    )
    exploded_skills = F.posexplode(array_literal(skills, "string")).alias(
        "position", "skill"
    )
    shares = [
        f"coalesce(rows[position].{window}, 0) / rows[{total_index}].{window} AS {window}_share"
        for window in ("recent", "baseline")
    ]
    per_skill = tick_counts.select("*", exploded_skills).selectExpr(
        "tick", "skill", *shares
    )
    return per_skill.withColumn("drift", F.expr("abs(recent_share - baseline_share)"))


def find_f1_drop_episodes(metrics: DataFrame, settings: DriftSettings) -> DataFrame:
    """Find runs of consecutive ticks in a drift table where F1 is below the baseline."""
    f1_drops = metrics.filter(
        (metrics.metric_name == QUALITY_METRICS["f1_drop"])
        & (metrics.metric_value > TOLERANCE)
    )
    ranked = with_rank(f1_drops, [], [F.unix_micros("tick")])
    # Gaps and islands: tick - rank * interval is constant within a run of consecutive ticks.
    run_id = F.unix_micros("tick") - F.col("rank") * clock.micros(settings.recent)
    episodes = ranked.groupBy(run_id.alias("run")).agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.count("*").alias("ticks"),
        F.max("metric_value").alias("max_drop"),
        F.avg("metric_value").alias("mean_drop"),
    )
    return episodes.drop("run")


def is_quality_metric() -> Column:
    """Return a predicate matching the drift table rows that depend on outcomes."""
    return F.col("metric_name").isin(*QUALITY_METRICS.values())


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each metric's old and new value, labeled as inserted, deleted, updated or kept."""
    join_keys = ["tick", "metric_name"]
    joined = old.selectExpr(*join_keys, "metric_value AS old_value").join(
        new.selectExpr(*join_keys, "metric_value AS new_value"), join_keys, "full"
    )
    action = (
        F.when(joined.old_value.isNull(), "inserted")
        .when(joined.new_value.isNull(), "deleted")
        .when(F.abs(joined.new_value - joined.old_value) > TOLERANCE, "updated")
        .otherwise("kept")
    )
    return joined.withColumn("action", action)


def _aggregate_window_counts(window_counts: DataFrame) -> DataFrame:
    return window_counts.groupBy("tick", "feature", "value").agg(
        F.sum("recent").alias("recent"),
        F.sum("baseline").alias("baseline"),
        F.expr("min(first_seen) FILTER (WHERE baseline > 0)").alias("first_seen"),
    )


def _aggregate_by_feature(value_counts: DataFrame) -> DataFrame:
    """Compute window totals, the baseline mode and recent confusion counts per tick and feature.

    Ties for the mode are broken by the earliest ``first_seen``.
    """
    return value_counts.groupBy("tick", "feature").agg(
        F.sum("recent").alias("recent_rows"),
        F.sum("baseline").alias("baseline_rows"),
        F.expr(
            "min_by(struct(value, recent, baseline), struct(-baseline, first_seen)) AS mode"
        ),
        *[
            F.expr(f"sum(IF(value = '{cell}', recent, 0))").alias(cell)
            for cell in CONFUSION_CELLS
        ],
    )


def _metric_struct(name: Column, value: Column, feature: Column) -> Column:
    return F.struct(
        name.alias("metric_name"),
        value.alias("metric_value"),
        feature.alias("feature_name"),
    )
