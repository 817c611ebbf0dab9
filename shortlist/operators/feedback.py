"""Join hiring feedback to the predictions it refers to.

The *target* of a complete feedback event is the latest prediction for its job and applicant logged
at or before the event. A prediction's *final outcome* comes from its latest feedback event, and
falls back to the outcome stored in the log if there is none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT_CODE, PAIR_KEY_COLUMNS, JOB_CODE
from shortlist.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    bucket_start,
    event_sort_key,
    next_tick,
)
from shortlist.operators.joins import lookup_join, salted_lookup_join
from shortlist.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from shortlist.session import materialize, reusable

_COMPLETE_CONDITION = (
    f"{JOB_CODE} IS NOT NULL AND {APPLICANT_CODE} IS NOT NULL AND was_hired IS NOT NULL"
)
_FEEDBACK_COLUMNS = ("feedback_id", "feedback_ts", *PAIR_KEY_COLUMNS, "was_hired")


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction and the ``predictions`` count for each job-applicant pair."""
    latest_columns = [
        F.max_by(name, "logged").alias(name)
        for name in ("id", "ts", "predicted_probability", "actual_outcome")
    ]
    by_pair = log.withColumn("logged", event_sort_key("ts", "id")).groupBy(
        *PAIR_KEY_COLUMNS
    )
    return by_pair.agg(*latest_columns, F.count("*").alias("predictions"))


def filter_to_matching_pairs(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows whose job-applicant pair occurs in ``reference``, the only rows it can affect."""
    return lookup_join(
        rows,
        reference.select(*PAIR_KEY_COLUMNS).distinct(),
        *PAIR_KEY_COLUMNS,
        how="left_semi",
    )


def with_target_predictions(feedback: DataFrame, log: DataFrame) -> DataFrame:
    """Deduplicate feedback and add its target's ``prediction_id`` and ``prediction_ts``, if any.

    This is an as-of join: feedback and predictions are unioned into one timeline per pair, and each
    event takes the latest preceding prediction. The cost stays linear even for a pair with many
    predictions and feedback events.
    """
    predictions = log.selectExpr(
        *PAIR_KEY_COLUMNS, "unix_micros(ts) AS at", "struct(ts, id) AS prediction"
    )
    feedback_events = feedback.selectExpr(
        *PAIR_KEY_COLUMNS, "unix_micros(feedback_ts) AS at", "feedback_id", "was_hired"
    ).distinct()
    timeline = predictions.unionByName(feedback_events, allowMissingColumns=True)
    # Nulls sort first, so predictions precede feedback events with the same timestamp.
    order_by = ["at", "feedback_id", "prediction.id"]
    with_targets = with_running_aggregates(
        timeline, PAIR_KEY_COLUMNS, order_by, target=running_max("prediction")
    )
    return with_targets.filter("feedback_id IS NOT NULL").selectExpr(
        "feedback_id",
        "timestamp_micros(at) AS feedback_ts",
        *PAIR_KEY_COLUMNS,
        "was_hired",
        f"IF({_COMPLETE_CONDITION}, target.id, NULL) AS prediction_id",
        f"IF({_COMPLETE_CONDITION}, target.ts, NULL) AS prediction_ts",
    )


def filter_accepted_feedback(feedback_events: DataFrame) -> DataFrame:
    """Return the feedback events that have a target prediction."""
    return feedback_events.filter("prediction_id IS NOT NULL")


def filter_rejected_feedback(feedback_events: DataFrame) -> DataFrame:
    """Return unmatched feedback, with the ``verdict`` 'invalid' if incomplete, else 'orphan'."""
    return feedback_events.filter("prediction_id IS NULL").select(
        *_FEEDBACK_COLUMNS, _rejection_reason().alias("verdict")
    )


def get_latest_feedback(feedback_events: DataFrame) -> DataFrame:
    """Return ``feedback_id`` and ``was_hired`` from the latest event for each ``prediction_id``."""
    accepted = filter_accepted_feedback(feedback_events).withColumn(
        "made", event_sort_key("feedback_ts", "feedback_id")
    )
    return accepted.groupBy("prediction_id").agg(
        *[F.max_by(name, "made").alias(name) for name in ("feedback_id", "was_hired")]
    )


def classify_feedback(feedback_events: DataFrame) -> DataFrame:
    """Label each event as 'invalid', 'orphan', 'superseded' (by a later event) or 'applied'."""
    applied = get_latest_feedback(feedback_events).select(
        "feedback_id", F.lit("applied").alias("stands")
    )
    verdict = F.when(F.col("prediction_id").isNull(), _rejection_reason()).otherwise(
        F.coalesce("stands", F.lit("superseded"))
    )
    joined = feedback_events.join(applied, "feedback_id", "left")
    return joined.select("feedback_id", verdict.alias("verdict"), "prediction_id")


def apply_feedback(log: DataFrame, feedback_events: DataFrame) -> DataFrame:
    """Overwrite ``actual_outcome`` from the latest matched event, and add its ``feedback_id``."""
    joined = log.join(
        get_latest_feedback(feedback_events),
        F.col("id") == F.col("prediction_id"),
        "left",
    )
    updated = joined.withColumn(
        "actual_outcome", F.coalesce("was_hired", "actual_outcome")
    )
    return updated.drop("prediction_id", "was_hired")


def with_final_outcomes(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the log with all feedback applied, including late-arriving events."""
    return apply_feedback(log, with_target_predictions(feedback, log))


def compute_traffic_totals(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one row with the prediction count and the accepted feedback counts by outcome.

    An event has a target if its pair's first prediction is at or before it, so the as-of join is
    not needed.
    """
    pair = F.struct(*PAIR_KEY_COLUMNS).alias("pair")
    first_logged = log.groupBy(pair).agg(F.min("ts").alias("first_logged"))
    feedback_events = reusable(
        feedback.select("feedback_id", "feedback_ts", "was_hired", pair).distinct()
    )
    joined = salted_lookup_join(
        feedback_events, {"pair": first_logged}, ["feedback_id"]
    )
    outcome_counts = joined.filter("first_logged <= feedback_ts").selectExpr(
        "count_if(was_hired) AS hired_feedback",
        "count_if(NOT was_hired) AS not_hired_feedback",
    )
    return outcome_counts.select(
        log.agg(F.count("*")).scalar().alias("predictions"), "*"
    )


def feedback_coverage(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute hourly feedback coverage and delay, and how much arrives before the next tick."""
    per_prediction = (
        filter_accepted_feedback(with_target_predictions(feedback, log))
        .groupBy("prediction_id", "prediction_ts")
        .agg(
            F.min("feedback_ts").alias("first_call"),
            (F.min("was_hired") != F.max("was_hired")).alias("corrected"),
        )
    )
    delays = materialize(
        per_prediction.select(
            bucket_start("prediction_ts", HOUR).alias("hour_start"),
            (F.unix_micros("first_call") - F.unix_micros("prediction_ts")).alias(
                "delay"
            ),
            (F.col("first_call") < next_tick("prediction_ts", FIVE_MINUTES)).alias(
                "in_time"
            ),
            "corrected",
        )
    )
    hourly_feedback = delays.groupBy("hour_start").agg(
        F.count("*").alias("answered"),
        F.count_if("in_time").alias("answered_in_time"),
        F.count_if("corrected").alias("corrected"),
        (F.max("delay") / 1e6).alias("max_delay_s"),
    )
    hourly_predictions = log.groupBy(bucket_start("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("predictions")
    )
    count_columns = ["answered", "answered_in_time", "corrected"]
    return (
        hourly_predictions.join(
            _with_median_delay(hourly_feedback, delays), "hour_start", "left"
        )
        .fillna(0, count_columns)
        .select(
            "hour_start", "predictions", *count_columns, "median_delay_s", "max_delay_s"
        )
    )


def _with_median_delay(hourly_feedback: DataFrame, delays: DataFrame) -> DataFrame:
    """Add the exact median delay by rank; the built-in collects an hour's delays in one task."""
    delay_counts = delays.groupBy("hour_start", "delay").agg(F.count("*").alias("rows"))
    cumulative_counts = with_running_aggregates(
        delay_counts, ["hour_start"], ["delay"], reached=RunningAggregate("rows")
    )
    median_rows = lookup_join(cumulative_counts, hourly_feedback, "hour_start").filter(
        "answered BETWEEN 2 * (reached - rows) AND 2 * reached"
    )
    return median_rows.groupBy(*hourly_feedback.columns).agg(
        (F.avg("delay") / 1e6).alias("median_delay_s")
    )


def _rejection_reason() -> Column:
    return F.expr(f"IF({_COMPLETE_CONDITION}, 'orphan', 'invalid')")
