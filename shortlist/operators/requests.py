"""Validate scoring requests, then score and rank their applicants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, PAIR_KEY_COLUMNS, JOB, PairSide
from shortlist.functions.arrays import array_literal, evaluate_once
from shortlist.functions.json_values import (
    as_list,
    as_object,
    is_object,
    is_string,
    with_json_object,
)
from shortlist.functions.measures import descending_score_key, sigmoid
from shortlist.functions.text import join_texts
from shortlist.model import Model
from shortlist.operators.scoring import pair_logit, with_part
from shortlist.session import repartition_small_input


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its parsed content and rejection ``reason``, if any.

    A request is valid if its job and every applicant have all required fields as JSON strings. One
    invalid applicant rejects the whole request. ``body_json`` is kept for rejected requests only.
    A bad body never fails the batch: valid JSON beyond Spark's limits is rejected as 'too_large'.
    """
    deduplicated = repartition_small_input(requests.dropDuplicates(["request_id"]))
    parsed = with_json_object(deduplicated, "body_json", "body").withColumns(
        {
            "job": F.col("body")["job"],
            "applicants": as_list(F.col("body")["applicants"]),
        }
    )
    invalid_applicants = F.filter(
        "applicants", lambda applicant: ~_has_required_fields(applicant, APPLICANT)
    )
    parse_error = F.when(is_object("body_json"), "too_large").otherwise("unreadable")
    reason = (
        F.when(F.col("body").isNull(), parse_error)
        .when(~_has_required_fields(F.col("job"), JOB), "bad_job")
        .when(F.col("applicants").isNull(), "bad_list")
        .when(F.col("bad_applicants") > 0, "bad_applicant")
    )
    validated = parsed.withColumn(
        "bad_applicants", F.array_size(invalid_applicants)
    ).withColumn("reason", reason)
    return validated.select(
        "request_id",
        "ts",
        "reason",
        "bad_applicants",
        _cast_to_struct(F.col("job"), JOB).alias("job"),
        F.transform(
            "applicants", lambda applicant: _cast_to_struct(applicant, APPLICANT)
        ).alias("applicants"),
        F.when(F.col("reason").isNotNull(), F.col("body_json")).alias("body_json"),
    )


def filter_valid_requests(validated: DataFrame) -> DataFrame:
    """Return the valid requests, with a ``job`` struct and an array of ``applicants`` structs."""
    return validated.filter("reason IS NULL").drop(
        "reason", "bad_applicants", "body_json"
    )


def filter_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw body and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "request_id", "ts", "body_json", "reason"
    )


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Return each request's validity, rejection reason, and total and invalid applicant counts."""
    return validated.selectExpr(
        "request_id",
        "reason IS NULL AS valid",
        "reason",
        "array_size(applicants) AS applicants",
        "bad_applicants",
    )


def explode_request_pairs(valid_requests: DataFrame) -> DataFrame:
    """Explode requests to one row per applicant, with a 0-based index and both sides' fields."""
    exploded = valid_requests.select("*", _explode_applicants())
    return exploded.select(
        "request_id", "applicant_index", "ts", "job.*", "applicant.*"
    )


def score_requests(
    valid_requests: DataFrame, model: Model, first_id: Column
) -> DataFrame:
    """Return a prediction log row per applicant, with ids starting at each request's ``first_id``.

    Each job is encoded only once.
    """
    scored_jobs = _unpack_and_score_side(valid_requests, model, JOB)
    exploded = scored_jobs.select("*", _explode_applicants())
    exploded = exploded.withColumn("id", first_id + F.col("applicant_index"))
    return to_predictions(_unpack_and_score_side(exploded, model, APPLICANT), model)


def to_predictions(pairs: DataFrame, model: Model) -> DataFrame:
    """Build prediction log rows from pairs that have an id, both score parts and both payloads."""
    return pairs.select(
        "request_id",
        "applicant_index",
        "ts",
        *PAIR_KEY_COLUMNS,
        sigmoid(pair_logit(model)).alias("predicted_probability"),
        F.lit(None).cast("boolean").alias("actual_outcome"),
        APPLICANT.payload,
        JOB.payload,
        F.lit(model.version).alias("model_version"),
        "id",
    )


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Rank each request's applicants by descending probability, breaking ties by list order."""
    # Each request arrived as a single row, so its window partition fits in one task.
    request_window = Window.partitionBy("request_id").orderBy(
        descending_score_key("predicted_probability"), "applicant_index"
    )
    return predictions.select(
        "request_id",
        "applicant_index",
        "ts",
        *PAIR_KEY_COLUMNS,
        F.col("predicted_probability").alias("probability"),
        F.row_number().over(request_window).alias("rank"),
    )


def _explode_applicants() -> Column:
    return F.posexplode("applicants").alias("applicant_index", APPLICANT.name)


def _has_required_fields(value: Column, side: PairSide) -> Column:
    required_fields = array_literal(side.members, "string")
    return evaluate_once(
        as_object(value),
        lambda fields: F.forall(required_fields, lambda name: is_string(fields[name])),
    )


def _cast_to_struct(value: Column, side: PairSide) -> Column:
    return value.try_cast(
        f"struct<{', '.join(f'{name}: string' for name in side.members)}>"
    )


def _unpack_and_score_side(rows: DataFrame, model: Model, side: PairSide) -> DataFrame:
    """Flatten a side's struct column and add its JSON payload and score part."""
    unpacked = rows.select(
        "*", f"{side.name}.*", F.to_json(side.name).alias(side.payload)
    )
    return with_part(unpacked, model, side, join_texts(side.text_members))
