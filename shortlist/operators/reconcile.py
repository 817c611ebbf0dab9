"""Detect training-serving skew by comparing logged inputs with those built from the exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, PAIR_KEY_COLUMNS, JOB, SIDES, PairSide
from shortlist.functions.clock import utc_day
from shortlist.functions.text import collapse_whitespace, or_blank
from shortlist.operators import pairs, payloads
from shortlist.operators.exports import Exports
from shortlist.session import materialize, repartition_small_input

_COMPARISON_RESULTS = ("unreadable", "unknown", "different", "equal")


def compare_inputs(log: DataFrame, exports: Exports) -> DataFrame:
    """Count log rows by comparison result, per day and input.

    The first matching result applies: 'unreadable' if the side's payload cannot be parsed,
    'unknown' if its code is not in the exports, otherwise 'different' or 'equal'. Texts are
    whitespace-normalized and hashed before the joins, so only their digests are shuffled.
    """
    df = repartition_small_input(log)
    for side in SIDES:
        df = payloads.with_parsed_payload(df, side).withColumns(
            {
                side.text: collapse_whitespace(side.text),
                f"{side.name}_readable": payloads.is_payload_readable(side),
            }
        )
    input_structs = [
        F.when(F.col(f"{side.name}_readable"), _inputs_struct(side)).alias(
            f"logged_{side.name}"
        )
        for side in SIDES
    ]
    logged = payloads.with_categories(df).select(
        "id", "ts", *PAIR_KEY_COLUMNS, *input_structs
    )
    profiles = {
        APPLICANT: pairs.build_applicant_profiles(exports),
        JOB: pairs.build_job_profiles(exports),
    }
    exported = {
        side.code: profile.select(
            side.code, _inputs_struct(side).alias(f"exported_{side.name}")
        )
        for side, profile in profiles.items()
    }
    comparisons = F.array(
        *[_compare_input(side, name) for side in SIDES for name in _input_names(side)]
    )
    counts = [
        F.count_if(F.col("finding") == result).alias(f"{result}_rows")
        for result in _COMPARISON_RESULTS
    ]
    mismatch_rate = F.expr("try_divide(different_rows, different_rows + equal_rows)")
    return (
        pairs.join_export_tables(materialize(logged), exported, ["id"])
        .select(utc_day("ts").alias("day"), F.inline(comparisons))
        .groupBy("day", "input_name")
        .agg(*counts)
        .withColumn("different_share", mismatch_rate)
    )


def _input_names(side: PairSide) -> tuple[str, ...]:
    return f"{side.name}_text", *side.categories


def _inputs_struct(side: PairSide) -> Column:
    values = F.unhex(F.sha2(side.text, 256)), *map(or_blank, side.categories)
    return F.struct(
        *[value.alias(name) for value, name in zip(values, _input_names(side))]
    )


def _compare_input(side: PairSide, name: str) -> Column:
    logged = F.col(f"logged_{side.name}")
    exported = F.col(f"exported_{side.name}")
    unreadable, unknown, different, equal = _COMPARISON_RESULTS
    result = (
        F.when(logged.isNull(), unreadable)
        .when(exported.isNull(), unknown)
        .when(logged[name] != exported[name], different)
        .otherwise(equal)
    )
    return F.struct(F.lit(name).alias("input_name"), result.alias("finding"))
