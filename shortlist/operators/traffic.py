"""Analyze logged traffic: rescoring, training-serving drift, vocabulary coverage and reach."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT_CODE,
    CATEGORICAL_COLUMNS,
    HIRE_THRESHOLD,
    JOB_CODE,
    SIDES,
    PairSide,
)
from shortlist.functions.arrays import array_sum
from shortlist.functions.clock import HOUR, bucket_start, utc_day
from shortlist.functions.measures import predicts_hire, sigmoid
from shortlist.functions.text import tokens, remove_stop_words
from shortlist.model import FeatureSpace, Model
from shortlist.operators import features, payloads, scoring
from shortlist.operators.heavy_hitters import find_heavy_hitters
from shortlist.operators.joins import (
    broadcast_if_small,
    lookup_join,
    derive_per_distinct_value,
)
from shortlist.operators.ordered import RunningAggregate, with_running_aggregates
from shortlist.operators.vocabulary import unpivot_categories, count_category_values
from shortlist.session import materialize, repartition_small_input

# Log2 of the HyperLogLog sketch size; 15 gives a standard error of 0.6%.
_SKETCH_SIZE_BITS = 15


def rescore(
    log: DataFrame, model: Model, threshold: float = HIRE_THRESHOLD
) -> DataFrame:
    """Rescore every logged input with ``model`` and report how the hiring decision changes."""

    def add_part(side: PairSide, distinct: DataFrame) -> DataFrame:
        parsed = payloads.with_parsed_payload(distinct, side)
        return scoring.with_text_parts(
            parsed, {scoring.part_column(side): model}, side, side.text
        )

    rows = derive_per_distinct_value(
        log, {side.payload: partial(add_part, side) for side in SIDES}, "id"
    )
    rows = scoring.with_category_logit(
        payloads.with_categories(rows), model, CATEGORICAL_COLUMNS, "segment"
    )
    probability = sigmoid(scoring.pair_logit(model) + F.col("segment"))
    old_decision, new_decision = (
        predicts_hire(f"{prefix}_probability", threshold) for prefix in ("old", "new")
    )
    change = (
        F.when(new_decision.isNull(), "unreadable")
        .when(new_decision & ~old_decision, "promoted")
        .when(old_decision & ~new_decision, "demoted")
        .otherwise("same")
    )
    return rows.select(
        "id",
        F.col("predicted_probability").alias("old_probability"),
        F.when(F.col("payloads_readable"), probability).alias("new_probability"),
    ).withColumn("change", change)


def training_serving_drift(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the drift between logged and training value distributions per day and category."""
    training_counts = materialize(count_category_values(pairs))
    training_stats = training_counts.groupBy("category").agg(
        F.sum("pairs").alias("all_pairs"),
        F.max("pairs").alias("mode_pairs"),
        F.expr("min_by(category_value, struct(-pairs, category_value))").alias(
            "training_mode"
        ),
    )
    decoded = payloads.decode_payloads(log, texts=()).withColumn("day", utc_day("ts"))
    serving_counts = materialize(
        unpivot_categories(decoded, "day")
        .groupBy("day", "category", "category_value")
        .agg(F.count("*").alias("rows"))
    )
    daily_totals = serving_counts.groupBy("day", "category").agg(
        F.sum("rows").alias("all_rows")
    )
    value_counts = lookup_join(
        lookup_join(serving_counts, daily_totals, "day", "category"),
        training_counts,
        "category",
        "category_value",
    )
    # Both distributions sum to 1, so total variation distance is the sum of positive differences.
    # This avoids adding a row for every training value missing from a day.
    excess_share = "greatest(rows / all_rows - coalesce(pairs / all_pairs, 0), 0)"
    mode_share = "sum(IF(category_value = training_mode, rows / all_rows, 0))"
    return (
        value_counts.join(
            broadcast_if_small(training_stats, len(CATEGORICAL_COLUMNS)),
            "category",
            "left",
        )
        .groupBy("day", "category", "training_mode")
        .agg(
            F.expr(f"abs({mode_share} - max(mode_pairs / all_pairs))").alias(
                "mode_drift"
            ),
            F.expr(f"sum({excess_share})").alias("total_variation"),
            F.expr("sum(IF(pairs IS NULL, rows, 0)) / max(all_rows)").alias(
                "unseen_share"
            ),
        )
    )


def compute_vocabulary_coverage(log: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Count tokens, out-of-vocabulary tokens and rows with no known token per day, model and side."""
    token_counters = {
        side.payload: partial(_count_tokens, models, side) for side in SIDES
    }
    token_counts = derive_per_distinct_value(log, token_counters, "id")
    per_text = token_counts.select(
        "ts", F.inline(F.concat(*[side.name for side in SIDES]))
    )
    return per_text.groupBy(utc_day("ts").alias("day"), "model_version", "side").agg(
        F.sum("length").alias("tokens"),
        F.expr("sum(length - known)").alias("unknown_tokens"),
        F.expr("try_divide(sum(length - known), sum(length))").alias("unknown_share"),
        F.expr("count_if(known = 0)").alias("blind_rows"),
    )


def find_frequent_unknown_terms(
    log: DataFrame, space: FeatureSpace, one_in: int = 1000
) -> DataFrame:
    """Return terms that account for at least 1 / ``one_in`` of a side's out-of-vocabulary tokens.

    A sketch selects the candidate terms, which are then counted, so ``estimated_count`` is exact.
    """
    occurrences = reduce(
        DataFrame.union, [_explode_term_occurrences(log, side) for side in SIDES]
    )
    known_terms = features.build_feature_table(
        log.sparkSession, space
    ).withColumnRenamed("feature", "term")
    unknown_terms = occurrences.filter(~F.col("term").isin(*space.stop_words))
    unknown_terms = unknown_terms.join(
        known_terms, ["block", "term"], "left_anti"
    ).drop("block")
    return find_heavy_hitters(unknown_terms, one_in).withColumnRenamed(
        "total_count", "estimated_count"
    )


def estimate_applicant_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct applicants and jobs scored per hour, and cumulative distinct applicants."""

    def hll_sketch(code_col: str) -> Column:
        # Hash first: HLL sketches ignore the empty string, which must count like any other code.
        return F.hll_sketch_agg(F.xxhash64(code_col), _SKETCH_SIZE_BITS)

    hourly = log.groupBy(bucket_start("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("predictions"),
        hll_sketch(APPLICANT_CODE).alias("applicants"),
        hll_sketch(JOB_CODE).alias("jobs"),
    )
    running_union = RunningAggregate("applicants", F.hll_union_agg, F.hll_union)
    sketches = with_running_aggregates(
        hourly, [], [F.unix_micros("hour_start")], applicants_to_date=running_union
    )
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(name)
            for name in ("applicants", "jobs", "applicants_to_date")
        }
    )


def _count_tokens(
    models: Sequence[Model], side: PairSide, distinct: DataFrame
) -> DataFrame:
    """Add an array column, named after the side, of total and known token counts per model."""
    tokenized = features.with_tokens(
        payloads.with_parsed_payload(distinct, side), side.text
    )
    per_model = []
    for i, model in enumerate(models):
        counts_col = f"_counts{i}"
        tokenized = features.with_term_counts(tokenized, model.space, side, counts_col)
        per_model.append(
            F.struct(
                F.lit(model.version).alias("model_version"),
                F.lit(side.name).alias("side"),
                F.size(
                    remove_stop_words(F.col(features.TOKENS), model.space.stop_words)
                ).alias("length"),
                array_sum(F.unwrap_udt(counts_col)["values"])
                .cast("bigint")
                .alias("known"),
            )
        )
    return tokenized.select(side.payload, F.array(*per_model).alias(side.name))


def _explode_term_occurrences(log: DataFrame, side: PairSide) -> DataFrame:
    distinct_payloads = payloads.with_parsed_payload(
        repartition_small_input(log.groupBy(side.payload).count()), side
    )
    return materialize(distinct_payloads.select(side.text, "count")).select(
        F.lit(side.name).alias("side"),
        F.lit(side.term_block).alias("block"),
        F.explode(tokens(F.lower(side.text))).alias("term"),
        F.col("count").alias("total_count"),
    )
