"""Detect drift in the model's scores and attribute it to features, without needing feedback."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, JOB, SIDES, PairSide
from shortlist.functions import clock
from shortlist.functions.text import or_blank, skill_positions
from shortlist.model import CATEGORY_BLOCK, OVERLAP_BLOCK, FeatureSpace, Model
from shortlist.operators import drift, features, payloads
from shortlist.operators.drift import DriftSettings
from shortlist.operators.joins import lookup_join, salted_lookup_join, text_digest
from shortlist.operators.ordered import RunningAggregate, with_running_aggregates
from shortlist.session import materialize, repartition_small_input

MIN_P_VALUE = 1e-12

# Enough terms for both Kolmogorov series (x < 1 and x >= 1) to converge to double precision.
_SERIES_TERMS = 5
_WINDOWS = ("recent", "baseline")


def compute_score_drift(log: DataFrame, settings: DriftSettings) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test of recent against baseline scores at every tick.

    The KS distance is exact. Equal scores are aggregated first, and the cumulative sums of a
    skewed tick are computed in slices.
    """
    pane = clock.bucket_start("ts", settings.pane).alias("pane")
    score = F.col("predicted_probability").alias("score")
    pane_counts = log.groupBy(pane, score).agg(F.count("*").alias("rows"))
    by_score = drift.explode_panes_to_windows(pane_counts, settings).groupBy(
        "tick", "score"
    )
    score_counts = materialize(
        by_score.agg(*[F.sum(name).alias(name) for name in _WINDOWS])
    )
    totals = score_counts.groupBy("tick").agg(
        *[F.sum(name).alias(f"{name}_rows") for name in _WINDOWS],
        *[
            F.expr(f"try_divide(sum({w} * score), sum({w})) AS {w}_mean")
            for w in _WINDOWS
        ],
    )
    running_sums = {f"{name}_so_far": RunningAggregate(name) for name in _WINDOWS}
    cumulative_counts = with_running_aggregates(
        score_counts, ["tick"], ["score"], **running_sums
    )
    cdf_diff = F.expr(
        "abs(recent_so_far / recent_rows - baseline_so_far / baseline_rows)"
    )
    non_empty_totals = totals.filter("recent_rows > 0 AND baseline_rows > 0")
    by_tick = lookup_join(
        cumulative_counts, non_empty_totals, "tick", how="inner"
    ).groupBy(*totals.columns)
    statistic = F.expr("ks_distance / sqrt(1 / recent_rows + 1 / baseline_rows)")
    p_value = F.greatest(kolmogorov_survival(statistic), F.lit(MIN_P_VALUE))
    return by_tick.agg(F.max(cdf_diff).alias("ks_distance")).withColumn(
        "p_value", p_value
    )


def kolmogorov_survival(x: Column) -> Column:
    """Return the survival function, P(K > x), of the limiting Kolmogorov distribution."""
    term_indices = range(1, _SERIES_TERMS + 1)
    large_x_series = 2 * sum(
        (-1) ** (k - 1) * F.exp(-2 * k**2 * x * x) for k in term_indices
    )
    small_x_series = sum(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * x * x)) for k in term_indices
    )
    return (
        F.when(x >= 1, large_x_series)
        .when(x > 0, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .otherwise(1.0)
    )


def attribute_score_shift(log: DataFrame, model: Model) -> DataFrame:
    """Attribute the change in mean log-odds between consecutive logged days to each feature.

    Only rows with two readable payloads are used. A feature is included if it occurs on either
    day, so a day's contributions sum to its total change.
    """
    feature_sums, daily_counts = _sum_features_by_day(log, model.space)
    # There is only one row per day, so a single window partition is safe.
    day_window = Window.partitionBy(F.col("day").isNull()).orderBy("day")
    previous_day = F.lag("day").over(day_window)
    next_day = F.lead("day").over(day_window)
    daily_counts = daily_counts.withColumns({"before": previous_day, "after": next_day})
    stack_expr = "stack(2, day, before, total / rows, 0D, after, day, 0D, total / rows)"
    means = (
        lookup_join(feature_sums, daily_counts, "day")
        .selectExpr(
            "feature_index",
            f"{stack_expr} AS (day, baseline_day, mean_value, baseline_mean)",
        )
        .dropna()
        .groupBy("day", "baseline_day", "feature_index")
        .agg(*[F.sum(name).alias(name) for name in ("mean_value", "baseline_mean")])
    )
    feature_table = features.build_feature_table(
        log.sparkSession, model.space, coefficient=model.coefficients
    )
    return means.join(feature_table, "feature_index").selectExpr(
        "day",
        "baseline_day",
        "block",
        "feature",
        "mean_value",
        "baseline_mean",
        "coefficient * (mean_value - baseline_mean) AS contribution",
    )


def _sum_features_by_day(
    log: DataFrame, space: FeatureSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the daily ``total`` of each feature and the daily count of readable ``rows``.

    Each distinct payload is encoded once. Only its categories and skills are joined to the log
    rows; its term weights are joined to the payload's daily counts instead.
    """
    encoded = {
        side: materialize(_encode_distinct_payloads(log, space, side)) for side in SIDES
    }
    digests = [text_digest(side.payload).alias(side.payload) for side in SIDES]
    hashed_log = materialize(
        log.select("id", clock.utc_day("ts").alias("day"), *digests)
    )
    lookups = {side.payload: encoded[side].drop("terms") for side in SIDES}
    df = payloads.with_categories(salted_lookup_join(hashed_log, lookups, ["id"]))
    df = features.with_one_hot_encoding(
        df.filter("payloads_readable"), space, CATEGORICAL_COLUMNS, "set"
    )
    overlap = features.skill_overlap(APPLICANT.skill_block, JOB.skill_block).alias(
        "overlap"
    )
    indicators = F.unwrap_udt("set")["indices"].alias("indicators")
    df = materialize(df.select("day", *lookups, indicators, overlap))

    def select_entries(
        source: DataFrame, block: str, index: Column, value: Column
    ) -> DataFrame:
        return source.select(
            "day", index + space.span(block).start, value.cast("double")
        )

    index = F.col("index")
    block_entries = [
        select_entries(
            df.withColumn("index", F.explode("indicators")),
            CATEGORY_BLOCK,
            index,
            F.lit(1),
        ),
        select_entries(
            df.filter("overlap > 0"), OVERLAP_BLOCK, F.lit(0), F.col("overlap")
        ),
    ]
    for side in SIDES:
        payload_counts = (
            df.groupBy("day", side.payload).count().join(encoded[side], side.payload)
        )
        skills = payload_counts.withColumn("index", F.explode(side.skill_block))
        terms = payload_counts.select(
            "day", "count", F.inline("terms").alias("index", "weight")
        )
        block_entries.append(
            select_entries(skills, side.skill_block, index, F.col("count"))
        )
        block_entries.append(
            select_entries(
                terms, side.term_block, index, F.col("count") * F.col("weight")
            )
        )
    entries = reduce(DataFrame.union, block_entries).toDF(
        "day", "feature_index", "value"
    )
    feature_sums = entries.groupBy("day", "feature_index").agg(
        F.sum("value").alias("total")
    )
    return feature_sums, df.groupBy("day").agg(F.count("*").alias("rows"))


def _encode_distinct_payloads(
    log: DataFrame, space: FeatureSpace, side: PairSide
) -> DataFrame:
    """Return the categories, skills and ``terms`` of each distinct payload, keyed by its digest."""
    distinct_payloads = repartition_small_input(
        log.select(or_blank(side.payload).alias(side.payload)).distinct()
    )
    tokenized = features.with_tokens(
        payloads.with_parsed_payload(distinct_payloads, side), side.text
    )
    weights = F.unwrap_udt("terms")
    encoded = features.with_tfidf(tokenized, space, side, "terms").withColumns(
        {
            side.payload: text_digest(side.payload),
            side.skill_block: skill_positions(features.LOWERCASE_TEXT, space.skills),
            "terms": F.arrays_zip(weights["indices"], weights["values"]),
        }
    )
    return encoded.drop(side.text, features.LOWERCASE_TEXT, features.TOKENS)
