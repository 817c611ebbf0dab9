"""Measure how term distributions diverge between the sources of each language.

For every source, and for the language as a whole, each of the language's V vocabulary terms gets a
smoothed probability scaled by 10^9, ``p = 1 + floor(10^9 * (count + 2) / (N + 2 V))``, where N is
the total term count. The per-term divergence is the triangular discrimination,
``floor((p - q)^2 / (p + q))``. All calculations use integer arithmetic.

All terms absent from a source have the same probability, its *floor*. Comparing two sources thus
only needs rows for the terms they use; the rest of the vocabulary reduces to one multiplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.text import or_blank
from shortlist.llm.term_counts import MIN_DOCUMENTS, VOCABULARY_BYTES, term_counts
from shortlist.operators.joins import broadcast_if_small, lookup_join
from shortlist.operators.ordered import top_n_per_group
from shortlist.session import materialize
from shortlist.sources.files import stored

TOP_TERMS = 10

_GROUP_KEYS = ["lang", "source"]
_FIXED_POINT_SCALE = 10**9


def source_divergence(
    documents_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` for each ``lang`` and ``source``.

    Rows with ``part`` 'pair' list every other source in the language, with the divergence summed
    over the vocabulary. Rows with ``part`` 'term' list the ``top_terms`` most divergent terms that
    the source uses and overrepresents relative to its language. ``rank`` starts at 1, and ties are
    broken by item.

    A null text, language or source is treated as ''. Texts are not truncated, and duplicate rows
    are all counted. A source with no vocabulary terms is still compared, and all values are 0 for a
    language with an empty vocabulary. Other columns are ignored, and empty input returns no rows.
    """
    normalized_df = documents_df.select(
        *[or_blank(F.col(c).cast("string")).alias(c) for c in _GROUP_KEYS], "text"
    )
    counts_df = term_counts(normalized_df, min_documents, vocabulary_bytes)
    return compare_sources(
        normalized_df.select(*_GROUP_KEYS).distinct(), counts_df, top_terms
    )


def compare_sources(
    sources_df: DataFrame, counts_df: DataFrame, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compute :func:`source_divergence` from distinct sources and persisted :func:`term_counts`."""
    stats_df = materialize(_source_statistics(sources_df, counts_df))
    broadcast_stats_df = broadcast_if_small(stats_df, stats_df.count())
    language_term_count = F.sum("count").over(Window.partitionBy("lang", "term"))
    probs_df = (
        counts_df.withColumn("in_language", language_term_count)
        .join(broadcast_stats_df, _GROUP_KEYS)
        .select(
            *_GROUP_KEYS,
            "term",
            "floor",
            _smoothed_share(F.col("count"), "total").alias("p"),
            _smoothed_share(F.col("in_language"), "language_total").alias("q"),
        )
    )
    probs_df = stored(probs_df, "shares")

    order_by = [-F.col("value"), F.col("item")]
    # With one row per other source, a window partition holds at most sqrt(total rows).
    pairs_df = _pairwise_divergence(probs_df, stats_df, broadcast_stats_df).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order_by))
    )
    overused_df = probs_df.filter("p > q").select(
        *_GROUP_KEYS, probs_df.term.alias("item"), _term_divergence("p", "q")
    )
    terms_df = top_n_per_group(
        overused_df.toDF(*_GROUP_KEYS, "item", "value"),
        _GROUP_KEYS,
        order_by,
        top_terms,
    )
    result_df = pairs_df.withColumn("part", F.lit("pair")).union(
        terms_df.withColumn("part", F.lit("term"))
    )
    return result_df.select(*_GROUP_KEYS, "part", "item", "value", "rank")


def _source_statistics(sources_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return ``total``, ``floor``, ``kept_terms`` and ``language_total`` for each source."""
    source_totals_df = counts_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total")
    )
    language_stats_df = counts_df.groupBy("lang").agg(
        F.count_distinct("term").alias("kept_terms"),
        F.sum("count").alias("language_total"),
    )
    stats_df = lookup_join(
        sources_df.join(source_totals_df, _GROUP_KEYS, "left"),
        language_stats_df,
        "lang",
    ).fillna(0)
    floor = F.when(
        F.col("kept_terms") > 0, _smoothed_share(F.lit(0), "total")
    ).otherwise(1)
    return stats_df.withColumn("floor", floor)


def _pairwise_divergence(
    probs_df: DataFrame, stats_df: DataFrame, broadcast_stats_df: DataFrame
) -> DataFrame:
    """Return the total divergence between each source and every other source (``item``).

    The baseline assumes neither source uses any term. The first correction covers each side's terms
    as if the other side lacked them, which only needs the number of terms at each probability. The
    second covers shared terms. Join output is partially aggregated map-side rather than shuffled.
    """
    other_sources_df = broadcast_stats_df.selectExpr(
        "lang", "source AS item", "floor AS other_floor"
    )
    floor_divergence = _term_divergence("floor", "other_floor")
    baseline_df = stats_df.join(other_sources_df, "lang").filter("source < item")
    baseline_df = baseline_df.select(
        *_GROUP_KEYS, "item", F.col("kept_terms") * floor_divergence
    )

    one_sided_df = (
        probs_df.groupBy(*_GROUP_KEYS, "floor", "p")
        .count()
        .join(other_sources_df, "lang")
        .filter("source != item")
    )
    one_sided_df = one_sided_df.select(
        *_GROUP_KEYS,
        "item",
        F.col("count") * (_term_divergence("p", "other_floor") - floor_divergence),
    )

    other_probs_df = probs_df.selectExpr(
        "lang", "term", "source AS item", "floor AS other_floor", "p AS q"
    )
    shared_terms_df = (
        probs_df.drop("q")
        .join(other_probs_df.hint("merge"), ["lang", "term"])
        .filter("source < item")
    )
    correction = (
        _term_divergence("p", "q")
        - _term_divergence("p", "other_floor")
        - _term_divergence("floor", "q")
        + floor_divergence
    )
    shared_terms_df = shared_terms_df.select(*_GROUP_KEYS, "item", correction)

    contributions_df = (
        baseline_df.union(one_sided_df)
        .union(shared_terms_df)
        .toDF(*_GROUP_KEYS, "item", "value")
    )
    pair_keys = F.least("source", "item").alias("first"), F.greatest(
        "source", "item"
    ).alias("second")
    return (
        contributions_df.groupBy("lang", *pair_keys)
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, first, second, second, first) AS (source, item)", "value"
        )
    )


def _smoothed_share(count: Column, total_col: str) -> Column:
    # Use a decimal because a count of ten billion would overflow a long once scaled.
    scaled_count = (count + 2).cast("decimal(20, 0)") * _FIXED_POINT_SCALE
    return 1 + F.call_function(
        "div", scaled_count, F.col(total_col) + 2 * F.col("kept_terms")
    )


def _term_divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")
