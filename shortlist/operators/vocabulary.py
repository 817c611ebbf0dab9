"""Fit the feature space on a table of pairs: vocabularies with IDF, and one-hot indicators."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import CATEGORICAL_COLUMNS, SIDES, WordLists
from shortlist.functions.arrays import array_literal
from shortlist.functions.text import or_blank, tokens
from shortlist.model import MAX_FEATURES, FeatureSpace
from shortlist.operators.heavy_hitters import (
    rank_top_terms,
    find_top_terms,
    sum_term_counts,
)
from shortlist.operators.ordered import with_rank
from shortlist.session import (
    collect_at_most,
    fits_one_split,
    materialize,
    repartition_small_input,
)

MAX_TERMS = 5000


def unpivot_texts(pairs: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each pair into two (``side``, ``text``) rows, replacing null with ''."""
    texts = [or_blank(side.text).alias(side.name) for side in SIDES]
    return pairs.unpivot(list(keep), texts, "side", "text")


def unpivot_categories(rows: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each row into nine (``category``, ``category_value``) rows, replacing null with ''."""
    values = [or_blank(category).alias(category) for category in CATEGORICAL_COLUMNS]
    return rows.unpivot(list(keep), values, "category", "category_value")


def indicator_name(category: Column | str, value: Column | str) -> Column:
    """Return the name of the one-hot feature for a category value."""
    return F.concat(category, F.lit("_"), or_blank(value))


def fit_vocabularies(
    pairs: DataFrame, stop_words: Collection[str], max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return each side's most frequent terms, indexed alphabetically, with their smoothed IDF.

    Each pair is one document. Duplicate texts are tokenized once and weighted by their frequency.
    Unless the table is tiny, a sketch drops rare terms before the shuffle; the result is exact.
    """
    texts = repartition_small_input(
        unpivot_texts(pairs).groupBy("side", "text").agg(F.count("*").alias("copies"))
    )
    if fits_one_split(pairs):
        top_terms = rank_top_terms(
            sum_term_counts(_explode_term_occurrences(texts, stop_words)), max_terms
        )
    else:
        top_terms = find_top_terms(
            _explode_term_occurrences(materialize(texts), stop_words), max_terms
        )
    term_window = Window.partitionBy("side").orderBy("term")
    return top_terms.select(
        "side",
        "term",
        (F.row_number().over(term_window) - 1).alias("term_index"),
        "total_count",
        "doc_count",
        (F.log((1 + pairs.count()) / (1 + F.col("doc_count"))) + 1).alias("idf"),
    )


def count_category_values(pairs: DataFrame) -> DataFrame:
    """Count the ``pairs`` for each value of each category."""
    by_value = unpivot_categories(pairs).groupBy("category", "category_value")
    return by_value.agg(F.count("*").alias("pairs"))


def fit_indicators(pairs: DataFrame) -> DataFrame:
    """Return one indicator per category value, indexed by category and then alphabetically."""
    category_order = F.array_position(
        array_literal(CATEGORICAL_COLUMNS, "string"), F.col("category")
    )
    return with_rank(
        count_category_values(pairs), [], [category_order, "category_value"]
    ).select(
        "category",
        "category_value",
        indicator_name("category", "category_value").alias("feature"),
        (F.col("rank") - 1).cast("int").alias("feature_index"),
        "pairs",
    )


def fit_feature_space(
    pairs: DataFrame, word_lists: WordLists, max_terms: int = MAX_TERMS
) -> FeatureSpace:
    """Fit both vocabularies and the indicators, checking the total against ``MAX_FEATURES``."""
    vocabularies = fit_vocabularies(pairs, word_lists.stop_words, max_terms).select(
        "term", "side", "idf"
    )
    terms = sorted(collect_at_most(vocabularies, MAX_FEATURES, "terms"))
    category_values = collect_at_most(
        count_category_values(pairs), MAX_FEATURES - len(terms), "category values"
    )
    category_values.sort(
        key=lambda row: (CATEGORICAL_COLUMNS.index(row.category), row.category_value)
    )
    return FeatureSpace(
        vocabularies={
            side.term_block: {
                row.term: row.idf for row in terms if row.side == side.name
            }
            for side in SIDES
        },
        indicators=[f"{row.category}_{row.category_value}" for row in category_values],
        skills=word_lists.skills,
        stop_words=word_lists.stop_words,
    )


def _explode_term_occurrences(
    texts: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    # Append the distinct terms to the tokens so one pass yields both term and document frequency.
    tokenized = texts.withColumn("tokens", tokens(F.lower("text"))).select(
        "side",
        "copies",
        F.size("tokens").alias("length"),
        F.concat("tokens", F.array_distinct("tokens")).alias("terms"),
    )
    terms = F.posexplode_outer("terms").alias("position", "term")
    return (
        tokenized.select("side", "copies", "length", terms)
        .filter(F.col("term").isNotNull() & ~F.col("term").isin(*stop_words))
        .selectExpr(
            "side",
            "term",
            "IF(position < length, copies, 0) AS total_count",
            "IF(position < length, 0, copies) AS doc_count",
        )
    )
