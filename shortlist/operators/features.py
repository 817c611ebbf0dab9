"""Encode text and categorical columns as the features of a :class:`FeatureSpace`.

Encoding is done row by row in the JVM against broadcast vocabularies, so tokens are never shuffled.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, JOB, SIDES, PairSide
from shortlist.functions.arrays import array_literal
from shortlist.functions.text import (
    or_blank,
    skill_positions,
    tokens,
    remove_stop_words,
)
from shortlist.model import CATEGORY_BLOCK, OVERLAP_FEATURE, OVERLAP_BLOCK, FeatureSpace
from shortlist.operators.joins import broadcast_if_small, derive_per_distinct_value
from shortlist.operators.vocabulary import (
    unpivot_categories,
    indicator_name,
    unpivot_texts,
)
from shortlist.session import create_indexed_df, repartition_small_input

LOWERCASE_TEXT = "_lowered"
TOKENS = "_tokens"


def with_tokens(rows: DataFrame, text: Column | str) -> DataFrame:
    """Add the intermediate ``LOWERCASE_TEXT`` and ``TOKENS`` columns used to encode a text."""
    return rows.withColumn(LOWERCASE_TEXT, F.lower(or_blank(text))).withColumn(
        TOKENS, tokens(LOWERCASE_TEXT)
    )


def with_term_counts(
    tokenized: DataFrame, space: FeatureSpace, side: PairSide, output_col: str
) -> DataFrame:
    """Add a sparse term frequency vector of ``TOKENS`` over the given side's vocabulary."""
    vocabulary = space.vocabularies[side.term_block]
    # Only stop words in the vocabulary (normally none) need removing; the rest are never counted.
    filtered_tokens = remove_stop_words(
        F.col(TOKENS), vocabulary.keys() & set(space.stop_words)
    )
    return _with_count_vector(tokenized, filtered_tokens, list(vocabulary), output_col)


def with_tfidf(
    tokenized: DataFrame, space: FeatureSpace, side: PairSide, output_col: str
) -> DataFrame:
    """Add a sparse, L2-normalized TF-IDF vector. Zero vectors are left unchanged."""
    idf = list(space.vocabularies[side.term_block].values())
    weighted = scale_vector(
        with_term_counts(tokenized, space, side, "_raw"), "_raw", idf
    )
    return (
        Normalizer(inputCol="_raw", outputCol=output_col)
        .transform(weighted)
        .drop("_raw")
    )


def with_one_hot_encoding(
    rows: DataFrame,
    space: FeatureSpace,
    categorical_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a sparse one-hot vector for the given columns. Unseen values are encoded as zeros."""
    indicator_names = F.array(
        *[indicator_name(F.lit(category), category) for category in categorical_cols]
    )
    return _with_count_vector(rows, indicator_names, space.indicators, output_col)


def scale_vector(
    rows: DataFrame, vector_col: str, factors: Sequence[float]
) -> DataFrame:
    """Multiply a vector column element-wise by ``factors``."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(factors or [0.0]),
        inputCol="_unscaled",
        outputCol=vector_col,
    )
    return scaler.transform(rows.withColumnRenamed(vector_col, "_unscaled")).drop(
        "_unscaled"
    )


def skill_overlap(applicant_skills: Column | str, job_skills: Column | str) -> Column:
    """Count the skills shared by the applicant and the job."""
    return F.size(F.array_intersect(applicant_skills, job_skills))


def with_features(pairs: DataFrame, space: FeatureSpace) -> DataFrame:
    """Replace text and categorical columns with ascending ``indices`` and non-zero ``values``."""
    encoded = with_one_hot_encoding(
        _with_encoded_texts(pairs, space), space, CATEGORICAL_COLUMNS, "_indicators"
    )
    blocks = {
        **{side.term_block: _block_from_vector(side.term_block) for side in SIDES},
        CATEGORY_BLOCK: _block_from_vector("_indicators"),
        **{side.skill_block: _block_from_positions(side.skill_block) for side in SIDES},
        OVERLAP_BLOCK: _number("_overlap"),
    }
    passthrough_cols = pairs.drop(
        APPLICANT.text, JOB.text, *CATEGORICAL_COLUMNS
    ).columns
    overlap = skill_overlap(APPLICANT.skill_block, JOB.skill_block)
    return encoded.withColumn("_overlap", overlap).select(
        *passthrough_cols, *_assemble_blocks(blocks, space)
    )


def build_feature_table(
    spark: SparkSession, space: FeatureSpace, **columns: Sequence
) -> DataFrame:
    """Build a lookup table of ``feature_index``, ``block``, ``feature`` and any extra columns."""
    blocks, names = zip(*space.features)
    indices = pa.array(range(len(names)), pa.int32())
    table = pa.table(
        {"feature_index": indices, "block": blocks, "feature": names, **columns}
    )
    return broadcast_if_small(spark.createDataFrame(table), len(names))


def explode_features(
    pairs: DataFrame, space: FeatureSpace, **columns: Sequence
) -> DataFrame:
    """Return one row per pair and non-zero feature, joined to :func:`build_feature_table`."""
    return _entries(with_features(pairs, space), space, **columns)


def compute_term_weights(pairs: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return the normalized TF-IDF weight per pair, side and in-vocabulary term of its text."""
    sparse_cols = _assemble_blocks(
        {side.term_block: _block_from_vector(side.term_block) for side in SIDES}, space
    )
    entries = _entries(
        _with_encoded_texts(pairs, space).select("pair_id", *sparse_cols), space
    )
    side = F.when(F.col("block") == APPLICANT.term_block, APPLICANT.name).otherwise(
        JOB.name
    )
    return entries.select(
        "pair_id",
        side.alias("side"),
        entries.feature.alias("term"),
        entries.value.alias("weight"),
    )


def get_active_indicators(pairs: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return each pair's active one-hot indicators, with their indices in the category block."""
    indicator_lookup = create_indexed_df(
        pairs.sparkSession, space.indicators, "feature_index", "feature"
    )
    pair_indicators = unpivot_categories(pairs, "pair_id").withColumn(
        "feature", indicator_name("category", "category_value")
    )
    matched = pair_indicators.join(
        broadcast_if_small(indicator_lookup, len(space.indicators)), "feature"
    )
    return matched.select("pair_id", "category", "feature", "feature_index")


def tokenize_pairs(pairs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the space-separated tokens and token count for both texts of each pair."""
    texts = unpivot_texts(repartition_small_input(pairs), "pair_id")
    return texts.withColumn(
        "words", remove_stop_words(tokens(F.lower("text")), stop_words)
    ).select(
        "pair_id",
        "side",
        F.array_join("words", " ").alias("tokens"),
        F.size("words").alias("token_count"),
    )


def summarize_skills(pairs: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Return each side's skills as a comma-separated list and a bit string, plus their overlap."""
    skills_array = array_literal(skills, "string")

    def format_skill_names(side: PairSide) -> Column:
        matched_skills = F.transform(side.name, lambda position: skills_array[position])
        return F.array_join(matched_skills, ",").alias(f"{side.name}_skills")

    def format_skill_flags(side: PairSide) -> Column:
        flags = F.transform(
            skills_array,
            lambda _, index: F.array_contains(side.name, index).cast("int"),
        )
        return F.array_join(flags.cast("array<string>"), "").alias(side.skill_block)

    positions = [
        skill_positions(F.lower(side.text), skills).alias(side.name) for side in SIDES
    ]
    return pairs.select("pair_id", *positions).select(
        "pair_id",
        *map(format_skill_names, SIDES),
        *map(format_skill_flags, SIDES),
        skill_overlap(APPLICANT.name, JOB.name).alias(OVERLAP_FEATURE),
    )


def _with_encoded_texts(pairs: DataFrame, space: FeatureSpace) -> DataFrame:
    """Replace each text with its TF-IDF vector and skill positions, named after their blocks."""

    def encode(side: PairSide, texts: DataFrame) -> DataFrame:
        return (
            with_tfidf(with_tokens(texts, side.text), space, side, side.term_block)
            .withColumn(side.skill_block, skill_positions(LOWERCASE_TEXT, space.skills))
            .drop(LOWERCASE_TEXT, TOKENS)
        )

    return derive_per_distinct_value(
        pairs, {side.text: partial(encode, side) for side in SIDES}, "pair_id"
    )


class _SparseBlock(NamedTuple):
    """The non-zero features of one block, with indices relative to the start of the block."""

    indices: Column
    values: Column


def _block_from_vector(vector_col: str) -> _SparseBlock:
    return _SparseBlock(
        F.unwrap_udt(vector_col)["indices"], F.unwrap_udt(vector_col)["values"]
    )


def _block_from_positions(positions_col: str) -> _SparseBlock:
    return _SparseBlock(
        F.col(positions_col), F.array_repeat(F.lit(1.0), F.size(positions_col))
    )


def _number(value_col: str) -> _SparseBlock:
    num_nonzero = (F.col(value_col) != 0).cast("int")
    return _SparseBlock(
        F.array_repeat(F.lit(0), num_nonzero),
        F.array_repeat(F.col(value_col) * 1.0, num_nonzero),
    )


def _assemble_blocks(
    blocks: Mapping[str, _SparseBlock], space: FeatureSpace
) -> tuple[Column, Column]:
    """Concatenate blocks into ``indices`` and ``values``, applying their feature space offsets."""

    def offset_indices(name: str) -> Column:
        return F.transform(
            blocks[name].indices, lambda index: index + space.span(name).start
        )

    names = [name for name in space.blocks if name in blocks]
    values = F.concat(*[blocks[name].values for name in names])
    return F.concat(*map(offset_indices, names)).alias("indices"), values.alias(
        "values"
    )


def _entries(encoded: DataFrame, space: FeatureSpace, **columns: Sequence) -> DataFrame:
    entries = F.inline(F.arrays_zip("indices", "values")).alias(
        "feature_index", "value"
    )
    feature_lookup = build_feature_table(encoded.sparkSession, space, **columns)
    joined = encoded.select("pair_id", entries).join(feature_lookup, "feature_index")
    return joined.select("pair_id", *feature_lookup.columns, "value")


def _with_count_vector(
    rows: DataFrame, terms: Column, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    # MLlib does not support zero-length vectors, so fall back to a placeholder that never matches.
    vectorizer = _build_count_vectorizer(rows.sparkSession, vocabulary or [""])
    vectorizer.setInputCol("_words").setOutputCol(output_col)
    return vectorizer.transform(rows.withColumn("_words", terms)).drop("_words")


def _build_count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, without a JVM call per term."""
    used_chars = set("".join(vocabulary))
    separator = next(
        chr(code_point)
        for code_point in range(0xE000, 0x110000)
        if chr(code_point) not in used_chars
    )
    separator_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile(
        separator
    )
    java_vocabulary = separator_pattern.split(separator.join(vocabulary), -1)
    return CountVectorizerModel(
        getattr(spark._jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(
            java_vocabulary
        )
    )
