"""Score pairs with a saved model.

A pair's log-odds are the sum of the intercept, an applicant-only term, a job-only term and the
weighted count of shared skills. A *score part* is a struct of one side's ``logit`` term and its
``skills``. When pairs come from a join, the part is computed once per applicant or job, so each
pair carries two small structs instead of two texts. A table that already contains its texts is
scored row by row, without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    CATEGORICAL_COLUMNS,
    HIRE_THRESHOLD,
    LABEL,
    RANK_DECIMALS,
    SIDES,
    PairSide,
)
from shortlist.functions.arrays import array_literal, array_sum
from shortlist.functions.measures import descending_score_key, predicts_hire, sigmoid
from shortlist.functions.text import skill_positions
from shortlist.model import CATEGORY_BLOCK, Model
from shortlist.operators import evaluation, features
from shortlist.operators.ordered import top_n_per_group
from shortlist.session import create_indexed_df, repartition_small_input


def part_column(side: PairSide) -> str:
    """Return the name of a side's score part column."""
    return f"{side.name}_part"


def with_text_parts(
    rows: DataFrame, models: Mapping[str, Model], side: PairSide, text: Column | str
) -> DataFrame:
    """Add a side's text-only score part for each model, in a column named after the model's key."""
    rows = features.with_tokens(rows, text)
    for name, model in models.items():
        tfidf_df = features.with_tfidf(rows, model.space, side, "_terms")
        rows = (
            _with_dot_product(
                tfidf_df, "_terms", model.block_coefficients(side.term_block)
            )
            .withColumn(
                "_skills", skill_positions(features.LOWERCASE_TEXT, model.space.skills)
            )
            .withColumn(name, _text_part(model.block_coefficients(side.skill_block)))
            .drop("_terms", "_skills")
        )
    return rows.drop(features.LOWERCASE_TEXT, features.TOKENS)


def with_category_logit(
    rows: DataFrame, model: Model, categories: Sequence[str], output_col: str
) -> DataFrame:
    """Add the log-odds contribution of the given categorical columns as ``output_col``."""
    encoded = features.with_one_hot_encoding(rows, model.space, categories, output_col)
    return _with_dot_product(
        encoded, output_col, model.block_coefficients(CATEGORY_BLOCK)
    )


def with_part(
    rows: DataFrame, model: Model, side: PairSide, text: Column | str
) -> DataFrame:
    """Add a side's full score part, computed from its text and its categorical columns."""
    part_col = part_column(side)
    rows = with_text_parts(rows, {part_col: model}, side, text)
    rows = with_category_logit(rows, model, side.categories, "_categories")
    full_part = F.col(part_col).withField(
        "logit", F.col(part_col)["logit"] + F.col("_categories")
    )
    return rows.withColumn(part_col, full_part).drop("_categories")


def count_shared_skills(
    applicant_part: str = "applicant_part", job_part: str = "job_part"
) -> Column:
    """Count the skills that two score parts have in common."""
    return features.skill_overlap(f"{applicant_part}.skills", f"{job_part}.skills")


def pair_logit(
    model: Model, applicant_part: str = "applicant_part", job_part: str = "job_part"
) -> Column:
    """Compute the log-odds of a hire from the applicant and job score parts."""
    parts_logit = F.col(applicant_part)["logit"] + F.col(job_part)["logit"]
    overlap_logit = model.overlap_coefficient * count_shared_skills(
        applicant_part, job_part
    )
    return parts_logit + overlap_logit + model.intercept


def with_probabilities(pairs: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace the text columns with a probability column per model, named after the model's key."""
    df = repartition_small_input(pairs)
    for side in SIDES:
        models_by_column = {
            f"{name}_{side.name}": model for name, model in models.items()
        }
        df = with_text_parts(df, models_by_column, side, side.text).drop(side.text)
    for name, model in models.items():
        part_cols = [f"{name}_{side.name}" for side in SIDES]
        df = with_category_logit(df, model, CATEGORICAL_COLUMNS, name)
        df = df.withColumn(
            name, sigmoid(pair_logit(model, *part_cols) + F.col(name))
        ).drop(*part_cols)
    return df


def with_decision(scored: DataFrame, threshold: float = HIRE_THRESHOLD) -> DataFrame:
    """Add ``predicted``: 1 where ``probability`` is at or above the threshold, else 0."""
    return scored.withColumn(
        "predicted", predicts_hire("probability", threshold).cast("int")
    )


def compare_models(pairs: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's metrics on the same labelled pairs, tokenizing them only once."""
    models_by_column = {f"model{index}": model for index, model in enumerate(models)}
    exploded_scores = F.posexplode(F.array(*models_by_column)).alias(
        "model_no", "probability"
    )
    scores = with_probabilities(pairs, models_by_column).select(LABEL, exploded_scores)
    counts = evaluation.count_outcomes_by_score(
        scores, scores.probability, F.col(LABEL) == 1, ["model_no"]
    )
    summaries = evaluation.summarize_metrics(
        counts, ["model_no"], decimals=RANK_DECIMALS
    ).selectExpr("*", "positives + negatives AS pairs", "selected AS predicted_hires")
    versions = [model.version for model in models]
    metric_cols = ["pairs", "predicted_hires", "precision", "recall", "f1"]
    return (
        create_indexed_df(pairs.sparkSession, versions, "model_no", "model_version")
        .join(summaries, "model_no", "left")
        .fillna(0, metric_cols)
        .select("model_version", *metric_cols, "roc_auc")
    )


def get_top_contributions(pairs: DataFrame, model: Model, top_n: int = 5) -> DataFrame:
    """Return each pair's top signed feature contributions to the log-odds, ranked by magnitude."""
    contributions = (
        features.explode_features(pairs, model.space, coefficient=model.coefficients)
        .selectExpr(
            "pair_id", "block", "feature", "coefficient * value AS contribution"
        )
        .filter("contribution != 0")
    )
    sort_keys = [descending_score_key(F.abs("contribution")), "block", "feature"]
    top_contributions = top_n_per_group(contributions, ["pair_id"], sort_keys, top_n)
    return top_contributions.select(
        "pair_id", "rank", "block", "feature", "contribution"
    )


def _with_dot_product(
    rows: DataFrame, vector_col: str, coefficients: Sequence[float]
) -> DataFrame:
    scaled = features.scale_vector(rows, vector_col, coefficients)
    return scaled.withColumn(vector_col, array_sum(F.unwrap_udt(vector_col)["values"]))


def _text_part(skill_coefficients: Sequence[float]) -> Column:
    coefficient_array = array_literal(skill_coefficients, "double")
    skills_logit = array_sum(
        F.transform("_skills", lambda index: coefficient_array[index])
    )
    logit = F.col("_terms") + skills_logit
    return F.struct(logit.alias("logit"), F.col("_skills").alias("skills"))
