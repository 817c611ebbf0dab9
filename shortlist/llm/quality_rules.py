"""Filter documents by two fixed rules and a decision list learned from labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.decision_list import DecisionList, learn_decision_list
from shortlist.llm.samples import sample_labels, join_labelled_texts, clean_labels
from shortlist.llm.text_statistics import with_statistics

# Features available to learned rules, as (numerator, denominator) count columns.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 50_000,
) -> DecisionList:
    """Learn a decision list that matches documents labelled 0.

    Collects statistics for at most ``sample_rows`` documents to the driver. The sample is not
    stratified, so rule precision on it reflects the corpus. Null and conflicting labels are
    ignored, and ids are deduplicated. No rules are learned unless both classes are present.
    """
    sampled_labels = sample_labels(clean_labels(labels, label_col), sample_rows)
    stats_df = with_statistics(
        join_labelled_texts(documents, sampled_labels, sample_rows)
    )
    ratios = F.struct(
        "label", *[ratio.alias(name) for name, ratio in _ratio_columns().items()]
    )
    sample = (
        stats_df.groupBy("doc_id")
        .agg(F.min(ratios).alias("ratios"))
        .select(F.xxhash64("doc_id").alias("draw"), "ratios.*")
        .toArrow()
        .sort_by("draw")
    )
    features = {name: sample[name].to_numpy() for name in RATIO_FEATURES}
    return learn_decision_list(features, wanted=sample["label"].to_numpy() == 0)


def with_quality_verdicts(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``failed_rule`` and ``kept`` without a shuffle.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. ``failed_rule`` is the first matching learned rule, or null. A document is kept if
    neither applies. Each row is evaluated on its full text, regardless of length, and empty input
    returns no rows. Existing columns with the same names are overwritten.
    """
    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_statistics(documents)
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("failed_rule", rules.first_match(_ratio_columns()))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass the quality rules, preserving the input schema."""
    nested_df = documents.select(F.struct("*").alias("row"), "text")
    return with_quality_verdicts(nested_df, rules).filter("kept").select("row.*")


def _ratio_columns() -> dict[str, Column]:
    return {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in RATIO_FEATURES.items()
    }
