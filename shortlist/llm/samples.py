"""Bounded samples of labelled documents, for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import sanitize_text
from shortlist.operators.joins import broadcast_if_small


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and invalid or conflicting labels."""
    typed_df = labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
    return (
        typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_labels(labels: DataFrame, rows: int) -> DataFrame:
    """Deterministically sample up to ``rows`` cleaned labels, taking the lowest ``doc_id`` hashes."""
    return labels.orderBy(F.xxhash64("doc_id")).limit(rows)


def sample_labels_per_class(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Sample each class separately, so that a minority class is not underrepresented."""
    negatives, positives = (
        sample_labels(labels.filter(F.col("label") == n), rows_per_class)
        for n in (0, 1)
    )
    return negatives.unionByName(positives)


def join_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_labels: int, *extra_cols: str
) -> DataFrame:
    """Join documents to a bounded label set, returning ``doc_id``, ``text``, ``label`` and extras."""
    labelled_df = documents.select("doc_id", "text", *extra_cols).join(
        broadcast_if_small(labels, max_labels), "doc_id"
    )
    return labelled_df.withColumn("text", sanitize_text("text"))
