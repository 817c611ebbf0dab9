"""Score documents for toxicity with a convolutional network and apply per-language thresholds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import unique_column_name, with_struct_fields
from shortlist.llm.samples import (
    sample_labels_per_class,
    join_labelled_texts,
    clean_labels,
)
from shortlist.llm.tasks import WorkerSingleton, apply_text_udf
from shortlist.llm.text_cnn import (
    Example,
    TextCnn,
    Training,
    train_and_cross_validate,
    train_text_cnn,
)
from shortlist.operators.joins import broadcast_if_small
from shortlist.session import materialize

DEFAULT_THRESHOLD = 0.3

_SCORED_TYPE = pa.struct(
    {"score": pa.float64(), "label": pa.int32(), "lang": pa.string()}
)
_THRESHOLD_STEPS = 100


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out for evaluation and never used in training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def split_labels(
    labels: DataFrame, label_col: str = "toxic", rows_per_class: int = 4000
) -> tuple[DataFrame, DataFrame]:
    """Split labels into a training set and a calibration set.

    The training set has at most ``rows_per_class`` labels per class, and the calibration set has
    the rest. Null and conflicting labels are ignored.
    """
    valid_labels = clean_labels(labels, label_col)
    train_labels = materialize(sample_labels_per_class(valid_labels, rows_per_class))
    return train_labels, valid_labels.join(
        broadcast_if_small(train_labels, 2 * rows_per_class), "doc_id", "left_anti"
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_sample_chars: int = 40_000_000,
    config: Training = Training(),
) -> tuple[TextCnn, DataFrame]:
    """Train the network on the documents in the training set from ``split_labels``.

    Also returns each example's out-of-fold ``score``, ``label`` and ``lang``, for calibration.

    A single task reads the full texts in a deterministic pseudorandom order, skipping any that
    would push the total above ``max_sample_chars``. If either class is missing, the model scores
    every text near 0.
    """

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        remaining_chars = max_sample_chars
        for row in (row for batch in batches for row in batch.to_pylist()):
            if len(row["text"]) <= remaining_chars:
                remaining_chars -= len(row["text"])
                yield row["text"], row["label"], row["lang"]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scored = train_and_cross_validate(iter_examples(batches), config)
        out_of_fold = pa.array([scored], pa.list_(_SCORED_TYPE))
        yield pa.record_batch(
            {"weights": [model.to_bytes()], "out_of_fold": out_of_fold}
        )

    sample = join_labelled_texts(documents, labels, labels.count(), "lang")
    deduplicated = sample.groupBy("doc_id", "label").agg(
        *[F.min(c).alias(c) for c in ("text", "lang")]
    )
    ordered = deduplicated.repartition(1).sortWithinPartitions(
        F.hash("doc_id"), "doc_id"
    )
    schema = "weights binary, out_of_fold array<struct<score: double, label: int, lang: string>>"
    trained = materialize(ordered.mapInArrow(train, schema))
    weights_row = trained.select("weights").first()
    model = (
        TextCnn.from_bytes(weights_row.weights) if weights_row else train_text_cnn([])
    )
    return model, trained.select(F.inline("out_of_fold"))


def with_toxicity_scores(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the full ``text``.

    A null text is scored as an empty string. Every row is scored, without a shuffle, and empty
    input produces empty output.
    """
    worker_model = WorkerSingleton(
        documents.sparkSession, TextCnn.from_bytes, model.to_bytes()
    )
    score = apply_text_udf(
        lambda texts: pa.array(worker_model.get().scores(texts)), "text", "double"
    )
    return with_struct_fields(documents, F.struct(score.alias("score")))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    out_of_fold: DataFrame | None = None,
    min_per_class: int = 20,
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, searching in steps of 0.01.

    ``labels`` must exclude training examples, which contribute through their ``out_of_fold`` scores
    instead. Ties go to the threshold closest to the default. Languages with fewer than
    ``min_per_class`` labels in either class are omitted. Null is treated as its own language.
    """
    score_bucket = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    labelled_scores = (
        scored.select("doc_id", "lang", "score").join(labels, "doc_id").drop("doc_id")
    )
    if out_of_fold is not None:
        labelled_scores = labelled_scores.unionByName(out_of_fold)
    by_bucket = labelled_scores.groupBy("lang", score_bucket)
    histogram = by_bucket.agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"))
    flagged = (F.col("step") >= F.col("cut")).cast("int")
    true_positives = F.sum(flagged * F.col("toxic"))
    predicted_positives = F.sum(flagged * F.col("rows"))
    f1 = F.try_divide(2 * true_positives, predicted_positives + F.sum("toxic"))
    minority_count = F.least(F.sum("toxic"), F.sum("rows") - F.sum("toxic"))
    threshold = F.col("cut") / _THRESHOLD_STEPS
    ranking_key = F.struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return materialize(
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(f1.alias("f1"), minority_count.alias("rarer_class"))
        .filter(F.col("rarer_class") >= min_per_class)
        .groupBy("lang")
        .agg(F.max_by(threshold, ranking_key).alias("threshold"))
    )


def with_toxicity_verdicts(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace each row's per-language ``threshold`` and its ``rejected`` flag."""
    lookup_col = unique_column_name(scored, "known")
    threshold_lookup = thresholds.select(
        F.struct("lang", "threshold").alias(lookup_col)
    )
    same_language = F.col("lang").eqNullSafe(F.col(lookup_col)["lang"])
    return (
        scored.join(
            broadcast_if_small(threshold_lookup, thresholds.count()),
            same_language,
            "left",
        )
        .withColumn(
            "threshold",
            F.coalesce(F.col(lookup_col)["threshold"], F.lit(DEFAULT_THRESHOLD)),
        )
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
        .drop(lookup_col)
    )


def drop_toxic(
    documents: DataFrame, model: TextCnn, thresholds: DataFrame
) -> DataFrame:
    """Filter out rows rejected as toxic, preserving the input columns."""
    wrapped = documents.select(F.struct("*").alias("row"), "text", "lang")
    classified = with_toxicity_verdicts(
        with_toxicity_scores(wrapped, model), thresholds
    )
    return classified.filter(~F.col("rejected")).select("row.*")
