"""Tests for the toxicity classifier on held-out texts. All insults are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries, text_cnn, toxicity
from shortlist.llm.text_cnn import (
    TextCnn,
    Training,
    train_and_cross_validate,
    train_text_cnn,
)
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import (
    INSULTS,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    make_toxic_text,
    prose,
    with_conflicting_columns,
)

THRESHOLDS_SCHEMA = "lang string, threshold double"


@pytest.fixture(scope="module")
def network():
    return train_text_cnn(
        (make_toxic_text(n), 1) if n % 4 == 0 else (prose(n), 0) for n in range(400)
    )


def test_classifies_unseen_texts(network):
    assert (
        network.scores(
            pa.array([make_toxic_text(n).upper() for n in range(500, 600)])
        ).min()
        > 0.7
    )
    assert network.scores(pa.array(map(prose, range(500, 600)))).max() < 0.3


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    def make_text(n):
        return f"{prose(n, 20)} {'get lost' if n % 2 else 'lost get'} {prose(-n - 999, 20)}"

    network = train_text_cnn((make_text(n), n % 2) for n in range(600))
    scores = network.scores(pa.array(map(make_text, range(600, 800))))
    assert ((scores > 0.5) == np.arange(600, 800) % 2).mean() > 0.95


def reference_score(network, text):
    """Score a text with a naive forward pass that evaluates one convolution window at a time."""
    words, hashes = text_cnn._tokenize_and_hash(pa.array([text]))
    vectors = [
        [
            *network.leanings[buckets],
            *network.embeddings[buckets[0] % len(network.embeddings)],
        ]
        for buckets in text_cnn._bucket_indices(hashes)[words.codes]
    ]
    padded = [[0] * 8] * 2 + vectors + [[0] * 8] * 2
    windows = [
        np.ravel(padded[start : start + 3]).astype(float)
        for start in range(len(padded) - 2)
    ]
    pooled = [
        max(0, *[weights @ window + bias for window in windows])
        for weights, bias in zip(network.filters, network.filter_biases)
    ]
    return 1 / (1 + np.exp(-np.dot(pooled, network.output) - network.output_bias[0]))


def test_scores_and_gradients_match_reference(network):
    texts = ["", prose(1, 9), make_toxic_text(2, 9), INSULTS[0]]
    labels = np.array([0, 1, 0, 1])
    expected_scores = [reference_score(network, text) for text in texts]
    assert network.scores(pa.array(texts)) == pytest.approx(expected_scores, abs=1e-5)

    def numerical_gradient(param_name, index):
        losses = []
        for delta in (-1e-6, 1e-6):
            weights = getattr(network, param_name).astype(float)
            weights[index] += delta
            scores = np.array(
                [
                    reference_score(replace(network, **{param_name: weights}), t)
                    for t in texts
                ]
            )
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
        return pytest.approx((losses[1] - losses[0]) / 2e-6, abs=1e-3)

    batch = text_cnn._make_batch(texts, labels)
    batch.leanings = network.leanings[batch.buckets]
    (filter_grads, bias_grads, output_grads, output_bias_grad), embedding_grads = (
        network.gradients(batch)
    )
    assert output_bias_grad == numerical_gradient("output_bias", 0)
    for i in range(len(output_grads)):
        assert filter_grads[i, 0] == numerical_gradient("filters", (i, 0))
        assert (bias_grads[i], output_grads[i]) == (
            numerical_gradient("filter_biases", i),
            numerical_gradient("output", i),
        )
    for buckets, gradient in zip(batch.buckets, embedding_grads):
        assert gradient[0] == numerical_gradient(
            "embeddings", (buckets[0] % len(network.embeddings), 0)
        )


def test_cross_validation_scores_all_examples_except_verified_duplicates():
    texts = [make_toxic_text(n) if n % 2 else prose(n) for n in range(200)]
    spliced_text = " ".join(text[:200] for text in texts[0:12:2])
    texts += [texts[0] + " more", texts[2], spliced_text, INSULTS[0]]
    examples = [(text, n % 2, n) for n, text in enumerate(texts)]
    _, out_of_fold_scores = train_and_cross_validate(examples)
    assert set(range(204)) - {example_id for *_, example_id in out_of_fold_scores} == {
        200
    }
    assert (
        np.mean([(score > 0.5) == label for score, label, _ in out_of_fold_scores])
        > 0.9
    )
    unfiltered_batches = text_cnn._make_batches(
        examples, Training(copy_similarity=None)
    )
    assert sum(len(batch.labels) for batch in unfiltered_batches) == 204


def test_scores_are_independent_of_batching_and_block_boundaries(network, monkeypatch):
    texts = ["", INSULTS[0], "", prose(1), make_toxic_text(2), "ba"]
    individual_scores = [network.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    reloaded = TextCnn.from_bytes(network.to_bytes())
    assert reloaded.scores(pa.array(texts)) == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_edge_case_texts_are_scored_without_truncation(spark, network):
    texts = [*EDGE_CASE_TEXTS, f"{VERY_LONG_TEXT} “{INSULTS[0]}”"]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "threshold", "_known"
    )
    scored_df = toxicity.with_toxicity_scores(documents_df, network)
    scores = [score for _, score in collect_rows(scored_df.select("doc_id", "score"))]
    assert (
        scores[0] == scores[1]
        and 0 <= min(scores) <= max(scores[:-1]) < 0.3 < scores[-1] <= 1
    )
    filtered_df = toxicity.drop_toxic(
        documents_df.union(documents_df),
        network,
        create_df(spark, THRESHOLDS_SCHEMA, []),
    )
    assert (
        filtered_df.columns == documents_df.columns
        and filtered_df.count() == 2 * len(EDGE_CASE_TEXTS)
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"shy": (0.055, 0.125), None: (0.615, 0.9), "plain": (0.1, 0.9)}
    rows = [
        (lang, class_scores[n % 2], n % 2)
        for lang, class_scores in scores_by_lang.items()
        for n in range(40)
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    schema = "doc_id long, lang string, score double, label int"
    scored_df = create_df(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "label")
    )
    assert collect_rows(thresholds_df) == [(None, 0.62), ("plain", 0.3), ("shy", 0.12)]
    misclassified_df = toxicity.with_toxicity_verdicts(scored_df, thresholds_df).filter(
        "int(rejected) != label"
    )
    assert collect_rows(misclassified_df.select("lang", "threshold")) == [("rare", 0.3)]


def test_training_and_calibration_splits_are_disjoint(spark):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, None, doc_id % 2) for doc_id in range(100)]
    )
    training_df, calibration_df = toxicity.split_labels(labels_df, rows_per_class=10)
    assert training_df.count() == 20
    assert collect_rows(training_df.union(calibration_df)) == [
        (doc_id, doc_id % 2) for doc_id in range(100)
    ]


@pytest.mark.parametrize(
    "texts, labels", [([], [1, 0]), (["a"], []), ([None, "", "a"], [1, 1, None])]
)
def test_model_predicts_non_toxic_when_a_class_is_missing(spark, texts, labels):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, label) for doc_id, label in enumerate(labels)],
    )
    training_df, _ = toxicity.split_labels(labels_df)
    model, _ = toxicity.train_toxicity_model(
        create_documents_df(spark, texts), training_df
    )
    assert model.scores(pa.array(["", "a"])).max() < 0.01


def test_predicts_held_out_labels_without_leakage(spark, larger_sample_dir, tmp_path):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, larger_sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    (_, false_positive_rate), (_, recall) = collect_rows(
        held_out_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.05 and recall > 0.75

    flipped_label = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    assert collect_rows(queries.toxicity_scores(spark, tmp_path)) == collect_rows(
        scores_df
    )
