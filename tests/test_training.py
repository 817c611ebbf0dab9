"""Tests for data splits, model fitting and publishing, using exact NumPy solutions as reference."""

import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, JOB, LABEL, WordLists
from shortlist.operators import splits
from shortlist.operators.scoring import with_probabilities
from shortlist.plans import train, tune
from shortlist.queries import exports_sql, shared_sql
from shortlist.queries import training as queries
from shortlist.queries.dataset import Dataset
from shortlist.sources.inputs import MODEL_FEATURES, TRAINING_PAIRS
from shortlist.sources.model_store import (
    IncompleteModelError,
    ModelStore,
    model_from_table,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_rows,
    run_sql,
)

PROBABILITY_TOLERANCE = 1e-3


def create_labelled_df(spark, num_negatives, num_positives):
    df = spark.range(num_negatives + num_positives)
    return df.selectExpr("id AS pair_id", f"int(id >= {num_negatives}) AS {LABEL}")


def assert_close_to_exact_solution(
    scored_df, pairs, word_lists, held_out_texts=False, max_terms=5000
):
    """Assert that probabilities are close to those of the exact minimiser on the same training rows."""
    scored_by_id = {row["pair_id"]: row for row in collect_dicts(scored_df)}
    assert sorted(scored_by_id) == sorted(pair["pair_id"] for pair in pairs)
    train_mask = [scored_by_id[pair["pair_id"]]["split"] == "train" for pair in pairs]
    feature_fit_pairs = [
        pair
        for pair, is_train in zip(pairs, train_mask)
        if is_train or not held_out_texts
    ]
    _, matrix = brute_force.design_matrix(
        pairs, feature_fit_pairs, word_lists, max_terms
    )
    expected = brute_force.exact_probabilities(
        matrix, [pair[LABEL] for pair in pairs], train_mask
    )
    actual = [scored_by_id[pair["pair_id"]]["probability"] for pair in pairs]
    assert np.abs(expected - actual).mean() < PROBABILITY_TOLERANCE


def roc_auc(rows):
    positive_scores = [row["probability"] for row in rows if row[LABEL]]
    negative_scores = [row["probability"] for row in rows if not row[LABEL]]
    return np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )


@pytest.fixture(scope="module")
def trained(spark, awkward, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    settings = train.TrainingSettings(max_terms=12, test_share=0.3, threshold=0.5)
    pairs_df = awkward.read(TRAINING_PAIRS)
    return store, train.train_model(pairs_df, awkward.words, store, "7/a", settings)


@pytest.mark.parametrize(
    ("counts", "share", "quotas"),
    [
        ({0: 8, 1: 12}, 0.3, {0: 2, 1: 4}),
        ({0: 1, 1: 2}, 0.3, {0: 0, 1: 1}),
        ({0: 100}, 0.07, {0: 7}),
        ({0: 12, 1: 3}, 0.2, {0: 2, 1: 1}),
        ({}, 0.2, {}),
    ],
)
def test_allocate_test_counts_uses_largest_remainder(counts, share, quotas):
    assert splits.allocate_test_counts(counts, share) == quotas


@pytest.mark.usefixtures("as_if_large")
def test_split_is_exactly_stratified_uniform_and_deterministic_per_seed(spark):
    pairs_df = create_labelled_df(spark, 4001, 1000)
    split_rows = collect_rows(splits.with_split(pairs_df))
    test_rows = [
        (pair_id, label) for pair_id, label, split in split_rows if split == "test"
    ]
    assert Counter(label for _, label in test_rows) == {0: 801, 1: 200}
    assert all(
        150 < count < 250 for count in np.histogram([row[0] for row in test_rows], 5)[0]
    )
    assert (
        collect_rows(
            splits.with_split(pairs_df.orderBy(F.desc("pair_id")).repartition(3))
        )
        == split_rows
    )
    assert collect_rows(splits.with_split(pairs_df, seed=7)) != split_rows


@pytest.mark.parametrize(
    ("negatives", "positives", "held_out"), [(0, 0, 0), (1, 0, 1), (9, 1, 2)]
)
def test_split_handles_empty_and_tiny_tables(spark, negatives, positives, held_out):
    split_df = splits.with_split(create_labelled_df(spark, negatives, positives))
    assert split_df.count() == negatives + positives
    assert split_df.filter("split = 'test'").count() == held_out


def test_stratified_split_query_holds_out_20_percent(spark, awkward_dir):
    split_counts = Counter(
        split
        for *_, split in collect_rows(queries.stratified_split(spark, awkward_dir))
    )
    assert split_counts == {"train": 120, "test": 30}


def test_fold_sizes_differ_by_at_most_one_per_label(spark):
    fold_sizes_df = (
        splits.with_fold(create_labelled_df(spark, 101, 2), folds=3)
        .groupBy(LABEL, "fold")
        .count()
    )
    assert collect_rows(fold_sizes_df) == [
        (0, 0, 34),
        (0, 1, 34),
        (0, 2, 33),
        (1, 0, 1),
        (1, 1, 1),
    ]


def test_fit_converges_to_optimum_with_thousands_of_rare_terms(
    spark, larger_sample_dir
):
    dataset = Dataset(spark, larger_sample_dir)
    pairs = collect_dicts(dataset.read(TRAINING_PAIRS))
    features, matrix = brute_force.design_matrix(pairs, pairs, dataset.words)
    coefficients = {
        row[:2]: row[2]
        for row in collect_rows(queries.fit_logistic(spark, larger_sample_dir))
    }
    names = [*features, ("intercept", "intercept")]
    assert sorted(coefficients) == sorted(names)

    objective = brute_force.LogLossObjective(matrix, [pair[LABEL] for pair in pairs])
    # The optimum lies in the design matrix's row space, which has few enough dimensions to solve exactly.
    basis, _ = np.linalg.qr(matrix.T)
    reduced_objective = brute_force.LogLossObjective(matrix @ basis, objective.labels)
    min_loss = reduced_objective(reduced_objective.minimiser())
    assert objective(np.array([coefficients[name] for name in names])) == pytest.approx(
        min_loss, rel=1e-4
    )


def test_trained_model_matches_exact_solution(awkward, trained):
    _, run = trained
    assert run.summary["converged"]
    pairs = collect_dicts(awkward.read(TRAINING_PAIRS))
    assert_close_to_exact_solution(run.scored, pairs, awkward.words, max_terms=12)


def test_reloaded_model_reproduces_training_scores(awkward, trained):
    store, run = trained
    served_df = with_probabilities(
        awkward.read(TRAINING_PAIRS), {"probability": store.load("7/a")}
    )
    columns = ["pair_id", "probability"]
    assert_same_rows(served_df.select(columns), run.scored.select(columns))


def test_training_publishes_test_set_metrics(trained):
    store, run = trained
    test_rows = collect_dicts(run.scored.filter("split = 'test'"))
    true_positives = sum(row[LABEL] and row["predicted"] for row in test_rows)
    f1 = 2 * true_positives / sum(row[LABEL] + row["predicted"] for row in test_rows)

    assert store.versions() == ["7/a"]
    summary = store.describe("7/a")["summary"]["test"]
    assert (summary["f1"], summary["roc_auc"]) == pytest.approx(
        (f1, roc_auc(test_rows))
    )
    report = {
        row["line"]: row
        for row in collect_dicts(store.report("7/a", "classification_report"))
    }
    assert (report["1"]["f1"], report["accuracy"]["support"]) == pytest.approx((f1, 45))
    assert store.report("7/a", "precision_recall_curve").count() == 46


def test_training_query_matches_exact_solution(spark, awkward, awkward_dir):
    scored_df = queries.train_hire_model(spark, awkward_dir)
    assert_close_to_exact_solution(
        scored_df, collect_dicts(awkward.read(TRAINING_PAIRS)), awkward.words
    )


def test_released_model_matches_exact_solution_on_prepared_pairs(
    spark, awkward, awkward_dir
):
    pairs = run_sql(exports_sql.PREPARE_TRAINING_PAIRS, awkward_dir).to_pylist()
    assert_close_to_exact_solution(
        queries.release_model(spark, awkward_dir), pairs, awkward.words
    )


def test_retraining_excludes_last_day_from_feature_and_model_fitting(
    spark, awkward, awkward_dir
):
    statement = shared_sql.build_statement(
        shared_sql.FINAL_OUTCOMES,
        shared_sql.LOGGED_PAIRS,
        f"""SELECT pairs.*, actual_outcome::INT AS {LABEL} FROM pairs JOIN settled USING (id)
        WHERE payloads_readable AND actual_outcome IS NOT NULL""",
    )
    pairs = run_sql(statement, awkward_dir).to_pylist()
    result_df = queries.retrain_from_feedback(spark, awkward_dir)
    split_by_day = {10: "train", 11: "test"}
    expected = [
        (
            pair["id"],
            split_by_day[pair["ts"].day],
            pair[LABEL] == 1,
            pair["predicted_probability"],
        )
        for pair in pairs
    ]
    assert_same_rows(result_df.drop("new_probability"), expected)
    scored_df = result_df.withColumnsRenamed(
        {"id": "pair_id", "new_probability": "probability"}
    )
    assert_close_to_exact_solution(scored_df, pairs, awkward.words, held_out_texts=True)


def test_cross_validation_produces_out_of_fold_predictions(awkward):
    pairs = collect_dicts(awkward.read(TRAINING_PAIRS))
    _, matrix = brute_force.design_matrix(pairs, pairs, awkward.words)
    result = tune.cross_validate(awkward.read(TRAINING_PAIRS), awkward.words)
    scored_by_key = {
        (row["pair_id"], row["penalty_c"]): row for row in collect_dicts(result.scored)
    }

    assert len(result.areas) == 9
    total_auc = Counter()
    for (penalty, fold), auc in result.areas.items():
        rows = np.array([scored_by_key[pair["pair_id"], penalty] for pair in pairs])
        validation_mask = np.array([row["fold"] == fold for row in rows])
        labels = [row[LABEL] for row in rows]
        expected = brute_force.exact_probabilities(
            matrix, labels, ~validation_mask, penalty
        )
        errors = expected[validation_mask] - [
            row["probability"] for row in rows[validation_mask]
        ]
        assert np.abs(errors).mean() < PROBABILITY_TOLERANCE
        assert auc == pytest.approx(roc_auc(rows[validation_mask]))
        total_auc[penalty] += auc
    assert result.best_penalty == total_auc.most_common(1)[0][0]


def test_training_succeeds_without_text_or_word_lists(spark, tmp_path):
    rows = [
        {"pair_id": pair_id, "local": "ab"[pair_id % 2], LABEL: pair_id % 2}
        for pair_id in range(20)
    ]
    pairs_df = create_df(spark, TRAINING_PAIRS.schema, rows)
    store = ModelStore(spark, str(tmp_path))
    train.train_model(pairs_df, WordLists(), store, "1")
    model = store.load("1")
    assert model.space.vocabularies == {APPLICANT.term_block: {}, JOB.term_block: {}}
    served_df = with_probabilities(pairs_df, {"probability": model})
    assert served_df.filter(f"(probability > 0.7) != ({LABEL} = 1)").isEmpty()


def test_training_on_single_class_raises_and_publishes_nothing(
    spark, awkward, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    negatives_df = awkward.read(TRAINING_PAIRS).filter(f"{LABEL} = 0")
    with pytest.raises(ValueError, match="labels 0 and 1"):
        train.train_model(negatives_df, awkward.words, store, "1")
    assert store.versions() == []


def test_model_version_is_published_atomically_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="stop"):
        store.save(
            model,
            reports={"failing": spark.range(1).filter("raise_error('stop') IS NULL")},
        )
    assert store.versions() == []
    store.save(model)
    with pytest.raises(FileExistsError):
        store.save(model)
    assert store.load(model.version) == model


@pytest.mark.parametrize(
    "piece", ["features/block=job_term", "features/block=skill", "features"]
)
def test_loading_model_with_missing_artifact_raises(spark, model, tmp_path, piece):
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    shutil.rmtree(tmp_path / "version=2.0" / piece)
    with pytest.raises(IncompleteModelError, match=piece.rpartition("=")[2]):
        store.load("2.0")


def test_unknown_and_incomplete_versions_are_rejected(spark, awkward, tmp_path):
    features_df = awkward.read(MODEL_FEATURES)
    with pytest.raises(IncompleteModelError, match="9.9"):
        model_from_table(features_df, awkward.words, "9.9")
    with pytest.raises(IncompleteModelError, match="job_term"):
        model_from_table(
            features_df.filter("block != 'job_term'"), awkward.words, "2.0"
        )
    with pytest.raises(IncompleteModelError, match="9.9"):
        ModelStore(spark, str(tmp_path)).deploy("9.9")
    with pytest.raises(IncompleteModelError, match="deployed"):
        ModelStore(spark, str(tmp_path)).load()


def test_classification_report_is_computed_on_test_split(spark, sample_dir):
    test_rows = collect_dicts(
        queries.train_hire_model(spark, sample_dir).filter("split = 'test'")
    )
    report = {
        row["line"]: row
        for row in collect_dicts(queries.test_set_report(spark, sample_dir))
    }
    hired_predictions = [row["predicted"] for row in test_rows if row[LABEL]]
    accuracy = np.mean([row["predicted"] == row[LABEL] for row in test_rows])
    assert (report["1"]["support"], report["accuracy"]["support"]) == (
        len(hired_predictions),
        len(test_rows),
    )
    assert report["1"]["recall"] == pytest.approx(np.mean(hired_predictions))
    assert (
        report["accuracy"]["f1"]
        == pytest.approx(accuracy)
        == report["weighted avg"]["recall"]
    )
    assert all(
        line["roc_auc"] == pytest.approx(roc_auc(test_rows)) for line in report.values()
    )
