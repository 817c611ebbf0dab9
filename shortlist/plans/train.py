"""Train, evaluate and publish the hiring model from pairs, exports or the prediction log."""

import dataclasses
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    CATEGORICAL_COLUMNS,
    HIRE_THRESHOLD,
    JOB,
    LABEL,
    WordLists,
)
from shortlist.functions.clock import utc_day
from shortlist.model import Model
from shortlist.operators import evaluation, splits
from shortlist.operators.exports import Exports
from shortlist.operators.feedback import with_final_outcomes
from shortlist.operators.logistic import (
    MAX_ITERATIONS,
    fit_logistic,
    build_training_matrix,
)
from shortlist.operators.payloads import decode_payloads
from shortlist.operators.scoring import with_decision
from shortlist.operators.vocabulary import MAX_TERMS, fit_feature_space
from shortlist.plans.prepare import prepare_pairs, read_prepared_pairs
from shortlist.session import materialize
from shortlist.sources.files import staged
from shortlist.sources.model_store import ModelStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration.

    Vocabularies and one-hot indicators are fitted on all pairs, without using labels. With
    ``hold_out_texts`` they are fitted on the training split only, for a stricter evaluation.
    """

    max_terms: int = MAX_TERMS
    test_share: float = splits.TEST_SHARE
    threshold: float = HIRE_THRESHOLD
    seed: int = splits.SEED
    penalty_c: float = 1.0
    max_iterations: int = MAX_ITERATIONS
    hold_out_texts: bool = False


@dataclass(frozen=True)
class TrainingRun:
    """A published model, its summary, and every pair with its split, probability and decision."""

    model: Model
    summary: Mapping
    scored: DataFrame


def train_model(
    pairs: DataFrame,
    words: WordLists,
    store: ModelStore,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Split the pairs, fit on the training split, and publish the model with its test metrics."""
    store.require_new(version)
    split_pairs = splits.with_split(pairs, settings.test_share, settings.seed)
    return _train_and_publish(split_pairs, words, store, version, settings)


def release_model(
    exports: Exports,
    words: WordLists,
    store: ModelStore,
    version: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Write the pair table under ``output``, then train and publish a model from that table."""
    store.require_new(version)
    prepare_pairs(exports, words, output)
    # Training makes several passes, and CSV is slow to parse and does not support column pruning.
    with staged(read_prepared_pairs(store.spark, output)) as pairs:
        return train_model(pairs, words, store, version, settings)


def retrain_model(
    log: DataFrame,
    feedback: DataFrame,
    words: WordLists,
    store: ModelStore,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Retrain on logged inputs and actual outcomes, holding out the last day as the test set.

    The logged scores are evaluated on the same day as a baseline. The log's id becomes ``pair_id``
    and its score becomes ``old_probability``.
    """
    store.require_new(version)
    settings = dataclasses.replace(settings, hold_out_texts=True)
    with staged(_build_pairs_from_log(log, feedback)) as pairs:
        is_last_day = F.col("day") == F.lit(pairs.agg(F.max("day")).first()[0])
        split_pairs = pairs.withColumn(
            "split", F.when(is_last_day, splits.TEST).otherwise(splits.TRAIN)
        )
        baseline_metrics = _compute_test_metrics(
            _count_test_outcomes(split_pairs, "old_probability"), settings.threshold
        )
        return _train_and_publish(
            split_pairs,
            words,
            store,
            version,
            settings,
            test_of_logged_scores=baseline_metrics,
        )


def build_holdout_report(store: ModelStore, version: str) -> DataFrame:
    """Return a published model's classification report with its ROC AUC and PR AUC."""
    test_metrics = store.describe(version)["summary"]["test"]
    auc_columns = {
        name: F.lit(test_metrics[name]).cast("double") for name in ("roc_auc", "pr_auc")
    }
    return store.report(version, "classification_report").withColumns(auc_columns)


def _build_pairs_from_log(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Build labelled pairs from log rows that have a final outcome and parseable payloads."""
    labelled = with_final_outcomes(log, feedback).filter("actual_outcome IS NOT NULL")
    decoded = decode_payloads(labelled).filter("payloads_readable")
    return decoded.select(
        F.col("id").alias("pair_id"),
        utc_day("ts").alias("day"),
        F.col("actual_outcome").cast("int").alias(LABEL),
        F.col("predicted_probability").alias("old_probability"),
        APPLICANT.text,
        JOB.text,
        *CATEGORICAL_COLUMNS,
    )


def _train_and_publish(
    split_pairs: DataFrame,
    words: WordLists,
    store: ModelStore,
    version: str,
    settings: TrainingSettings,
    **extra_summary: Mapping,
) -> TrainingRun:
    is_train = F.col("split") == splits.TRAIN
    feature_fit_pairs = (
        split_pairs.filter(is_train) if settings.hold_out_texts else split_pairs
    )
    feature_space = fit_feature_space(feature_fit_pairs, words, settings.max_terms)
    matrix = build_training_matrix(split_pairs, feature_space)
    fit = fit_logistic(
        matrix.filter(is_train),
        feature_space,
        settings.penalty_c,
        settings.max_iterations,
    )
    scored = with_decision(fit.score(matrix), settings.threshold)

    counts = materialize(_count_test_outcomes(scored, "probability"))
    summary = {
        "settings": dataclasses.asdict(settings),
        "iterations": fit.iterations,
        "converged": fit.converged,
        "test": _compute_test_metrics(counts, settings.threshold),
        **extra_summary,
    }
    reports = {
        "classification_report": evaluation.classification_report(
            counts, settings.threshold
        ),
        "precision_recall_curve": evaluation.precision_recall_curve(counts),
    }
    model = fit.to_model(version, feature_space)
    store.save(model, summary, reports)
    logger.info("Published model %s: %s", version, summary)
    return TrainingRun(model, summary, scored)


def _count_test_outcomes(scored: DataFrame, score_column: str) -> DataFrame:
    test_pairs = scored.filter(F.col("split") == splits.TEST)
    return evaluation.count_outcomes_by_score(
        test_pairs, F.col(score_column), F.col(LABEL) == 1
    )


def _compute_test_metrics(counts: DataFrame, threshold: float) -> dict:
    metric_names = (
        "positives",
        "negatives",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
    )
    return (
        evaluation.summarize_metrics(counts, threshold=threshold)
        .select(*metric_names)
        .first()
        .asDict()
    )
