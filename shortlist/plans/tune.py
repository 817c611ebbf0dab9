"""Tune the model's regularisation strength with stratified cross-validation."""

import itertools
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import LABEL, WordLists
from shortlist.operators import evaluation
from shortlist.operators.logistic import fit_logistic, build_training_matrix
from shortlist.operators.splits import with_fold
from shortlist.operators.vocabulary import fit_feature_space
from shortlist.plans.train import TrainingSettings
from shortlist.session import materialize

logger = logging.getLogger(__name__)

PENALTIES = (0.1, 1.0, 10.0)
FOLDS = 3

_MAX_CONCURRENT_FITS = 9


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold scores for every pair and penalty, and the ROC AUC by (penalty, fold)."""

    scored: DataFrame
    areas: dict[tuple[float, int], float]

    @property
    def best_penalty(self) -> float | None:
        """The penalty with the highest mean AUC. Ties go to the smallest (most regularised)."""

        def mean_auc(penalty: float) -> float:
            return fmean(
                auc
                for (trial_penalty, _), auc in self.areas.items()
                if trial_penalty == penalty
            )

        return max(
            sorted({penalty for penalty, _ in self.areas}), key=mean_auc, default=None
        )


def cross_validate(
    pairs: DataFrame,
    words: WordLists,
    penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS,
    settings: TrainingSettings = TrainingSettings(),
) -> CrossValidationResult:
    """Encode the pairs once, then fit every (penalty, held-out fold) combination in parallel."""
    feature_space = fit_feature_space(pairs, words, settings.max_terms)
    matrix = build_training_matrix(
        with_fold(pairs, folds, settings.seed), feature_space
    )

    @inheritable_thread_target(pairs.sparkSession)
    def score_held_out(trial: tuple[float, int]) -> DataFrame:
        penalty, fold = trial
        is_held_out = F.col("fold") == fold
        fit = fit_logistic(
            matrix.filter(~is_held_out), feature_space, penalty, settings.max_iterations
        )
        return fit.score(matrix.filter(is_held_out)).withColumn(
            "penalty_c", F.lit(float(penalty))
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        trial_scores = list(
            pool.map(score_held_out, itertools.product(penalties, range(folds)))
        )
    scored = materialize(reduce(DataFrame.union, trial_scores))

    trial_columns = ["penalty_c", "fold"]
    counts = evaluation.count_outcomes_by_score(
        scored, F.col("probability"), F.col(LABEL) == 1, trial_columns
    )
    auc_rows = (
        evaluation.summarize_metrics(counts, trial_columns)
        .filter("roc_auc IS NOT NULL")
        .collect()
    )
    result = CrossValidationResult(
        scored, {(row.penalty_c, row.fold): row.roc_auc for row in auc_rows}
    )
    logger.info(
        "Held-out ROC areas: %s; best penalty: %s", result.areas, result.best_penalty
    )
    return result
