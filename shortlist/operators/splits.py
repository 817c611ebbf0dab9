"""Deterministic stratified splits with exact sizes.

Rows are ordered within each label by a seeded hash of their id. Only ids and labels are shuffled
to find the split boundaries, so the wide rows are assigned to splits without a shuffle.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import LABEL
from shortlist.operators.ordered import with_rank
from shortlist.session import collect_at_most

TEST_SHARE = 0.2
SEED = 42
TRAIN, TEST = "train", "test"

_MAX_LABELS = 1000


def count_labels(rows: DataFrame) -> dict[int, int]:
    """Return the row count for each label."""
    return dict(collect_at_most(rows.groupBy(LABEL).count(), _MAX_LABELS, "labels"))


def compute_class_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced class weights: equal total weight per label and a mean row weight of 1."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def summarize_class_balance(rows: DataFrame) -> DataFrame:
    """Return each label's count of ``pairs``, ``share`` of the total and class ``weight``."""
    counts = rows.groupBy(LABEL).agg(F.count("*").alias("pairs"))
    total = counts.agg(F.sum("pairs")).scalar()
    num_labels = counts.agg(F.count("*")).scalar()
    return counts.withColumns(
        {
            "share": F.col("pairs") / total,
            "weight": total / (num_labels * F.col("pairs")),
        }
    )


def allocate_test_counts(
    counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ``ceil(test_share * total)`` test rows to labels by the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    total = sum(counts.values())
    # Use an exact fraction, since 0.07 * 100 is slightly above 7 in floating point.
    test_size = math.ceil(Fraction(str(test_share)) * total)
    test_counts = {label: test_size * count // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(test_size * counts[label] % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def with_split(
    pairs: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for a stratified sample of the rows and 'train' for the rest."""
    test_counts = allocate_test_counts(count_labels(pairs), test_share)
    split_index = _stratified_split_index(
        pairs, {label: [count] for label, count in test_counts.items()}, seed
    )
    return pairs.withColumn("split", F.when(split_index == 0, TEST).otherwise(TRAIN))


def with_fold(pairs: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each label, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    fold_sizes = {
        label: [len(range(fold, count, folds)) for fold in range(folds - 1)]
        for label, count in count_labels(pairs).items()
    }
    return pairs.withColumn("fold", _stratified_split_index(pairs, fold_sizes, seed))


def _stratified_split_index(
    pairs: DataFrame, sizes: Mapping[int, Sequence[int]], seed: int
) -> Column:
    """Return each row's split index, given the per-label sizes of all splits but the last."""
    row_hash = F.xxhash64(F.lit(seed), "pair_id")
    start_ranks = [
        (label, offset + 1)
        for label in sizes
        for offset in itertools.accumulate(sizes[label])
    ]
    hashed = pairs.select(LABEL, "pair_id", row_hash.alias("draw"))
    ranked = with_rank(hashed, [LABEL], ["draw", "pair_id"])
    boundaries = ranked.filter(
        F.col("rank").isin(*[rank for _, rank in start_ranks])
    ).collect()

    split_index = F.lit(0)
    for boundary in boundaries:
        tie_break = (row_hash == boundary.draw) & (F.col("pair_id") >= boundary.pair_id)
        at_or_after = (F.col(LABEL) == boundary[LABEL]) & (
            (row_hash > boundary.draw) | tie_break
        )
        split_index += at_or_after.cast("int") * start_ranks.count(
            (boundary[LABEL], boundary.rank)
        )
    return split_index
