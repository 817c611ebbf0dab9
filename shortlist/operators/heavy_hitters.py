"""Find the exact frequent terms of an open vocabulary without shuffling every distinct term.

The first pass hashes each mention's term into one of a fixed number of cells. Partial cell totals
are summed across tasks, and a cell's total is an upper bound for every term in it, as in a
count-min sketch. The second pass computes exact counts, but only for terms in cells that reach a
threshold. The long tail of misspellings, names and numbers is filtered out before the shuffle.

*Mentions* are rows with a ``side``, a ``term`` and a non-negative ``total_count``. Any additional
columns are summed as well. The mentions are scanned once per pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import top_n_per_group
from shortlist.session import materialize

# With this many cells per requested term, about one rare term in sixteen is counted exactly.
CELLS_PER_TERM = 32
# Number of candidate cells per requested term on the first attempt.
_SAFETY_FACTOR = 2


class TermSketch:
    """A sketch of each side's mention counts, hashed into ``width`` cells."""

    def __init__(self, mentions: DataFrame, width: int) -> None:
        self._mentions = mentions
        self._cell = F.pmod(F.xxhash64("term"), F.lit(width))
        by_cell = mentions.groupBy("side", self._cell.alias("cell"))
        self.cells = materialize(by_cell.agg(F.sum("total_count").alias("bound")))

    def recount(self, thresholds: Mapping[str, int]) -> DataFrame:
        """Return exact sums for terms that may reach their side's threshold.

        Hash collisions can add a few false positives.
        """
        candidate_cells = self.cells.filter(
            F.col("bound") >= _lookup_by_side(thresholds)
        ).drop("bound")
        hashed = self._mentions.withColumn("cell", self._cell)
        candidates = hashed.join(
            broadcast_if_small(candidate_cells, candidate_cells.count()),
            ["side", "cell"],
            "left_semi",
        )
        return sum_term_counts(candidates.drop("cell"))


def sum_term_counts(mentions: DataFrame) -> DataFrame:
    """Sum the count columns by side and term."""
    sums = [F.sum(name).alias(name) for name in mentions.drop("side", "term").columns]
    return mentions.groupBy("side", "term").agg(*sums)


def rank_top_terms(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each side's ``top_n`` terms by count, with their ``rank``. Ties are broken by term."""
    return top_n_per_group(counts, ["side"], [-F.col("total_count"), "term"], top_n)


def find_top_terms(
    mentions: DataFrame, top_n: int, cells_per_term: int = CELLS_PER_TERM
) -> DataFrame:
    """Compute ``rank_top_terms(sum_term_counts(mentions), top_n)`` in two passes, or at most three.

    Every pruned term is below the estimated threshold, so the result is exact if its last term
    reaches that threshold. Otherwise that term's count is a safe threshold for a third pass,
    because the true last term has at least as many mentions.
    """
    sketch = TermSketch(mentions, max(top_n, 1) * cells_per_term)
    top_cells = top_n_per_group(
        sketch.cells, ["side"], [-F.col("bound"), "cell"], top_n * _SAFETY_FACTOR
    )
    estimated_thresholds = _collect_values_at_rank(
        top_cells, top_n * _SAFETY_FACTOR, "bound"
    )
    top_terms = materialize(rank_top_terms(sketch.recount(estimated_thresholds), top_n))
    cutoff_counts = _collect_values_at_rank(top_terms, top_n, "total_count")
    if all(
        cutoff_counts.get(side, 0) >= threshold
        for side, threshold in estimated_thresholds.items()
    ):
        return top_terms
    return rank_top_terms(sketch.recount(cutoff_counts), top_n)


def find_heavy_hitters(mentions: DataFrame, inverse_support: int) -> DataFrame:
    """Return sums for terms that make up at least ``1 / inverse_support`` of their side's mentions.

    At most ``inverse_support`` cells per side can reach that threshold.
    """
    sketch = TermSketch(mentions, inverse_support * CELLS_PER_TERM)
    totals = sketch.cells.groupBy("side").agg(F.sum("bound")).collect()
    thresholds = {side: -(-total // inverse_support) for side, total in totals}
    return sketch.recount(thresholds).filter(
        F.col("total_count") >= _lookup_by_side(thresholds)
    )


def _collect_values_at_rank(
    ranked: DataFrame, rank: int, column: str
) -> dict[str, int]:
    return dict(ranked.filter(F.col("rank") == rank).select("side", column).collect())


def _lookup_by_side(values_by_side: Mapping[str, int]) -> Column:
    """Look up the value for each row's side, defaulting to 0."""
    cases = [
        F.when(F.col("side") == side, value) for side, value in values_by_side.items()
    ]
    return F.coalesce(*cases, F.lit(0))
