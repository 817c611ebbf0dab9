"""Greedy one-to-one matching of jobs and applicants, highest-scoring pairs first.

The result is the same as scanning all pairs in sorted order and selecting each one whose job and
applicant are both still unmatched. It is computed in parallel rounds: a pair that ranks first among
the remaining pairs of both its job and its applicant is always selected, which eliminates all their
other pairs.

Real application data converges in a few rounds, but in a dependency chain, where each pair depends
on the previous one, a round selects only one pair. The top pairs never depend on lower-ranked ones,
so when a round eliminates too few, a bounded number of top pairs is collected to the driver and
matched sequentially.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import PAIR_KEY_COLUMNS, JOB_CODE
from shortlist.functions.measures import descending_score_key
from shortlist.operators.joins import salted_lookup_join
from shortlist.session import materialize

MAX_DRIVER_PAIRS = 100_000

# A round has stalled if more than this fraction of its pairs remain afterwards.
_STALL_RATIO = 0.75


def assign_jobs(ranked: DataFrame, head_pairs: int = MAX_DRIVER_PAIRS) -> DataFrame:
    """Return one row per job with its matched pair, or nulls if the job is unmatched.

    ``ranked`` must contain distinct scored pairs.
    """
    ranked = materialize(ranked)
    jobs = ranked.select(JOB_CODE).distinct()
    return jobs.join(
        select_greedy_matches(ranked, head_pairs), JOB_CODE, "left"
    ).select(*ranked.columns)


def select_greedy_matches(
    scored: DataFrame, head_pairs: int = MAX_DRIVER_PAIRS
) -> DataFrame:
    """Select pairs greedily by descending ``probability``, breaking ties by job, then applicant."""
    non_key_cols = scored.drop(*PAIR_KEY_COLUMNS).columns
    remaining = scored.select(
        descending_score_key("probability").alias("order"),
        *PAIR_KEY_COLUMNS,
        *non_key_cols,
    )
    matches = remaining.limit(0)
    count = scored.count()
    stalled = False
    while count:
        new_matches = (
            _match_top_pairs_on_driver(remaining, head_pairs)
            if stalled
            else _get_mutual_best_pairs(remaining)
        )
        new_matches = materialize(new_matches)
        matched_keys = {key: new_matches.select(key) for key in PAIR_KEY_COLUMNS}
        remaining = materialize(
            salted_lookup_join(
                remaining, matched_keys, PAIR_KEY_COLUMNS, how="left_anti"
            )
        )
        matches = matches.union(new_matches)
        previous_count = count
        count = remaining.count()
        stalled = not stalled and count > _STALL_RATIO * previous_count
    return matches.select(*scored.columns)


def _get_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_by_key = [
        pairs.groupBy(key).agg(F.min(F.struct("*")).alias("pair"))
        for key in PAIR_KEY_COLUMNS
    ]
    best_per_job, best_per_applicant = (best.select("pair.*") for best in best_by_key)
    return best_per_job.join(
        best_per_applicant, list(PAIR_KEY_COLUMNS), "left_semi"
    ).select(*pairs.columns)


def _match_top_pairs_on_driver(pairs: DataFrame, head_pairs: int) -> DataFrame:
    top_pairs = pairs.orderBy("order", *PAIR_KEY_COLUMNS).limit(head_pairs).toArrow()
    matched_jobs = set()
    matched_applicants = set()
    is_selected = []
    for job, applicant in zip(
        *[top_pairs[key].to_pylist() for key in PAIR_KEY_COLUMNS]
    ):
        is_selected.append(
            job not in matched_jobs and applicant not in matched_applicants
        )
        if is_selected[-1]:
            matched_jobs.add(job)
            matched_applicants.add(applicant)
    return pairs.sparkSession.createDataFrame(top_pairs.filter(pa.array(is_selected)))
