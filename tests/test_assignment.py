"""Tests for the parallel job assignment against a sequential greedy reference."""

import random

import pytest

from shortlist.operators.assignment import assign_jobs
from shortlist.queries import matching, matching_sql
from tests.helpers import assert_same_rows, create_df, collect_rows, run_sql

SCHEMA = "codigo_vaga string, codigo_profissional string, probability double"


def reference_greedy_assignment(pairs):
    assignments, assigned_applicants = {}, set()
    for pair in sorted(pairs, key=lambda pair: (-round(pair[2], 9), *pair[:2])):
        if pair[0] not in assignments and pair[1] not in assigned_applicants:
            assignments[pair[0]] = pair
            assigned_applicants.add(pair[1])
    return {
        assignments.get(job, (job, *[None] * len(other_fields)))
        for job, *other_fields in pairs
    }


@pytest.mark.usefixtures("as_if_large")
def test_handles_ties_and_skewed_job_and_applicant_keys(spark):
    rng = random.Random(4)
    code_pairs = {(rng.randrange(150), rng.randrange(120)) for _ in range(300)}
    code_pairs |= {(5, n) for n in range(200)} | {(n, 9) for n in range(200)}
    scores = (0.25, 0.5, 0.5 + 1e-12, 0.75)
    pairs = [
        (str(job), str(applicant), rng.choice(scores))
        for job, applicant in sorted(code_pairs)
    ]
    assert_same_rows(
        assign_jobs(create_df(spark, SCHEMA, pairs)), reference_greedy_assignment(pairs)
    )


def test_resolves_long_dependency_chain_in_batches_of_top_pairs(spark):
    pairs = [
        (f"{n // 2:04}", f"{(n + 1) // 2:04}", 1 - n / 10_000) for n in range(5000)
    ]
    assert_same_rows(
        assign_jobs(create_df(spark, SCHEMA, pairs), head_pairs=2999),
        reference_greedy_assignment(pairs),
    )


def test_empty_input_returns_no_assignments(spark):
    assert assign_jobs(create_df(spark, SCHEMA, [])).isEmpty()


def test_query_matches_greedy_assignment_of_ranked_candidacies(
    spark, larger_sample_dir
):
    assigned_df = matching.assign_applicants(spark, larger_sample_dir)
    ranked = run_sql(matching_sql.RANK_JOB_CANDIDACIES, larger_sample_dir)
    assert assigned_df.dtypes[2:] == [("probability", "double"), ("rank", "int")]
    assert_same_rows(
        assigned_df,
        reference_greedy_assignment(collect_rows(ranked.select(assigned_df.columns))),
    )
