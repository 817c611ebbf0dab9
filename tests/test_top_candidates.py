"""Tests that the pruned top-k applicant search matches brute-force scoring of all pairs."""

import math
import random

import pytest

from shortlist.domain import APPLICANT_CODE, JOB_CODE, SIDES
from shortlist.model import FeatureSpace, Model
from shortlist.operators import top_candidates as search
from shortlist.plans.recommend import recommend_for_job
from tests.helpers import assert_same_rows, create_df, get_shuffle_metrics

PARTIAL_SCORE_TYPE = "struct<logit: double, skills: array<int>>"
TOP_K = 4


def brute_force_top_candidates(applicants, jobs, hires, skill_weight, intercept, top_k):
    for job, (job_logit, job_skills) in jobs.items():
        logits = {
            code: intercept
            + logit
            + job_logit
            + skill_weight * len({*applicant_skills} & {*job_skills})
            for code, (logit, applicant_skills) in applicants.items()
            if (job, code) not in hires
        }
        scored = [(code, 1 / (1 + math.exp(-logit))) for code, logit in logits.items()]
        scored.sort(key=lambda pair: (-round(pair[1], 9), pair[0]))
        yield from ((job, rank, *pair) for rank, pair in enumerate(scored[:top_k], 1))


def assert_matches_brute_force(spark, applicants, jobs, hires, skill_weight, top_k):
    empty_space = FeatureSpace({side.term_block: {} for side in SIDES}, [], [], [])
    result_df = search.find_top_candidates(
        create_df(
            spark,
            f"{APPLICANT_CODE} string, applicant_part {PARTIAL_SCORE_TYPE}",
            applicants.items(),
        ),
        create_df(
            spark, f"{JOB_CODE} string, job_part {PARTIAL_SCORE_TYPE}", jobs.items()
        ),
        create_df(spark, f"{JOB_CODE} string, {APPLICANT_CODE} string", hires),
        Model("test", empty_space, [skill_weight], intercept=-0.5),
        top_k,
    )
    assert_same_rows(
        result_df,
        brute_force_top_candidates(applicants, jobs, hires, skill_weight, -0.5, top_k),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("reward", [0.9, 0.0, -0.7])
def test_pruned_search_matches_brute_force(spark, reward):
    rng = random.Random(3)

    def random_partial_score():
        return rng.gauss(0, 1), sorted(
            rng.sample(range(8), rng.choice([0, 1, 2, 3, 5, 8]))
        )

    # A third of the applicants share one high-scoring profile, and others differ from it
    # only by floating-point noise.
    duplicate = (2.5, [1, 2])
    near_duplicate = (2.5 + 1e-13, [1, 2])
    applicants = {
        f"a{n}": rng.choice(
            [
                duplicate,
                duplicate,
                near_duplicate,
                random_partial_score(),
                random_partial_score(),
                random_partial_score(),
            ]
        )
        for n in range(400)
    }
    jobs = {f"j{n}": random_partial_score() for n in range(40)}
    jobs |= {"certain": (22.0, [1]), "hopeless": (-60.0, [3])}
    jobs |= {"filled": random_partial_score(), "busy": (0.0, [1, 2])}
    codes = list(applicants)
    hires = {(rng.choice(list(jobs)), rng.choice(codes)) for _ in range(300)}
    hires |= {("busy", code) for code in codes[:250]}
    if reward <= 0:
        hires |= {("filled", code) for code in codes[2:]}

    assert_matches_brute_force(spark, applicants, jobs, hires, reward, TOP_K)


@pytest.mark.parametrize("job_logit", [0.0, -60.0, -24.0, 21.0])
def test_duplicate_profiles_and_ties_do_not_cause_join_explosion(
    spark, monkeypatch, job_logit
):
    rng = random.Random(0)
    join_row_counts = []
    original_in_reach = search._in_reach

    def in_reach_spy(*args):
        pairs_df = original_in_reach(*args)
        join_row_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(search, "_in_reach", in_reach_spy)
    monkeypatch.setattr(search, "_PAIRS_PER_TASK", 100)
    # A third of the applicants share the top-scoring profile, and all of those were hired for one job.
    applicants = {
        f"a{n}": (rng.gauss(0, 1) if n % 3 else 4.0, [1]) for n in range(3000)
    }
    jobs = {f"j{n}": (job_logit + rng.gauss(0, 1), [1]) for n in range(300)}
    hires = {("j0", f"a{n}") for n in range(0, 3000, 3)}
    assert_matches_brute_force(spark, applicants, jobs, hires, 0.5, 10)
    assert sum(join_row_counts) < 8 * (len(jobs) * 10 + len(hires))


@pytest.mark.usefixtures("as_if_large")
def test_scoring_top_applicants_does_not_shuffle_pairs(spark, monkeypatch):
    rng = random.Random(1)
    shuffles = []
    original_materialize = search.materialize

    def materialize_spy(df):
        shuffles.extend(get_shuffle_metrics(df))
        return original_materialize(df)

    def random_partial_score():
        return rng.gauss(0, 1), sorted(rng.sample(range(8), 4))

    monkeypatch.setattr(search, "materialize", materialize_spy)
    applicants = {f"a{n}": random_partial_score() for n in range(200)}
    jobs = {f"j{n}": random_partial_score() for n in range(50)}
    hires = {(job, rng.choice(list(applicants))) for job in jobs}
    assert_matches_brute_force(spark, applicants, jobs, hires, 0.5, TOP_K)
    assert max(
        shuffle.rows for shuffle in shuffles if JOB_CODE in shuffle.columns
    ) <= len(jobs)


@pytest.mark.parametrize("pool", [0, 12])
def test_null_keys_match_no_hire_and_duplicate_hires_count_once(spark, pool):
    codes = [None, *[f"a{n}" for n in range(1, 12)]][:pool]
    applicants = {code: (-0.1 * index, [1, 2]) for index, code in enumerate(codes)}
    jobs = {None: (0.1, [1]), "j1": (0.2, [1, 2]), "j2": (0.3, [])}
    hires = [(None, "a1"), ("j1", None), ("j1", "a2"), ("j1", "a2"), ("j2", "unknown")]
    empty_space = FeatureSpace({side.term_block: {} for side in SIDES}, [], [], [])
    result_df = search.find_top_candidates(
        create_df(
            spark,
            f"{APPLICANT_CODE} string, applicant_part {PARTIAL_SCORE_TYPE}",
            applicants.items(),
        ),
        create_df(
            spark, f"{JOB_CODE} string, job_part {PARTIAL_SCORE_TYPE}", jobs.items()
        ),
        create_df(spark, f"{JOB_CODE} string, {APPLICANT_CODE} string", hires),
        Model("test", empty_space, [0.5], intercept=0.0),
        TOP_K,
    )
    assert_same_rows(
        result_df,
        brute_force_top_candidates(applicants, jobs, {("j1", "a2")}, 0.5, 0.0, TOP_K),
    )


def test_recommending_for_unknown_job_raises(awkward, model, tmp_path):
    with pytest.raises(LookupError, match="nowhere"):
        recommend_for_job(
            awkward.exports(), model, awkward.words, "nowhere", str(tmp_path)
        )
