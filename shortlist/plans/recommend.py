"""Publish applicant recommendations for a single job or for all jobs."""

from collections.abc import Mapping

from pyspark.sql import functions as F

from shortlist.domain import JOB_CODE, WordLists
from shortlist.model import OVERLAP_FEATURE, Model
from shortlist.operators import matching
from shortlist.operators.assignment import assign_jobs
from shortlist.operators.exports import Exports, get_current_codes
from shortlist.operators.top_candidates import find_top_candidates
from shortlist.sources.table import Table


def recommend_for_job(
    exports: Exports, model: Model, words: WordLists, job_code: str, output: str
) -> Table:
    """Overwrite the table at ``output`` with the full applicant pool ranking for one vacancy."""
    if get_current_codes(
        exports.vacancies.filter(F.col(JOB_CODE) == job_code), JOB_CODE
    ).isEmpty():
        raise LookupError(f"There is no vacancy {job_code!r}")
    table = Table(exports.vacancies.sparkSession, output)
    table.replace(matching.rank_pool(exports, model, words, job_code))
    return table


def recommend_for_new_job(
    exports: Exports,
    model: Model,
    words: WordLists,
    job: Mapping[str, str],
    output: str,
) -> Table:
    """Overwrite the table at ``output`` with the applicant pool ranking for a job description."""
    table = Table(exports.vacancies.sparkSession, output)
    table.replace(matching.rank_pool_for_description(exports, model, words, job))
    return table


def recommend_for_all_jobs(
    exports: Exports, model: Model, words: WordLists, output: str, count: int = 10
) -> Table:
    """Overwrite the table at ``output`` with the top ``count`` applicants for every vacancy."""
    applicants = matching.compute_applicant_parts(exports, model)
    jobs = matching.compute_job_parts(exports, model)
    table = Table(exports.vacancies.sparkSession, output)
    table.replace(
        find_top_candidates(
            applicants, jobs, matching.hires(exports, words), model, count
        )
    )
    return table


def assign_applicants(exports: Exports, model: Model, output: str) -> Table:
    """Overwrite the table at ``output`` with a one-to-one matching of jobs to their applicants."""
    table = Table(exports.vacancies.sparkSession, output)
    table.replace(
        assign_jobs(matching.rank_candidacies(exports, model).drop(OVERLAP_FEATURE))
    )
    return table
