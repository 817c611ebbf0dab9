"""Queries that match exported applicants to jobs using the serving model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT_CODE, JOB_CODE
from shortlist.operators import matching
from shortlist.operators.exports import get_current_codes
from shortlist.operators.joins import lookup_join, force_shuffle_join
from shortlist.operators.requests import (
    parse_and_validate_requests,
    filter_valid_requests,
)
from shortlist.plans import recommend
from shortlist.plans.backfill import Backfill
from shortlist.queries.dataset import Dataset
from shortlist.session import scratch_folder
from shortlist.sources.inputs import REQUESTS
from shortlist.sources.prediction_log import PredictionLog

# Backfilled requests are timestamped earlier than all live traffic.
HISTORY_START = datetime(2020, 1, 1, tzinfo=UTC)


def rank_job_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each job's applicants by predicted hire probability."""
    dataset = Dataset(spark, data_dir)
    return matching.rank_candidacies(dataset.exports(), dataset.model())


def recommend_for_job(
    spark: SparkSession, data_dir: str, job_code: str | None = None
) -> DataFrame:
    """Rank the applicant pool for one job, by default the one with the most candidacies."""
    dataset = Dataset(spark, data_dir)
    exports = dataset.exports()
    target_job_code = (
        matching.find_most_applied_job(exports) if job_code is None else job_code
    )
    return matching.rank_pool(exports, dataset.model(), dataset.words, target_job_code)


def recommend_for_new_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the applicant pool for the most recently requested job that is not in the exports.

    Falls back to the latest valid request if every requested job has been exported.
    """
    dataset = Dataset(spark, data_dir)
    exports = dataset.exports()
    model = dataset.model()
    valid_df = filter_valid_requests(
        parse_and_validate_requests(dataset.read(REQUESTS))
    ).select("*", f"job.{JOB_CODE}")
    exported_df = get_current_codes(exports.vacancies, JOB_CODE).withColumn(
        "exported", F.lit(True)
    )
    sort_order = F.asc_nulls_first("exported"), F.desc("ts"), F.desc("request_id")
    request = (
        lookup_join(valid_df, exported_df, JOB_CODE)
        .orderBy(*sort_order)
        .select("request_id", "job")
        .first()
    )
    if request is None:
        ranking_df = matching.rank_pool(exports, model, dataset.words, job_code=None)
    else:
        ranking_df = matching.rank_pool_for_description(
            exports, model, dataset.words, request.job.asDict()
        )
    return ranking_df.select(
        F.lit(request and request.request_id).cast("bigint").alias("request_id"), "*"
    )


def selection_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's selection rates by sex and by disability status."""
    dataset = Dataset(spark, data_dir)
    return matching.compute_selection_rates(
        dataset.exports(), dataset.model(), dataset.words
    )


def top_candidates_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top ten applicants per job, excluding those already hired for it."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "recommendations")
    return recommend.recommend_for_all_jobs(
        dataset.exports(), dataset.model(), dataset.words, output_dir
    ).read()


def assign_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a greedy one-to-one assignment of applicants to jobs, best matches first.

    A job whose applicants were all assigned to other jobs gets nulls.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "proposals")
    return recommend.assign_applicants(
        dataset.exports(), dataset.model(), output_dir
    ).read()


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's applicant count, job count and hire rate among matching candidacies."""
    dataset = Dataset(spark, data_dir)
    return matching.compute_skill_supply_demand(dataset.exports(), dataset.words)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new prediction log and return each candidacy with its score and feedback."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    backfill = Backfill(
        spark, dataset.model(), PredictionLog(spark, f"{output_dir}/log"), output_dir
    )
    backfill.run(dataset.exports(), dataset.words, HISTORY_START)
    scores_df = backfill.log.read().selectExpr(
        "request_id", "predicted_probability AS probability"
    )
    outcomes_df = backfill.feedback.read().selectExpr(
        "feedback_id AS request_id", "was_hired"
    )
    scored_df = backfill.origins.read().join(
        force_shuffle_join(scores_df), "request_id"
    )
    joined_df = scored_df.join(force_shuffle_join(outcomes_df), "request_id")
    return joined_df.select(
        JOB_CODE, "list_position", APPLICANT_CODE, "probability", "was_hired"
    )
