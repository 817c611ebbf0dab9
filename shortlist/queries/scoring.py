"""Queries that score applicant-job pairs and requests with saved models."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import APPLICANT, PAIR_KEY_COLUMNS, JOB
from shortlist.operators import requests, scoring
from shortlist.plans import rank
from shortlist.queries.dataset import Dataset
from shortlist.session import scratch_folder
from shortlist.sources.inputs import PREDICTIONS, REQUESTS, TRAINING_PAIRS
from shortlist.sources.prediction_log import PredictionLog


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's hire probability and predicted label from the serving model."""
    dataset = Dataset(spark, data_dir)
    scored_df = scoring.with_probabilities(
        dataset.read(TRAINING_PAIRS), {"probability": dataset.model()}
    )
    return scoring.with_decision(scored_df).select(
        "pair_id", "probability", "predicted"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's top five features by absolute contribution under the serving model."""
    dataset = Dataset(spark, data_dir)
    return scoring.get_top_contributions(dataset.read(TRAINING_PAIRS), dataset.model())


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same labelled pairs."""
    dataset = Dataset(spark, data_dir)
    return scoring.compare_models(dataset.read(TRAINING_PAIRS), dataset.models())


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests into valid and rejected tables and return each one's validation result."""
    requests_df = Dataset(spark, data_dir).read(REQUESTS)
    return rank.validate_requests(requests_df, scratch_folder(spark, "requests"))


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into one row per applicant, with the fields used for scoring."""
    parsed_df = requests.parse_and_validate_requests(
        Dataset(spark, data_dir).read(REQUESTS)
    )
    return requests.explode_request_pairs(requests.filter_valid_requests(parsed_df))


def rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job with the serving model and return the rankings it wrote."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "rank")
    ranker = rank.RequestRanker(
        spark, dataset.model(), PredictionLog(spark, f"{output_dir}/log"), output_dir
    )
    ranker.process(dataset.read(REQUESTS))
    return ranker.rankings.read().drop("ts")


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the log with existing predictions, append scored requests and return the new rows."""
    dataset = Dataset(spark, data_dir)
    log = PredictionLog(spark, scratch_folder(spark, "log"))
    log.start_from(dataset.read(PREDICTIONS))
    initial_version = log.predictions.manifest().version
    rank.log_requests(dataset.read(REQUESTS), dataset.model(), log)
    return log.predictions.read_written_after(initial_version).select(
        "request_id",
        "applicant_index",
        "id",
        "ts",
        *PAIR_KEY_COLUMNS,
        "predicted_probability",
        "actual_outcome",
        APPLICANT.payload,
        JOB.payload,
    )
