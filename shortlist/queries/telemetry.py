"""Rate, latency, error and gauge queries for the scoring and monitoring services."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators import telemetry
from shortlist.plans.monitor import refresh_dashboard
from shortlist.queries.dataset import Dataset
from shortlist.session import scratch_folder
from shortlist.sources.inputs import TELEMETRY


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the scoring service's dashboard metrics at five-minute intervals."""
    telemetry_path = Dataset(spark, data_dir).path(TELEMETRY)
    return refresh_dashboard(
        spark, telemetry_path, scratch_folder(spark, "dashboard")
    ).read()


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of each counter series, sampled every 15 seconds."""
    return telemetry.compute_counter_totals(_events(spark, data_dir))


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's rate over a one-minute window that slides every 15 seconds."""
    return telemetry.compute_counter_rates(_events(spark, data_dir))


def cumulative_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative buckets, count and sum of the latency and request-size histograms."""
    return telemetry.compute_cumulative_histograms(_events(spark, data_dir))


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's latest value at five-minute intervals, forward-filling gaps."""
    return telemetry.compute_gauge_history(_events(spark, data_dir))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute mean duration of predictions, drift runs and requests per endpoint."""
    return telemetry.compute_mean_durations(_events(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute p95 prediction latency, interpolated from histogram buckets."""
    return telemetry.compute_prediction_p95(_events(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latencies.

    Uses the raw observations, which give finer resolution than the histogram buckets.
    """
    return telemetry.estimate_duration_quantiles(_events(spark, data_dir))


def server_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute server error rate and percentage for ``/predict`` and ``/feedback``."""
    return telemetry.server_errors(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(TELEMETRY)
