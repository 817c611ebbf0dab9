"""Drift queries on logged traffic: between ticks, and against training data and saved models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators import drift, reconcile, score_shift, traffic
from shortlist.operators.drift import DriftSettings
from shortlist.plans.monitor import DriftMonitor
from shortlist.queries.dataset import SERVING_VERSION, Dataset
from shortlist.session import scratch_folder
from shortlist.sources.inputs import (
    FEEDBACK,
    MODEL_FEATURES,
    PREDICTIONS,
    TRAINING_PAIRS,
)

_SETTINGS = DriftSettings()


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift monitor over the whole log and return the drift table."""
    return _run_monitor_to_latest(spark, data_dir).metrics.read()


def delayed_label_drift(
    spark: SparkSession, data_dir: str, delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the drift table, including feedback that arrives up to ``delay`` after each tick."""
    return _run_monitor_to_latest(
        spark, data_dir, DriftSettings(label_delay=delay)
    ).metrics.read()


def restate_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving feedback into the drift table and return the changes."""
    return _run_monitor_to_latest(spark, data_dir).restate()


def drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's recent and baseline window row counts, and whether it is evaluated."""
    confusion_counts = drift.count_confusion_cells(
        Dataset(spark, data_dir).read(PREDICTIONS), _SETTINGS
    )
    return drift.compute_window_sizes(confusion_counts, _SETTINGS)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category value's recent and baseline share per tick."""
    return drift.compute_category_shares(
        Dataset(spark, data_dir).read(PREDICTIONS), _SETTINGS
    )


def skill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-tick drift in the share of applicants who mention each listed skill."""
    dataset = Dataset(spark, data_dir)
    return drift.compute_skill_drift(
        dataset.read(PREDICTIONS), dataset.words.skills, _SETTINGS
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of recent against baseline scores for each tick."""
    return score_shift.compute_score_drift(
        Dataset(spark, data_dir).read(PREDICTIONS), _SETTINGS
    )


def score_shift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the daily change in the model's mean log-odds to terms, skills and categories."""
    dataset = Dataset(spark, data_dir)
    drivers_df = score_shift.attribute_score_shift(
        dataset.read(PREDICTIONS), dataset.model()
    )
    # Keep only saved features: a loaded model also includes listed skills with no saved coefficient.
    saved_features_df = dataset.read(MODEL_FEATURES).filter(
        F.col("model_version") == SERVING_VERSION
    )
    return drivers_df.join(saved_features_df, ["block", "feature"], "left_semi").select(
        *drivers_df.columns
    )


def quality_drop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive ticks with F1 below the baseline into episodes for alerting."""
    dataset = Dataset(spark, data_dir)
    confusion_counts = drift.count_on_time_confusion_cells(
        dataset.read(PREDICTIONS), dataset.read(FEEDBACK), _SETTINGS
    )
    return drift.find_f1_drop_episodes(
        drift.compute_tick_metrics(confusion_counts, _SETTINGS), _SETTINGS
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily category distributions with the training pairs to detect gradual drift."""
    dataset = Dataset(spark, data_dir)
    return traffic.training_serving_drift(
        dataset.read(PREDICTIONS), dataset.read(TRAINING_PAIRS)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of logged text for each saved model."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_vocabulary_coverage(
        dataset.read(PREDICTIONS), dataset.models()
    )


def approx_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms in logged text that are out of vocabulary for the serving model."""
    dataset = Dataset(spark, data_dir)
    return traffic.find_frequent_unknown_terms(
        dataset.read(PREDICTIONS), dataset.model().space
    )


def approx_applicant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of scored applicants and jobs."""
    return traffic.estimate_applicant_reach(Dataset(spark, data_dir).read(PREDICTIONS))


def rescore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every logged input with the serving model and flag changed decisions."""
    dataset = Dataset(spark, data_dir)
    return traffic.rescore(dataset.read(PREDICTIONS), dataset.model())


def reconcile_logged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged values that differ from the current exports, per day and model input."""
    dataset = Dataset(spark, data_dir)
    return reconcile.compare_inputs(dataset.read(PREDICTIONS), dataset.exports())


def _run_monitor_to_latest(
    spark: SparkSession, data_dir: str, settings: DriftSettings = _SETTINGS
) -> DriftMonitor:
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "drift")
    monitor = DriftMonitor(
        spark, dataset.path(PREDICTIONS), dataset.path(FEEDBACK), output_dir, settings
    )
    monitor.run()
    return monitor
