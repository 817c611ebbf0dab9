"""Subcommand handlers. Each handler's name and docstring become its CLI name and help text."""

import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from shortlist.cli import options as opt
from shortlist.functions.histogram import BUCKET_BOUNDS
from shortlist.operators.drift import DriftSettings
from shortlist.plans import monitor, outcomes, tune
from shortlist.plans import prepare as preparing
from shortlist.plans import rank as ranking
from shortlist.plans import recommend as recommending
from shortlist.plans import train as training
from shortlist.plans.backfill import FIRST_BACKFILL_ID, Backfill
from shortlist.plans.refresh import PairTable
from shortlist.plans.train import TrainingSettings
from shortlist.queries.catalog import all_queries
from shortlist.sources.inputs import (
    FEEDBACK,
    MODEL_FEATURES,
    PREDICTIONS,
    REQUESTS,
    TELEMETRY,
)
from shortlist.sources.model_store import ModelStore, list_model_versions
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table
from shortlist.streaming import serving
from shortlist.streaming.concept_drift import ConceptDriftMonitor
from shortlist.streaming.data_drift import DataDriftMonitor
from shortlist.streaming.drift import AppendOnlyDriftMonitor, RevisingDriftMonitor
from shortlist.streaming.quality import HourlyQualityMonitor
from shortlist.streaming.telemetry import (
    GaugeMonitor,
    ServiceMetricsMonitor,
    TotalsMonitor,
)

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[Command, tuple[opt.OptionGroup, ...]] = {}


def register_command(*option_groups: opt.OptionGroup) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options."""

    def decorator(handler: Command) -> Command:
        COMMANDS[handler] = option_groups
        return handler

    return decorator


@register_command(
    opt.EXPORT_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.optional_option(
        "--max-columns", "keep the fields beyond this many in a map column", type=int
    ),
)
def flatten(spark: SparkSession, options: Namespace) -> None:
    """Flatten the three exports into tables with a column per field."""
    exports = opt.exports(spark, options)
    for publish_fn, entries_df, table_name in (
        (preparing.publish_applicants, exports.applicants, "applicants"),
        (preparing.publish_jobs, exports.vacancies, "jobs"),
        (preparing.publish_candidacies, exports.prospects, "candidacies"),
    ):
        publish_fn(
            entries_df,
            f"{options.output}/{table_name}",
            max_columns=options.max_columns,
        )


@register_command(opt.EXPORT_OPTIONS, opt.WORD_LIST_OPTIONS, opt.OUTPUT_OPTIONS)
def prepare(spark: SparkSession, options: Namespace) -> None:
    """Turn the three exports into labelled pairs, as CSV."""
    preparing.prepare_pairs(
        opt.exports(spark, options), opt.words(spark, options), options.output
    )


@register_command(
    opt.EXPORT_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.required_option("--table", "folder of the pair table to keep"),
)
def refresh(spark: SparkSession, options: Namespace) -> None:
    """Bring a stored pair table up to date from a delivery of new and revised entries."""
    PairTable(spark, options.table).apply(
        opt.exports(spark, options), opt.words(spark, options)
    )


@register_command(
    opt.PAIR_OPTIONS, opt.WORD_LIST_OPTIONS, opt.NEW_MODEL_OPTIONS, opt.TRAINING_OPTIONS
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate and publish a model from labelled pairs."""
    training.train_model(
        opt.pairs(spark, options),
        opt.words(spark, options),
        ModelStore(spark, options.models),
        options.version,
        opt.settings(TrainingSettings, options),
    )


@register_command(
    opt.EXPORT_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.NEW_MODEL_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.TRAINING_OPTIONS,
)
def release(spark: SparkSession, options: Namespace) -> None:
    """Go from the exports to a published model in one run."""
    training.release_model(
        opt.exports(spark, options),
        opt.words(spark, options),
        ModelStore(spark, options.models),
        options.version,
        options.output,
        opt.settings(TrainingSettings, options),
    )


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.FEEDBACK_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.NEW_MODEL_OPTIONS,
    opt.TRAINING_OPTIONS,
)
def retrain(spark: SparkSession, options: Namespace) -> None:
    """Train on logged inputs and real outcomes, testing on the last day."""
    training.retrain_model(
        PREDICTIONS.read(spark, options.predictions),
        FEEDBACK.read(spark, options.feedback),
        opt.words(spark, options),
        ModelStore(spark, options.models),
        options.version,
        opt.settings(TrainingSettings, options),
    )


@register_command(
    opt.PAIR_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.optional_option(
        "--penalties", "values of C to try", tune.PENALTIES, type=float, nargs="+"
    ),
    opt.optional_option("--folds", "number of folds", tune.FOLDS),
)
def cross_validate(spark: SparkSession, options: Namespace) -> None:
    """Report the held-out ROC area of several penalties, and name the best."""
    pairs_df = opt.pairs(spark, options)
    word_lists = opt.words(spark, options)
    tune.cross_validate(pairs_df, word_lists, options.penalties, options.folds)


@register_command(
    opt.required_option("--features", "table of model features"),
    opt.WORD_LIST_OPTIONS,
    opt.MODEL_STORE_OPTIONS,
)
def import_models(spark: SparkSession, options: Namespace) -> None:
    """Publish each version in a table of model features as a bundle, unless it has one."""
    features_df = MODEL_FEATURES.read(spark, options.features)
    store = ModelStore(spark, options.models)
    word_lists = opt.words(spark, options)
    for version in sorted(
        set(list_model_versions(features_df)).difference(store.versions())
    ):
        store.import_version(features_df, word_lists, version)


@register_command(
    opt.MODEL_STORE_OPTIONS, opt.required_option("--version", "a published version")
)
def deploy(spark: SparkSession, options: Namespace) -> None:
    """Make a version the one that scoring jobs load."""
    ModelStore(spark, options.models).deploy(options.version)


@register_command(opt.REQUEST_OPTIONS, opt.OUTPUT_OPTIONS)
def validate(spark: SparkSession, options: Namespace) -> None:
    """Sort scoring requests into valid and rejected ones."""
    ranking.validate_requests(REQUESTS.read(spark, options.requests), options.output)


@register_command(
    opt.REQUEST_OPTIONS, opt.MODEL_OPTIONS, opt.LOG_OPTIONS, opt.OUTPUT_OPTIONS
)
def rank(spark: SparkSession, options: Namespace) -> None:
    """Score, log and rank the applicants of scoring requests."""
    prediction_log = PredictionLog(spark, options.log)
    ranker = ranking.RequestRanker(
        spark, opt.model(spark, options), prediction_log, options.output
    )
    ranker.process(REQUESTS.read(spark, options.requests))


@register_command(
    opt.EXPORT_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.MODEL_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.optional_option("--job-code", "rank the whole pool for this job only"),
    opt.optional_option(
        "--new-job", "or for the job in this JSON file, written as in a request"
    ),
    opt.optional_option("--count", "applicants per job otherwise", 10),
)
def recommend(spark: SparkSession, options: Namespace) -> None:
    """Recommend applicants from the whole pool, for one job or for all."""
    inputs = (
        opt.exports(spark, options),
        opt.model(spark, options),
        opt.words(spark, options),
    )
    if options.new_job:
        job_payload = json.loads(Path(options.new_job).read_text(encoding="utf-8"))
        recommending.recommend_for_new_job(*inputs, job_payload, options.output)
    elif options.job_code is None:
        recommending.recommend_for_all_jobs(*inputs, options.output, options.count)
    else:
        recommending.recommend_for_job(*inputs, options.job_code, options.output)


@register_command(opt.EXPORT_OPTIONS, opt.MODEL_OPTIONS, opt.OUTPUT_OPTIONS)
def assign(spark: SparkSession, options: Namespace) -> None:
    """Propose one of its applicants for each job, best matches first and nobody twice."""
    inputs = opt.exports(spark, options), opt.model(spark, options)
    recommending.assign_applicants(*inputs, options.output)


@register_command(opt.PREDICTION_OPTIONS, opt.LOG_OPTIONS)
def import_log(spark: SparkSession, options: Namespace) -> None:
    """Begin a stored log with the rows of an existing one."""
    PredictionLog(spark, options.log).start_from(
        PREDICTIONS.read(spark, options.predictions)
    )


@register_command(opt.LOG_OPTIONS, opt.PERIOD_OPTIONS, opt.OUTPUT_OPTIONS)
def fetch_log(spark: SparkSession, options: Namespace) -> None:
    """Publish one period of the stored log, with its current outcomes."""
    log_df = PredictionLog(spark, options.log).read(opt.period_from_options(options))
    Table(spark, options.output).replace(log_df)


@register_command(
    opt.EXPORT_OPTIONS,
    opt.WORD_LIST_OPTIONS,
    opt.MODEL_OPTIONS,
    opt.LOG_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.required_option("--start", "time of the first request", type=opt.parse_instant),
    opt.optional_option(
        "--first-id", "id of the first request and feedback call", FIRST_BACKFILL_ID
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Turn past candidacies into requests, log rows and feedback."""
    prediction_log = PredictionLog(spark, options.log)
    job = Backfill(spark, opt.model(spark, options), prediction_log, options.output)
    job.run(
        opt.exports(spark, options),
        opt.words(spark, options),
        options.start,
        options.first_id,
    )


@register_command(opt.FEEDBACK_OPTIONS, opt.LOG_OPTIONS, opt.OUTPUT_OPTIONS)
def apply_feedback(spark: SparkSession, options: Namespace) -> None:
    """Apply reported hiring results to the stored log."""
    applier = outcomes.FeedbackApplier(
        spark, PredictionLog(spark, options.log), options.output
    )
    applier.process(FEEDBACK.read(spark, options.feedback))


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.FEEDBACK_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.PERIOD_OPTIONS,
    opt.DRIFT_OPTIONS,
)
def drift(spark: SparkSession, options: Namespace) -> None:
    """Compute the drift table's ticks from --start, or else all that new input affects."""
    if options.start:
        _build_drift_monitor(spark, options).run(opt.period_from_options(options))
    else:
        _build_drift_monitor(spark, options).catch_up(options.end)


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.FEEDBACK_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.PERIOD_OPTIONS,
    opt.DRIFT_OPTIONS,
)
def restate(spark: SparkSession, options: Namespace) -> None:
    """Merge feedback that missed its tick into the drift table."""
    _build_drift_monitor(spark, options).restate(
        opt.period_from_options(options)
    ).groupBy("action").count().show()


@register_command(opt.TELEMETRY_OPTIONS, opt.OUTPUT_OPTIONS, opt.PERIOD_OPTIONS)
def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute the scoring service's dashboard figures."""
    monitor.refresh_dashboard(
        spark, options.telemetry, options.output, opt.period_from_options(options)
    )


@register_command(
    opt.REQUEST_OPTIONS,
    opt.MODEL_OPTIONS,
    opt.LOG_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.STREAM_OPTIONS,
)
def stream_rank(spark: SparkSession, options: Namespace) -> None:
    """Score, log and rank requests as they arrive."""
    serving.start_ranking_stream(
        REQUESTS.stream(spark, options.requests, options.max_files),
        ModelStore(spark, options.models),
        PredictionLog(spark, options.log),
        options.output,
        options.version,
        options.every,
    ).awaitTermination()


@register_command(
    opt.FEEDBACK_OPTIONS, opt.LOG_OPTIONS, opt.OUTPUT_OPTIONS, opt.STREAM_OPTIONS
)
def stream_feedback(spark: SparkSession, options: Namespace) -> None:
    """Apply hiring results to the stored log as they arrive."""
    feedback_df = FEEDBACK.stream(spark, options.feedback, options.max_files)
    prediction_log = PredictionLog(spark, options.log)
    serving.start_feedback_stream(
        feedback_df, prediction_log, options.output, options.every
    ).awaitTermination()


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.FEEDBACK_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.DRIFT_OPTIONS,
    opt.STREAM_OPTIONS,
    opt.flag_option(
        "--frozen", "emit each tick once and set late rows aside, instead of revising"
    ),
    opt.GRACE_PERIOD_OPTIONS,
    opt.flag_option(
        "--close", "traffic has ended: once caught up, emit the frozen ticks still open"
    ),
)
def stream_drift(spark: SparkSession, options: Namespace) -> None:
    """Keep the drift table up to date while predictions are being logged."""
    monitor_args = (
        spark,
        options.feedback,
        options.output,
        opt.settings(DriftSettings, options),
    )
    if options.frozen:
        job = AppendOnlyDriftMonitor(*monitor_args, options.grace)
    else:
        job = RevisingDriftMonitor(*monitor_args)
    predictions_df = PREDICTIONS.stream(spark, options.predictions, options.max_files)
    job.start(predictions_df, options.every).awaitTermination()
    if options.frozen and options.close:
        job.close()


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.DRIFT_OPTIONS,
    opt.STATEFUL_STREAM_OPTIONS,
    opt.GRACE_PERIOD_OPTIONS,
)
def stream_data_drift(spark: SparkSession, options: Namespace) -> None:
    """Append each tick's data drift as the watermark closes it, and set late rows aside."""
    settings = opt.settings(DriftSettings, options)
    job = DataDriftMonitor(
        spark, options.predictions, options.output, settings, options.grace
    )
    job.start(options.every, options.max_files, options.partitions).awaitTermination()


@register_command(
    opt.PREDICTION_OPTIONS,
    opt.FEEDBACK_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.DRIFT_OPTIONS,
    opt.STATEFUL_STREAM_OPTIONS,
    opt.GRACE_PERIOD_OPTIONS,
)
def stream_concept_drift(spark: SparkSession, options: Namespace) -> None:
    """Keep each tick's model quality by joining predictions to the feedback that is in time."""
    paths = options.predictions, options.feedback, options.output
    job = ConceptDriftMonitor(
        spark, *paths, opt.settings(DriftSettings, options), options.grace
    )
    job.start(options.every, options.max_files, options.partitions).awaitTermination()
    job.flush()


@register_command(
    opt.PREDICTION_OPTIONS, opt.FEEDBACK_OPTIONS, opt.OUTPUT_OPTIONS, opt.STREAM_OPTIONS
)
def stream_quality(spark: SparkSession, options: Namespace) -> None:
    """Keep hourly model quality while predictions and feedback arrive."""
    HourlyQualityMonitor(spark, options.output).start(
        PREDICTIONS.stream(spark, options.predictions, options.max_files),
        FEEDBACK.stream(spark, options.feedback, options.max_files),
        options.every,
    ).awaitTermination()


@register_command(opt.TELEMETRY_OPTIONS, opt.OUTPUT_OPTIONS, opt.STREAM_OPTIONS)
def stream_service_metrics(spark: SparkSession, options: Namespace) -> None:
    """Keep per-minute requests, server errors and latency from the telemetry stream."""
    events_df = TELEMETRY.stream(spark, options.telemetry, options.max_files)
    ServiceMetricsMonitor(spark, options.output).start(
        events_df, options.every
    ).awaitTermination()


@register_command(
    opt.TELEMETRY_OPTIONS,
    opt.OUTPUT_OPTIONS,
    opt.STATEFUL_STREAM_OPTIONS,
    opt.optional_option(
        "--bounds", "upper bounds of the buckets", BUCKET_BOUNDS, type=float, nargs="+"
    ),
)
def stream_totals(spark: SparkSession, options: Namespace) -> None:
    """Keep each instance's lifetime counters and histograms from the telemetry stream."""
    events_df = TELEMETRY.stream(spark, options.telemetry, options.max_files)
    job = TotalsMonitor(spark, options.output, options.bounds)
    job.start(events_df, options.every, options.partitions).awaitTermination()


@register_command(opt.TELEMETRY_OPTIONS, opt.OUTPUT_OPTIONS, opt.STREAM_OPTIONS)
def stream_gauges(spark: SparkSession, options: Namespace) -> None:
    """Keep each instance's current gauges from the telemetry stream."""
    events_df = TELEMETRY.stream(spark, options.telemetry, options.max_files)
    GaugeMonitor(spark, options.output).start(
        events_df, options.every
    ).awaitTermination()


@register_command(
    opt.required_option("--table", "a table that a job has published"),
    opt.PERIOD_OPTIONS,
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table into large files, and print the folders that it no longer needs."""
    table = Table(spark, options.table)
    table.compact(opt.period_from_options(options))
    print(*table.unused_versions(), sep="\n")


@register_command(
    {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        }
    },
    opt.required_option("--data", "folder with the input tables as <name>.parquet"),
    opt.optional_option(
        "--output", "publish the result here instead of showing its first rows"
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        Table(spark, options.output).replace(result_df)
    else:
        result_df.show()


def _build_drift_monitor(
    spark: SparkSession, options: Namespace
) -> monitor.DriftMonitor:
    settings = opt.settings(DriftSettings, options)
    paths = options.predictions, options.feedback, options.output
    return monitor.DriftMonitor(spark, *paths, settings)
