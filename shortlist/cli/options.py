"""Shared CLI option groups, and helpers that build objects from the parsed options."""

from argparse import Namespace
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import WordLists
from shortlist.model import Model
from shortlist.operators.drift import DriftSettings
from shortlist.operators.exports import Exports
from shortlist.period import Period, parse_instant
from shortlist.plans.refresh import PairTable
from shortlist.plans.train import TrainingSettings
from shortlist.session import materialize
from shortlist.sources import inputs
from shortlist.sources.exports import ExportPaths
from shortlist.sources.model_store import ModelStore
from shortlist.sources.pair_csv import read_pair_csv
from shortlist.streaming.watermark import GRACE_PERIOD

OptionGroup = dict[str, dict]


def required_option(flag: str, help_text: str, **kwargs) -> OptionGroup:
    """Return a group with one required option."""
    return {flag: {"required": True, "help": help_text, **kwargs}}


def optional_option(flag: str, help_text: str, default=None, **kwargs) -> OptionGroup:
    """Return a group with one optional option, inferring its type from ``default`` if not set."""
    if default is not None:
        help_text += " (default: %(default)s)"
        kwargs.setdefault("type", type(default))
    return {flag: {"default": default, "help": help_text, **kwargs}}


def flag_option(flag: str, help_text: str) -> OptionGroup:
    """Return a group with one boolean flag."""
    return {flag: {"action": "store_true", "help": help_text}}


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


OUTPUT_OPTIONS = required_option("--output", "folder for this job's tables")
WORD_LIST_OPTIONS = required_option(
    "--word-lists", "table or TOML file of skills, stop words and statuses"
)
LOG_OPTIONS = required_option("--log", "folder of the stored prediction log")
REQUEST_OPTIONS = required_option("--requests", "table of scoring requests")
PREDICTION_OPTIONS = required_option(
    "--predictions", "table of logged predictions, such as <log>/predictions"
)
FEEDBACK_OPTIONS = required_option("--feedback", "table of reported hiring results")
TELEMETRY_OPTIONS = required_option("--telemetry", "table of telemetry events")
MODEL_STORE_OPTIONS = required_option("--models", "folder of model bundles")
NEW_MODEL_OPTIONS = MODEL_STORE_OPTIONS | required_option(
    "--version", "version to publish the model under"
)
MODEL_OPTIONS = MODEL_STORE_OPTIONS | optional_option(
    "--version", "model version, if not the deployed one"
)

EXPORT_OPTIONS = (
    required_option("--applicants", "the applicant export")
    | required_option("--vacancies", "the job export")
    | required_option("--prospects", "the export of candidacies per job")
    | flag_option(
        "--keyed-json",
        "the exports are JSON files keyed by code, not tables of entries",
    )
)

PAIR_OPTIONS = required_option("--pairs", "table of labelled pairs") | flag_option(
    "--csv", "the pairs are CSV"
)

PERIOD_OPTIONS = optional_option(
    "--start", "first instant, ISO 8601 and UTC by default", type=parse_instant
) | (optional_option("--end", "first instant after the period", type=parse_instant))

STREAM_OPTIONS = optional_option(
    "--every", "minutes between batches; without it, stop once caught up", type=minutes
) | optional_option("--max-files", "most files in one batch", type=int)

STATEFUL_STREAM_OPTIONS = STREAM_OPTIONS | optional_option(
    "--partitions",
    "of the state, fixed at the first start; one per core otherwise",
    type=int,
)

GRACE_PERIOD_OPTIONS = optional_option(
    "--grace", "minutes that a closing tick waits for rows", GRACE_PERIOD, type=minutes
)

TRAINING_OPTIONS = (
    optional_option(
        "--max-terms", "vocabulary size per side", TrainingSettings.max_terms
    )
    | optional_option(
        "--test-share", "share of the pairs to hold out", TrainingSettings.test_share
    )
    | optional_option(
        "--threshold",
        "lowest probability of a predicted hire",
        TrainingSettings.threshold,
    )
    | optional_option("--seed", "seed of the split", TrainingSettings.seed)
    | optional_option(
        "--penalty-c",
        "weight of the loss against the penalty",
        TrainingSettings.penalty_c,
    )
    | optional_option(
        "--max-iterations", "most solver iterations", TrainingSettings.max_iterations
    )
    | flag_option(
        "--hold-out-texts", "fit vocabularies and categories on the train rows only"
    )
)

DRIFT_OPTIONS = (
    optional_option(
        "--recent", "minutes in the recent window", DriftSettings.recent, type=minutes
    )
    | optional_option(
        "--baseline",
        "minutes in the window before",
        DriftSettings.baseline,
        type=minutes,
    )
    | optional_option(
        "--keywords", "skills to watch", DriftSettings.keywords, type=str, nargs="*"
    )
    | optional_option(
        "--threshold", "lowest probability of a predicted hire", DriftSettings.threshold
    )
    | optional_option(
        "--baseline-f1", "F1 that the model should reach", DriftSettings.baseline_f1
    )
    | optional_option(
        "--label-delay",
        "minutes feedback may lag",
        DriftSettings.label_delay,
        type=minutes,
    )
)


def settings(settings_cls: type, options: Namespace):
    """Instantiate a settings dataclass from the options that match its field names."""
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def exports(spark: SparkSession, options: Namespace) -> Exports:
    """Read the exports specified by ``EXPORT_OPTIONS``."""
    return settings(ExportPaths, options).read(spark)


def words(spark: SparkSession, options: Namespace) -> WordLists:
    """Read the word lists specified by ``WORD_LIST_OPTIONS``."""
    return inputs.read_word_lists(spark, options.word_lists)


def pairs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the pairs specified by ``PAIR_OPTIONS``.

    CSV input is materialized to avoid reparsing it on each training pass.
    """
    if options.csv:
        return materialize(read_pair_csv(spark, options.pairs, missing=()))
    if (pair_table := PairTable(spark, options.pairs)).exists():
        return pair_table.read()
    return inputs.TRAINING_PAIRS.read(spark, options.pairs)


def model(spark: SparkSession, options: Namespace) -> Model:
    """Load the model specified by ``MODEL_OPTIONS``."""
    return ModelStore(spark, options.models).load(options.version)


def period_from_options(options: Namespace) -> Period:
    """Return the period specified by ``PERIOD_OPTIONS``."""
    return Period(options.start, options.end)
