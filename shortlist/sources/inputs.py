"""Input table schemas and readers that enforce them."""

import tomllib
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortlist.domain import (
    APPLICANT,
    APPLICANT_CODE,
    CATEGORICAL_COLUMNS,
    JOB,
    JOB_CODE,
    LABEL,
    WordLists,
)
from shortlist.period import ALL_TIME, Period
from shortlist.session import collect_at_most
from shortlist.sources.files import Folder
from shortlist.sources.table import Table

_MAX_LISTED_WORDS = 100_000


@dataclass(frozen=True)
class InputTable:
    """An input table definition. ``time_column`` is used to filter rows by period."""

    name: str
    schema: str
    time_column: str | None = None

    def read(
        self, spark: SparkSession, path: str, period: Period = ALL_TIME
    ) -> DataFrame:
        """Read plain Parquet or a table published by one of the jobs."""
        schema = StructType.fromDDL(self.schema)
        table = Table(spark, path, self.time_column)
        if table.exists():
            source_df = df = table.read(period)
        else:
            source_df = spark.read.parquet(path)
            df = (
                spark.read.schema(schema)
                .parquet(path)
                .filter(period.holds(self.time_column))
            )
        # With an explicit schema, Spark would silently fill missing columns with nulls.
        if missing_columns := [
            name for name in schema.names if name not in source_df.columns
        ]:
            raise ValueError(
                f"The {self.name} table at {path} lacks the columns {missing_columns}"
            )
        return df.select(*schema.names)

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from a directory recursively, or from a single file."""
        if Folder(spark, path).is_file():
            # The streaming file source requires a directory or glob, so convert the path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores newly arrived files whose modification time is over a week old.
        reader = reader.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)


def _export_input(name: str, key_column: str) -> InputTable:
    return InputTable(name, f"entry_no bigint, {key_column} string, record_json string")


APPLICANTS = _export_input("applicants", APPLICANT_CODE)
VACANCIES = _export_input("vacancies", JOB_CODE)
PROSPECTS = _export_input("prospects", JOB_CODE)

TRAINING_PAIRS = InputTable(
    "training_pairs",
    f"pair_id bigint, {APPLICANT.text} string, {JOB.text} string, "
    + "".join(f"{column} string, " for column in CATEGORICAL_COLUMNS)
    + f"{LABEL} int",
)

REQUESTS = InputTable(
    "predict_requests", "request_id bigint, ts timestamp, body_json string", "ts"
)

PREDICTIONS = InputTable(
    "prediction_logs",
    f"id bigint, ts timestamp, {JOB_CODE} string, {APPLICANT_CODE} string, "
    "predicted_probability double, actual_outcome boolean, "
    f"{APPLICANT.payload} string, {JOB.payload} string",
    "ts",
)

FEEDBACK = InputTable(
    "hire_feedback",
    f"feedback_id bigint, feedback_ts timestamp, {JOB_CODE} string, {APPLICANT_CODE} string, "
    "was_hired boolean",
    "feedback_ts",
)

TELEMETRY = InputTable(
    "telemetry",
    "event_id bigint, ts timestamp, service string, instance_name string, kind string, "
    "metric string, method string, endpoint string, status_code string, feature_name string, "
    "value double",
    "ts",
)

MODEL_FEATURES = InputTable(
    "model_features",
    "feature_no bigint, model_version string, block string, feature string, idf double, "
    "coefficient double",
)

WORD_LISTS = InputTable("word_lists", "word_no bigint, list_name string, term string")

ALL_INPUTS = (
    APPLICANTS,
    VACANCIES,
    PROSPECTS,
    TRAINING_PAIRS,
    REQUESTS,
    PREDICTIONS,
    FEEDBACK,
    TELEMETRY,
    MODEL_FEATURES,
    WORD_LISTS,
)


def read_word_lists(spark: SparkSession, path: str) -> WordLists:
    """Load the skills, stop words and statuses, in order, from a table or a local TOML file."""
    terms_by_list = defaultdict(list)
    if path.endswith(".toml"):
        terms_by_list.update(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    else:
        rows = collect_at_most(
            WORD_LISTS.read(spark, path), _MAX_LISTED_WORDS, "listed words"
        )
        for row in sorted(rows):
            terms_by_list[row.list_name].append(row.term)
    return WordLists(
        skills=tuple(terms_by_list["skill"]),
        stop_words=tuple(terms_by_list["stop_word"]),
        excluded_statuses=tuple(terms_by_list["excluded_status"]),
        hired_statuses=tuple(terms_by_list["hired_status"]),
    )
