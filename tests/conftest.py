"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shortlist import session
from shortlist.model import Model
from shortlist.operators import skew
from shortlist.queries.dataset import Dataset
from shortlist.sources.inputs import FEEDBACK
from shortlist.streaming.replay import StreamInbox
from tests.awkward_data import write_edge_case_tables
from tests.helpers import create_df


def _generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC to catch time-zone-dependent results."""
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return session.build_session("shortlist tests", config)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a dataset large enough to reach the vocabulary size limits."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small tables with many ties, duplicates, hot keys and malformed records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture(scope="session")
def model(awkward: Dataset) -> Model:
    return awkward.model()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Treat every input as large, forcing hot-key splitting, salting and shuffle joins."""
    monkeypatch.setattr(session, "_SMALLEST_SPLIT_BYTES", -1)
    monkeypatch.setattr(skew, "_SMALLEST_SLICE_ROWS", skew.SAMPLED_ROWS_PER_SLICE)
    with session.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that write one batch per input and run a query to completion."""

    def make_feeder(start_query, *inputs):
        inboxes = [
            StreamInbox(spark, table.schema, str(tmp_path / table.name))
            for table in inputs
        ]

        def feed(*batches):
            for inbox, rows in zip(inboxes, batches):
                inbox.deliver(create_df(spark, inbox.schema, rows).coalesce(1))
            start_query(*[inbox.stream() for inbox in inboxes]).awaitTermination()

        return feed

    return make_feeder


@pytest.fixture
def stored_calls(spark, tmp_path):
    """Return a function that appends rows to a feedback table and returns the table's path."""
    path = str(tmp_path / "feedback")

    def append_feedback(*rows):
        create_df(spark, FEEDBACK.schema, rows).write.mode("append").parquet(path)
        return path

    return append_feedback
