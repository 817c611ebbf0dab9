"""Helpers for building small DataFrames and comparing results."""

import contextlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.sources import inputs
from shortlist.sources.files import Folder

NOON = datetime(2025, 3, 11, 12, tzinfo=UTC)


def at(minutes: float, microseconds: int = 0) -> datetime:
    """Return a timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, in an order robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with UTC timestamps."""
    return df.toArrow().to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in inputs.ALL_INPUTS:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMetrics(NamedTuple):
    """Metrics for one shuffle exchange. ``size`` is in uncompressed bytes."""

    columns: list[str]
    rows: int
    size: int


def get_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute a DataFrame and return the metrics for each shuffle in its final plan."""
    df.collect()
    metrics = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            rows, size = map(node.longMetric, ("shuffleRecordsWritten", "dataSize"))
            metrics.append(
                ShuffleMetrics(
                    list(node.schema().fieldNames()), rows.value(), size.value()
                )
            )
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return metrics


class Interrupted(Exception):
    """Raised to simulate a job failing partway through."""


@contextlib.contextmanager
def interrupted_at(table_name: str) -> Iterator[None]:
    """Inject a failure at the first write to the named table folder and assert that the block raises."""
    original_publishing = Folder.publishing

    def fail_or_publish(
        folder: Folder, name: str
    ) -> contextlib.AbstractContextManager[Folder]:
        if folder.path.endswith(f"/{table_name}"):
            raise Interrupted(f"Interrupted at {table_name}")
        return original_publishing(folder, name)

    expect_failure = pytest.raises(
        (Interrupted, StreamingQueryException), match="Interrupted at"
    )
    with mock.patch.object(Folder, "publishing", fail_or_publish), expect_failure:
        yield


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
