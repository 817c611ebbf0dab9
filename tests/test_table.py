"""Tests for atomic writes and daily partition pruning in output tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shortlist.period import Period
from shortlist.session import scratch_folder, shared_folder
from shortlist.sources.files import Folder
from shortlist.sources.inputs import InputTable
from shortlist.sources.table import Table
from tests.helpers import at, create_df, collect_rows

SCHEMA = "id bigint, ts timestamp"
MINUTES_PER_DAY = 24 * 60
THREE_DAYS_OF_ROWS = [
    (1, at(-MINUTES_PER_DAY)),
    (2, at(0)),
    (3, at(1)),
    (4, at(MINUTES_PER_DAY)),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), "ts")
    table.append(create_df(spark, SCHEMA, THREE_DAYS_OF_ROWS), note="first")
    return table


def list_table_files(table):
    return {path for path in Path(table.path).rglob("*") if path.is_file()}


def test_period_read_prunes_partitions_and_pushes_down_filters(table):
    df = table.read(Period(at(0), at(1)))
    assert collect_rows(df) == [(2, at(0))]
    assert all("2025-03-11" in name for name in df.inputFiles())
    assert "GreaterThanOrEqual(ts" in df._jdf.queryExecution().toString()
    assert collect_rows(table.read(Period(at(9 * MINUTES_PER_DAY)))) == []


def test_committed_rows_and_metadata_are_visible_to_other_readers(spark, table):
    assert Table(spark, table.path).manifest().marks == {"note": "first"}
    assert (
        collect_rows(InputTable("any", SCHEMA, "ts").read(spark, table.path))
        == THREE_DAYS_OF_ROWS
    )


def test_append_unseen_skips_existing_keys(spark, table):
    for _ in range(2):
        table.append_unseen(create_df(spark, SCHEMA, [(2, at(0)), (5, at(0))]), ["id"])
    assert collect_rows(table.read()) == [*THREE_DAYS_OF_ROWS, (5, at(0))]


def test_replace_period_preserves_rows_outside_period_and_can_empty_a_partition(
    spark, table
):
    table.replace_period(
        create_df(spark, SCHEMA, [(9, at(2)), (8, at(-5))]), Period(at(1))
    )
    assert collect_rows(table.read()) == [
        (1, at(-MINUTES_PER_DAY)),
        (2, at(0)),
        (9, at(2)),
    ]


def test_replace_retains_old_files_for_concurrent_readers(spark, table):
    snapshot_df = table.read()
    original_files = list_table_files(table)
    table.replace(create_df(spark, SCHEMA, []))
    assert collect_rows(table.read()) == []
    assert collect_rows(snapshot_df) == THREE_DAYS_OF_ROWS
    assert original_files <= list_table_files(table)


def test_failed_write_leaves_table_unchanged(table):
    original_files = list_table_files(table)
    failing_df = table.read().withColumn(
        "id", F.expr("IF(id = 4, raise_error('stop'), id)")
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df, note="second")
    assert table.manifest().marks == {"note": "first"}
    assert collect_rows(table.read()) == THREE_DAYS_OF_ROWS
    assert {
        path for path in list_table_files(table) if "_draft" not in str(path)
    } == original_files


def test_second_concurrent_commit_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.publishing("result") as slow_writer:
        slow_writer.write_json("by.json", {"writer": "slow"})
        with folder.publishing("result") as fast_writer:
            fast_writer.write_json("by.json", {"writer": "fast"})
    assert folder.names() == ["result"]
    assert (folder / "result").read_json("by.json") == {"writer": "fast"}


def test_compaction_preserves_rows_and_leaves_old_versions_unreferenced(spark, table):
    table.append(create_df(spark, SCHEMA, [(5, at(2))]))
    assert table.unused_versions() == []
    table.compact()
    assert collect_rows(table.read()) == [*THREE_DAYS_OF_ROWS, (5, at(2))]
    assert len(table.read().inputFiles()) == 3
    assert [Path(path).name for path in table.unused_versions()] == [
        "v00000001",
        "v00000002",
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        Table(spark, str(tmp_path / "nothing")).read()
    with pytest.raises(PySparkException, match="nothing"):
        InputTable("any", SCHEMA).read(spark, str(tmp_path / "nothing"))


def test_reading_input_with_missing_column_raises(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "ids"))
    with pytest.raises(ValueError, match="lacks the columns .'ts'."):
        InputTable("any", SCHEMA).read(spark, str(tmp_path / "ids"))


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "anything")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert Path(*checkpoint_dirs).name.startswith("shortlist-")


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
