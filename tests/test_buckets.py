"""Lookups in a bucketed table read only the matching buckets and never shuffle the table."""

import re

import pytest
from pyspark.sql import functions as F

from shortlist.sources import buckets
from shortlist.sources.buckets import BucketedTable
from shortlist.sources.pair_index import PairIndex
from shortlist.sources.table import Table
from tests.helpers import executed_plan, interrupted_at, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_keyed_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("unhex(md5(string(id))) AS key", "id")


def selected_buckets(rows):
    scan_metadata = (
        rows._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    return [
        int(n) for n in re.findall(r"\d+", scan_metadata.apply("SelectedBucketsCount"))
    ]


def test_lookup_prunes_unrelated_buckets(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path / "it's a table"), "key", rows_per_bucket=100
    )
    table.append(create_keyed_df(spark, 4000))
    bucket = F.pmod(F.hash("key"), F.lit(40))
    keys_df = create_keyed_df(spark, 4000).filter(bucket < 12).orderBy("id").limit(1000)
    # Corrupt the files of all other buckets so that reading any of them would fail.
    for file in tmp_path.glob("*/v*/*.parquet"):
        if int(re.search(r"_(\d{5})\.", file.name)[1]) >= 12:
            file.write_bytes(bytes(file.stat().st_size))

    matched_df = table.matching(keys_df)
    assert (
        collect_rows(matched_df) == collect_rows(keys_df) and matched_df.count() == 1000
    )
    assert selected_buckets(matched_df) == [12, 40]
    assert "Exchange" not in executed_plan(matched_df)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("shortlist")]


def test_lookup_with_too_many_keys_to_inline_shuffles_only_the_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_MOST_NAMED_KEYS", 10)
    table = BucketedTable(spark, str(tmp_path), "key", rows_per_bucket=100)
    table.append(create_keyed_df(spark, 500))
    matched_df = table.matching(create_keyed_df(spark, 400, 700))
    assert collect_rows(matched_df.select("id")) == [
        (row_id,) for row_id in range(400, 500)
    ]
    plan = executed_plan(matched_df)
    assert plan.count("Exchange") == 1 and plan.index("FileScan") < plan.index(
        "Exchange"
    )


def test_appends_are_compacted_and_atomic(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "index"), "key", rows_per_bucket=100)
    table.append(create_keyed_df(spark, 600), through=600)
    for end in range(610, 650, 10):
        table.append(create_keyed_df(spark, end - 10, end), through=end)
    with interrupted_at("index"):
        table.append(create_keyed_df(spark, 640, 900), through=900)
    assert [run[1:] for run in table.runs()] == [(600, 6), (40, 1)]
    assert table.marks() == {"through": 640}
    assert table.matching(create_keyed_df(spark, 0)).isEmpty()

    table.append(create_keyed_df(spark, 640, 900))
    assert [run[1:] for run in table.runs()] == [(900, 9)]
    assert collect_rows(
        table.matching(create_keyed_df(spark, 0, 2000, 7))
    ) == collect_rows(create_keyed_df(spark, 0, 900, 7))


def test_pair_index_lookup_reads_only_matching_day_partitions(spark, tmp_path):
    def create_predictions(count, day):
        code_exprs = "'J' AS codigo_vaga", "string(id) AS codigo_profissional"
        return spark.range(0, count, 1, 1).selectExpr(
            "id", *code_exprs, f"timestamp({day} * 86400) ts"
        )

    log = Table(spark, str(tmp_path / "log"), "ts")
    log.append(create_predictions(10_000, "(id div 500)"))
    index = PairIndex(log, str(tmp_path / "index"), rows_per_bucket=1000)
    affected_df = index.rows_affected_by(create_predictions(1000, "99"), "ts")
    assert collect_rows(affected_df.select("id")) == [
        (row_id,) for row_id in range(1000)
    ]
    assert len(affected_df.inputFiles()) == 2
