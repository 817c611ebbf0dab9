"""Ranks, running totals and joins stay exact under skew and spread hot keys across tasks."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shortlist.operators import joins, ordered
from shortlist.session import configured
from tests.helpers import assert_same_rows, executed_plan, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id bigint, key string, score double, amount bigint"
NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed():
    """Return rows where about 50% share one key, 20% have a null key, and most scores are tied."""
    rng = random.Random(5)
    keys = ["hot"] * 50 + [None] * 20 + [f"k{i}" for i in range(30)]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.choice([0.5, 0.5, 0.0, -0.0, 1e-300, rng.random()]),
            rng.choice([None, None, rng.randint(-9, 900)]),
        )
        for row_id in range(NUM_ROWS)
    ]


@pytest.fixture
def all_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def reference_running_aggregates(rows, grouped):
    def group_key(row):
        return str(row[1]) if grouped else ""

    sorted_rows = sorted(rows, key=lambda row: (group_key(row), -row[2], row[0]))
    for _, group_rows in itertools.groupby(sorted_rows, group_key):
        total = max_amount = None
        for rank, row in enumerate(group_rows, 1):
            if (amount := row[3]) is not None:
                total = (total or 0) + amount
                max_amount = amount if max_amount is None else max(max_amount, amount)
            yield (*row, rank, total, max_amount)


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("count", [0, 7, NUM_ROWS])
def test_running_aggregates_match_sequential_reference(spark, skewed, groups, count):
    result = ordered.with_running_aggregates(
        create_df(spark, SCHEMA, skewed[:count]),
        groups,
        [-F.col("score"), "id"],
        rank=ordered.RunningAggregate(F.lit(1)),
        total=ordered.RunningAggregate("amount"),
        highest=ordered.running_max("amount"),
    )
    assert_same_rows(result, reference_running_aggregates(skewed[:count], bool(groups)))


@pytest.mark.usefixtures("all_partitions")
@pytest.mark.parametrize("groups", [["key"], []])
def test_ranking_spreads_hot_key_across_tasks(spark, skewed, groups):
    ranked = ordered.with_rank(
        create_df(spark, SCHEMA, skewed), groups, ["score", "id"]
    )
    assert largest_task_share(ranked.filter("rank > 0")) < 0.35


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, skewed, count):
    df = create_df(spark, SCHEMA, skewed)
    result = ordered.top_n_per_group(df, ["key"], [-F.col("score"), "id"], count)
    expected = [
        row[:5] for row in reference_running_aggregates(skewed, True) if row[4] <= count
    ]
    assert_same_rows(result, expected)


def test_small_top_n_applies_group_limit_before_shuffle(spark, skewed):
    plan = executed_plan(
        ordered.top_n_per_group(create_df(spark, SCHEMA, skewed), ["key"], ["id"], 3)
    )
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_sequential_ids_have_no_gaps(spark, count):
    numbered, next_id = ordered.with_sequential_ids(
        spark.range(0, count, 1, 7), "serial", 2**40
    )
    assert collect_rows(numbered.select("serial")) == [
        (2**40 + offset,) for offset in range(count)
    ]
    assert next_id == 2**40 + count


@pytest.mark.usefixtures("all_partitions")
def test_salted_join_spreads_hot_key_without_changing_results(spark, skewed):
    notes = {"hot": "very", "k1": "little", "unused": "never"}
    lookup_df = create_df(spark, "key string, note string", notes.items())
    joined = joins.salted_lookup_join(
        create_df(spark, SCHEMA, skewed), {"key": lookup_df}, ["id"]
    )
    assert_same_rows(joined, [(*row, notes.get(row[1])) for row in skewed])
    assert largest_task_share(joined) < 0.35


def test_lookup_join_on_aggregate_supports_aqe_skew_join(spark, skewed):
    df = create_df(spark, SCHEMA, skewed)
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with configured(spark, aggressive_skew_conf):
        assert "skew=true" in executed_plan(
            joins.lookup_join(df, df.groupBy("key").count(), "key")
        )


def test_each_distinct_value_is_processed_once(spark, skewed):
    seen = []

    def derive(distinct_df):
        seen.extend(text for (text,) in distinct_df.collect())
        return distinct_df.withColumn("length", F.length("key"))

    result = joins.derive_per_distinct_value(
        create_df(spark, SCHEMA, skewed), {"key": derive}, "id"
    )
    assert sorted(seen) == sorted({row[1] or "" for row in skewed})
    assert_same_rows(
        result.select("id", "length"), [(row[0], len(row[1] or "")) for row in skewed]
    )
