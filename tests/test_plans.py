"""Physical plans prune columns, push down filters and avoid Python UDFs and cross joins."""

import re

import pytest

from shortlist.queries.catalog import all_queries
from tests.helpers import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: executed_plan(all_queries()[name](spark, awkward_dir))


def test_scoring_avoids_python_udfs_nested_loop_joins_and_token_shuffles(plan_of):
    assert not re.search(
        "Python|NestedLoop|Cartesian|explode.*_tokens", plan_of("score_pairs")
    )


def test_each_payload_is_parsed_once_without_shuffle(plan_of):
    plan = plan_of("decode_log_features")
    parsed_columns = re.findall(r"concat\(\[, (input_features_[a-z]+)", plan)
    assert sorted(parsed_columns) == ["input_features_applicant", "input_features_job"]
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_score_reports_prune_payload_columns(plan_of):
    assert "input_features" not in plan_of("calibration_table")


def test_tfidf_prunes_categorical_columns(plan_of):
    assert "cidade" not in plan_of("tfidf_transform")


def test_telemetry_filters_are_pushed_down(plan_of):
    (scan,) = re.findall("FileScan.*", plan_of("latency_p95"))
    assert "EqualTo(metric" in scan
    assert "instance_name" not in scan


def test_skill_features_use_single_scan_without_shuffle(plan_of):
    plan = plan_of("skill_features")
    assert plan.count("FileScan") == 1 and plan.count("lower(") == 2
    assert "Exchange" not in plan
