"""Every deterministic query returns the same rows as its DuckDB reference SQL."""

import pytest

from shortlist.queries import (
    drift_sql,
    evaluation_sql,
    exports_sql,
    features_sql,
    log_sql,
    matching_sql,
    scoring_sql,
    streams_sql,
    telemetry_sql,
    training_sql,
)
from shortlist.queries.catalog import all_queries
from tests.helpers import assert_same_rows, run_sql

QUERIES = all_queries()

BATCH_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        exports_sql,
        features_sql,
        training_sql,
        scoring_sql,
        matching_sql,
        log_sql,
        evaluation_sql,
        drift_sql,
        telemetry_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {"approx_unknown_terms": drift_sql.FREQUENT_UNKNOWN_TERMS}

STREAM_STATEMENTS = {
    "stream_rank_requests": scoring_sql.RANK_REQUESTS,
    "stream_model_rollover": streams_sql.MODEL_ROLLOVER,
    "stream_apply_feedback": log_sql.APPLY_FEEDBACK,
    "stream_monitor_drift": drift_sql.MONITOR_DRIFT,
    "stream_data_drift": drift_sql.DATA_DRIFT,
    "stream_concept_drift": drift_sql.CONCEPT_DRIFT,
    "stream_metric_totals": streams_sql.METRIC_TOTALS,
    "stream_settled_quality": evaluation_sql.SETTLED_QUALITY,
    "stream_service_metrics": streams_sql.SERVICE_METRICS,
    "stream_latest_gauges": streams_sql.CURRENT_GAUGES,
}

STATEMENTS = BATCH_STATEMENTS | STREAM_STATEMENTS


def assert_query_matches_sql(spark, name, data_dir):
    """Assert that a query's output matches its reference SQL and return the row count."""
    expected = run_sql(STATEMENTS[name], data_dir)
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", BATCH_STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data_with_large_input_plans(spark, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0
