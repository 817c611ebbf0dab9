"""Check metrics on hand-computed and degenerate cases, and approximations against exact values."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from shortlist.operators import evaluation, telemetry, traffic
from shortlist.queries.drift import approx_applicant_reach
from shortlist.queries.evaluation import approx_roc_auc
from shortlist.queries.telemetry import approx_latency_quantiles
from shortlist.sources.inputs import PREDICTIONS, TELEMETRY
from tests.helpers import assert_same_rows, create_df, collect_dicts, collect_rows


@pytest.fixture
def counts_of(spark):
    def count_outcomes(*rows):
        schema = "predicted_probability double, actual_outcome boolean"
        return evaluation.count_logged_outcomes_by_score(create_df(spark, schema, rows))

    return count_outcomes


def areas(counts):
    return evaluation.summarize_metrics(counts).select(
        "positives", "negatives", "roc_auc", "pr_auc"
    )


def truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_tied_scores_share_one_threshold(counts_of):
    counts = counts_of(
        (0.9, True), (0.9, False), (0.6, True), (0.2, False), (0.5, None)
    )
    assert_same_rows(areas(counts), [(2, 2, 0.625, 2 / 3)])
    assert_same_rows(
        evaluation.precision_recall_curve(counts),
        [(None, 1.0, 0.0), (0.9, 0.5, 0.5), (0.6, 2 / 3, 1.0), (0.2, 0.5, 1.0)],
    )


def test_f1_ties_resolve_to_highest_threshold(counts_of):
    counts = counts_of((0.6, True), (0.5, False), (0.4, False), (0.3, True))
    assert_same_rows(
        evaluation.compare_thresholds(counts),
        [("best", 0.6, 1, 1, 1.0, 0.5, 2 / 3), ("current", 0.7, 0, 0, 0.0, 0.0, 0.0)],
    )


def test_metrics_without_labels(counts_of):
    counts = counts_of((0.5, None))
    assert collect_rows(areas(counts)) == [(0, 0, None, None)]
    assert evaluation.precision_recall_curve(counts).isEmpty()
    assert evaluation.compare_thresholds(counts).isEmpty()
    assert evaluation.classification_report(counts).isEmpty()


def test_metrics_without_positives(counts_of):
    counts = counts_of((0.1, False))
    assert collect_rows(areas(counts)) == [(0, 1, None, None)]
    assert collect_rows(evaluation.precision_recall_curve(counts)) == [
        (0.1, 0, 1),
        (None, 1, 0),
    ]
    assert collect_rows(evaluation.classification_report(counts)) == [
        ("0", 1, 1, 1, 1),
        ("accuracy", None, None, 1, 1),
        ("macro avg", 1, 1, 1, 1),
        ("weighted avg", 1, 1, 1, 1),
    ]


def test_approx_rolling_roc_auc_is_close_to_exact(spark, awkward, awkward_dir):
    windows = defaultdict(lambda: {True: [], False: []})
    for row in collect_dicts(
        awkward.read(PREDICTIONS).filter("actual_outcome IS NOT NULL")
    ):
        for hours in range(1, 25):
            tick = truncate_to_hour(row["ts"]) + timedelta(hours=hours)
            windows[tick][row["actual_outcome"]].append(row["predicted_probability"])

    estimates = collect_rows(approx_roc_auc(spark, awkward_dir))
    assert [row[0] for row in estimates] == sorted(windows)
    for tick, positives, negatives, auc in estimates:
        score_diffs = np.subtract.outer(windows[tick][True], windows[tick][False])
        assert score_diffs.shape == (positives, negatives)
        assert auc == pytest.approx((np.sign(score_diffs).mean() + 1) / 2, abs=0.001)


def test_approx_latency_quantiles_are_within_rank_error(spark, awkward, awkward_dir):
    readings = defaultdict(list)
    for row in collect_dicts(
        awkward.read(TELEMETRY).distinct().filter("value IS NOT NULL")
    ):
        if row["metric"] in telemetry.DURATION_METRICS:
            readings[truncate_to_hour(row["ts"]), row["service"], row["metric"]].append(
                row["value"]
            )

    estimates = collect_rows(approx_latency_quantiles(spark, awkward_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(v) for key, v in readings.items()
    }
    for row in estimates:
        values = sorted(readings[row[:3]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(values)), len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_reach_is_exact_at_low_cardinality(spark, awkward, awkward_dir):
    log = collect_dicts(awkward.read(PREDICTIONS))
    expected = []
    for hour in {truncate_to_hour(row["ts"]) for row in log}:
        hour_rows = [row for row in log if truncate_to_hour(row["ts"]) == hour]
        applicants = {row["codigo_profissional"] for row in hour_rows}
        jobs = {row["codigo_vaga"] for row in hour_rows}
        applicants_to_date = {
            row["codigo_profissional"]
            for row in log
            if truncate_to_hour(row["ts"]) <= hour
        }
        expected.append(
            (hour, len(hour_rows), len(applicants), len(jobs), len(applicants_to_date))
        )
    assert_same_rows(approx_applicant_reach(spark, awkward_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_approx_reach_is_within_tolerance_at_high_cardinality(spark):
    log = spark.range(200_000).selectExpr(
        "timestamp_seconds(id DIV 2000 * 3600) AS ts",
        "string(id DIV 2) AS codigo_profissional",
        "'' AS codigo_vaga",
    )
    for hours, (_, *counts) in enumerate(
        collect_rows(traffic.estimate_applicant_reach(log)), 1
    ):
        assert counts == pytest.approx([2000, 1000, 1, 1000 * hours], rel=0.03)
