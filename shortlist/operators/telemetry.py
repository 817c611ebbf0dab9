"""Service metrics from raw telemetry events: counters, histograms, gauges and the dashboard.

Events may be delivered more than once, so every metric counts each ``event_id`` once. Rates are
exact counts over their window. After aggregation by tick, the length of a series is bounded by its
time range, so window functions over it are safe regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions import clock, histogram
from shortlist.functions.clock import FIVE_MINUTES, HOUR, MINUTE
from shortlist.functions.measures import safe_divide
from shortlist.functions.text import or_blank
from shortlist.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from shortlist.operators.ticks import fill_missing_ticks, explode_ticks
from shortlist.period import ALL_TIME, Period

REQUESTS_TOTAL = "http_requests_total"
SUCCESSES_TOTAL = "successful_predictions_total"
ERRORS_TOTAL = "prediction_errors_total"
REQUEST_DURATION = "http_request_duration_seconds"
PREDICTION_DURATION = "prediction_duration_seconds"
DURATION_METRICS = (
    REQUEST_DURATION,
    PREDICTION_DURATION,
    "drift_calculation_duration_seconds",
)
MODEL_VERSION = "model_version"

SCORING_SERVICE = "api"
SCORING_ENDPOINT = "/predict"
MONITOR_SERVICE = "monitor"
FEEDBACK_ENDPOINT = "/feedback"

SAMPLING_INTERVAL = timedelta(seconds=15)

EXPOSED_SERIES_KEY = (
    "service",
    "instance_name",
    "kind",
    "metric",
    "method",
    "endpoint",
    "status_code",
)

_SERIES_KEY = ("service", "metric", "method", "endpoint", "status_code")
_INSTANCE_SERIES_KEY = (
    "service",
    "instance_name",
    "metric",
    "method",
    "endpoint",
    "status_code",
)
_GAUGE_KEY = ("service", "metric", "feature_name")
_INSTANCE_GAUGE_KEY = ("service", "instance_name", "metric", "feature_name")

_SERVER_ERROR_CONDITION = "status_code LIKE '5%' AND length(status_code) = 3"


def compute_counter_totals(
    telemetry: DataFrame, interval: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Compute the ``increase`` and running ``total`` per instance counter at ticks with events."""
    events = _deduplicate_events(
        telemetry.filter("kind = 'counter'"),
        *_label_columns(_INSTANCE_SERIES_KEY),
        _tick(interval),
    )
    increases = events.groupBy(*_INSTANCE_SERIES_KEY, "tick").agg(
        F.count("*").alias("increase")
    )
    running_window = Window.partitionBy(*_INSTANCE_SERIES_KEY).orderBy("tick")
    return increases.withColumn("total", F.sum("increase").over(running_window))


def compute_counter_rates(
    telemetry: DataFrame, interval: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Compute counter rates over the minute before each tick. ``interval`` must divide a minute."""
    pane = clock.bucket_start("ts", interval).alias("pane")
    events = _deduplicate_events(
        telemetry.filter("kind = 'counter'"), *_label_columns(_SERIES_KEY), pane
    )
    return (
        events.groupBy(*_SERIES_KEY, "pane")
        .count()
        .withColumn("tick", F.explode(clock.ticks_covering("pane", MINUTE, interval)))
        .groupBy(*_SERIES_KEY, "tick")
        .agg(F.sum("count").alias("per_minute"))
        .withColumn("per_second", F.col("per_minute") / MINUTE.total_seconds())
    )


def compute_cumulative_histograms(
    telemetry: DataFrame, bounds: Sequence[float] = histogram.BUCKET_BOUNDS
) -> DataFrame:
    """Compute each histogram's cumulative count per bound ``le``, plus its total count and sum."""
    readings = telemetry.filter("kind = 'histogram' AND value IS NOT NULL")
    by_series = _deduplicate_events(
        readings, *_label_columns(_SERIES_KEY), "value"
    ).groupBy(*_SERIES_KEY)
    totals = by_series.agg(
        histogram.cumulative_counts("value", bounds).alias("counts"),
        F.count("*").alias("total_count"),
        F.sum("value").alias("total_sum"),
    )
    buckets = F.explode(F.map_from_arrays(histogram.bucket_labels(bounds), "counts"))
    return totals.select(
        *_SERIES_KEY, buckets.alias("le", "bucket_count"), "total_count", "total_sum"
    )


def compute_lifetime_totals(
    telemetry: DataFrame, bounds: Sequence[float] = histogram.BUCKET_BOUNDS
) -> DataFrame:
    """Compute all-time totals for each instance's counters and histograms. Supports streaming.

    Each series has an ``events`` count; histograms also have cumulative ``counts`` and ``total_sum``.
    """
    valid_events = telemetry.filter(
        "kind = 'counter' OR kind = 'histogram' AND value IS NOT NULL"
    )
    histogram_value = F.when(F.col("kind") == "histogram", F.col("value")).alias(
        "value"
    )
    events = valid_events.select(
        "event_id", *_label_columns(EXPOSED_SERIES_KEY), histogram_value
    )
    by_series = events.dropDuplicates(["event_id"]).groupBy(*EXPOSED_SERIES_KEY)
    return by_series.agg(
        F.count("*").alias("events"),
        histogram.cumulative_counts("value", bounds).alias("counts"),
        F.sum("value").alias("total_sum"),
    )


def to_exposition_rows(
    totals: DataFrame, bounds: Sequence[float] = histogram.BUCKET_BOUNDS
) -> DataFrame:
    """Explode lifetime totals into one row per histogram bound ``le``; counters get ``le = ''``."""
    buckets = F.map_from_arrays(histogram.bucket_labels(bounds), "counts")
    counts_by_bound = F.when(
        F.col("kind") == "counter", F.create_map(F.lit(""), "events")
    ).otherwise(buckets)
    return totals.select(
        *EXPOSED_SERIES_KEY,
        F.explode(counts_by_bound).alias("le", "events"),
        "total_sum",
    )


def get_latest_gauges(telemetry: DataFrame) -> DataFrame:
    """Return the latest reading of each instance's gauges. Supports streaming."""
    return _get_latest_readings(telemetry, *_label_columns(_INSTANCE_GAUGE_KEY))


def compute_gauge_history(
    telemetry: DataFrame, interval: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Forward-fill each gauge at every tick, up to the tick after the last reading of any gauge."""
    updates = _get_latest_readings(
        telemetry, *_label_columns(_GAUGE_KEY), _tick(interval)
    )
    final_tick = updates.agg(F.max("tick")).scalar()
    next_update = F.lead("tick").over(Window.partitionBy(*_GAUGE_KEY).orderBy("tick"))
    valid_through = F.coalesce(
        clock.shift_timestamp(next_update, -interval), final_tick
    )
    ranges = updates.withColumn("last_shown", valid_through)
    filled = explode_ticks(ranges, "tick", "last_shown", interval)
    return filled.select(*_GAUGE_KEY, "tick", "value", "set_at")


def compute_mean_durations(
    telemetry: DataFrame, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute the mean of each duration metric per window, service and endpoint."""
    group_keys = ("service", "metric", "endpoint")
    readings = _deduplicate_events(
        _filter_readings(telemetry, *DURATION_METRICS),
        _tick(window),
        *_label_columns(group_keys),
        "value",
    )
    by_window = readings.groupBy("tick", *group_keys)
    return by_window.agg(F.count("*").alias("readings"), F.avg("value").alias("mean_s"))


def compute_prediction_p95(
    telemetry: DataFrame, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Estimate the p95 prediction latency per window from histogram buckets."""
    readings = _filter_readings(telemetry, PREDICTION_DURATION).filter(
        F.col("service") == SCORING_SERVICE
    )
    by_window = _deduplicate_events(readings, _tick(window), "value").groupBy("tick")
    histograms = by_window.agg(
        F.count("*").alias("readings"),
        histogram.cumulative_counts("value").alias("counts"),
    )
    return histograms.withColumn(
        "p95_s", histogram.histogram_quantile("counts", 0.95)
    ).drop("counts")


def estimate_duration_quantiles(
    telemetry: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate hourly p50, p95 and p99 durations, with relative rank error 1 / ``accuracy``."""
    hour = clock.bucket_start("ts", HOUR).alias("hour_start")
    readings = _deduplicate_events(
        _filter_readings(telemetry, *DURATION_METRICS),
        hour,
        "service",
        "metric",
        "value",
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return readings.groupBy("hour_start", "service", "metric").agg(
        F.count("*").alias("readings"),
        *[
            estimates[i].alias(f"p{percentile}_s")
            for i, percentile in enumerate(percentiles)
        ],
    )


def server_errors(
    telemetry: DataFrame,
    endpoints: Sequence[str] = (SCORING_ENDPOINT, FEEDBACK_ENDPOINT),
    window: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Compute request count, HTTP 500s per second and 5xx percentage; empty windows get zeros."""
    request_events = telemetry.filter(
        (F.col("metric") == REQUESTS_TOTAL) & F.col("endpoint").isin(*endpoints)
    )
    requests = _deduplicate_events(
        request_events, _tick(window), "endpoint", "status_code"
    )
    # The null row added for a missing tick matches no endpoint, so every endpoint gets zeros.
    counts = fill_missing_ticks(
        requests.groupBy("tick", "endpoint", "status_code").count(), window
    )
    per_endpoint = counts.withColumn("listed", F.explode(F.lit(list(endpoints))))
    window_totals = per_endpoint.groupBy("tick", "listed").agg(
        F.expr("sum(IF(endpoint = listed, count, 0))").alias("requests"),
        F.expr("sum(IF(endpoint = listed AND status_code = '500', count, 0))").alias(
            "status_500"
        ),
        F.expr(
            f"sum(IF(endpoint = listed AND {_SERVER_ERROR_CONDITION}, count, 0))"
        ).alias("status_5xx"),
    )
    return window_totals.select(
        "tick",
        F.col("listed").alias("endpoint"),
        "requests",
        (F.col("status_500") / window.total_seconds()).alias("status_500_per_s"),
        safe_divide(100 * F.col("status_5xx"), "requests").alias("error_percent"),
    )


def compute_mean_response_times(telemetry: DataFrame) -> DataFrame:
    """Return one row with the mean latencies of successful scoring and feedback requests."""
    successful_requests = _filter_readings(telemetry, REQUEST_DURATION).filter(
        "method = 'POST' AND status_code = '200'"
    )

    def mean_duration(service: str, endpoint: str) -> Column:
        matches_endpoint = (F.col("service") == service) & (
            F.col("endpoint") == endpoint
        )
        return F.avg(F.when(matches_endpoint, F.col("value")))

    return _deduplicate_events(successful_requests, "service", "endpoint", "value").agg(
        mean_duration(SCORING_SERVICE, SCORING_ENDPOINT).alias("mean_predict_s"),
        mean_duration(MONITOR_SERVICE, FEEDBACK_ENDPOINT).alias("mean_feedback_s"),
    )


def extract_request_events(telemetry: DataFrame) -> DataFrame:
    """Return deduplicated request and duration events with additive columns for minute totals."""
    is_request = F.col("metric") == REQUESTS_TOTAL
    is_duration = (F.col("metric") == REQUEST_DURATION) & F.col("value").isNotNull()
    return _deduplicate_events(
        telemetry.filter(is_request | is_duration),
        clock.bucket_start("ts", MINUTE).alias("minute_start"),
        *_label_columns(["service", "endpoint"]),
        is_request.cast("bigint").alias("requests"),
        F.when(is_request & F.expr(_SERVER_ERROR_CONDITION), 1)
        .otherwise(0)
        .alias("server_errors"),
        is_duration.cast("bigint").alias("durations"),
        F.when(is_duration, F.col("value")).alias("seconds"),
    )


def aggregate_by_minute(events: DataFrame) -> DataFrame:
    """Sum :func:`extract_request_events` rows, or partial sums, by minute, service and endpoint."""
    sum_columns = ("requests", "server_errors", "durations", "seconds")
    by_minute = events.groupBy("minute_start", "service", "endpoint")
    return by_minute.agg(*[F.sum(name).alias(name) for name in sum_columns])


def minute_metrics(events: DataFrame) -> DataFrame:
    """Extend :func:`aggregate_by_minute` with request rate, 5xx percentage and mean duration."""
    return aggregate_by_minute(events).select(
        "*",
        (F.col("requests") / MINUTE.total_seconds()).alias("per_second"),
        safe_divide(100 * F.col("server_errors"), "requests").alias("error_percent"),
        F.try_divide("seconds", "durations").alias("mean_s"),
    )


def build_dashboard(windows: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Compute the scoring service's thirteen metrics at every five-minute tick, including gaps.

    ``windows`` is the :func:`aggregate_dashboard_windows` output for ``period`` and all earlier ticks.
    """
    windows = fill_missing_ticks(windows, FIVE_MINUTES, period).fillna(
        0, list(_dashboard_count_conditions())
    )
    deployment = F.when(F.col("version").isNotNull(), F.struct("tick", "version"))
    cumulative = with_running_aggregates(
        windows,
        [],
        [F.unix_micros("tick")],
        deployed=running_max(deployment),
        successes=RunningAggregate("new_successes"),
        errors=RunningAggregate("new_errors"),
    )
    return cumulative.filter(period.holds("tick")).select(
        "tick",
        F.col("deployed.version").alias(MODEL_VERSION),
        "successes",
        "errors",
        "successes_per_min",
        "errors_per_min",
        (F.col("requests_per_min") / MINUTE.total_seconds()).alias("requests_per_s"),
        (F.col("predict_per_min") / MINUTE.total_seconds()).alias("predict_per_s"),
        "mean_prediction_s",
        histogram.histogram_quantile("prediction_counts", 0.95).alias(
            "p95_prediction_s"
        ),
        "mean_request_s",
        "mean_predict_s",
        (F.col("status_500") / FIVE_MINUTES.total_seconds()).alias("status_500_per_s"),
        safe_divide(100 * F.col("status_5xx"), "scoring_requests").alias(
            "error_percent"
        ),
    )


def aggregate_dashboard_windows(telemetry: DataFrame) -> DataFrame:
    """Aggregate the scoring service's events for the dashboard, one row per tick with events."""

    def metric_value(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("value"))

    count_conditions = _dashboard_count_conditions()
    events = _deduplicate_events(
        telemetry.filter(F.col("service") == SCORING_SERVICE),
        "ts",
        "metric",
        "status_code",
        "value",
        (F.col("endpoint") == SCORING_ENDPOINT).alias("scoring"),
        (F.col("method") == "POST").alias("post"),
    )
    enriched = events.select("*", _tick(FIVE_MINUTES)).withColumns(
        {
            "last_minute": clock.shift_timestamp("ts", MINUTE) >= F.col("tick"),
            "prediction_s": metric_value(PREDICTION_DURATION),
            "request_s": metric_value(REQUEST_DURATION),
            "version": metric_value(MODEL_VERSION),
        }
    )
    version_sort_key = F.when(
        F.col("version").isNotNull(), clock.event_sort_key("ts", "event_id")
    )
    return enriched.groupBy("tick").agg(
        *[
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in count_conditions.items()
        ],
        F.max_by("version", version_sort_key).alias("version"),
        histogram.cumulative_counts("prediction_s").alias("prediction_counts"),
        F.avg("prediction_s").alias("mean_prediction_s"),
        F.avg("request_s").alias("mean_request_s"),
        F.expr("avg(request_s) FILTER (WHERE scoring AND post)").alias(
            "mean_predict_s"
        ),
    )


def _dashboard_count_conditions() -> dict[str, str]:
    """Return the SQL condition for each of the dashboard's per-window count columns."""
    scoring_request = f"metric = '{REQUESTS_TOTAL}' AND scoring"
    return {
        "new_successes": f"metric = '{SUCCESSES_TOTAL}'",
        "new_errors": f"metric = '{ERRORS_TOTAL}'",
        "successes_per_min": f"metric = '{SUCCESSES_TOTAL}' AND last_minute",
        "errors_per_min": f"metric = '{ERRORS_TOTAL}' AND last_minute",
        "requests_per_min": f"metric = '{REQUESTS_TOTAL}' AND last_minute",
        "predict_per_min": f"{scoring_request} AND post AND last_minute",
        "scoring_requests": scoring_request,
        "status_500": f"{scoring_request} AND status_code = '500'",
        "status_5xx": f"{scoring_request} AND {_SERVER_ERROR_CONDITION}",
    }


def _deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events. Duplicates are identical, so only the required columns are shuffled."""
    return events.select("event_id", *columns).distinct()


def _label_columns(names: Sequence[str]) -> list[Column]:
    return [or_blank(name).alias(name) for name in names]


def _tick(interval: timedelta) -> Column:
    return clock.next_tick("ts", interval).alias("tick")


def _filter_readings(telemetry: DataFrame, *metrics: str) -> DataFrame:
    return telemetry.filter(F.col("metric").isin(*metrics) & F.col("value").isNotNull())


def _get_latest_readings(telemetry: DataFrame, *group_keys: Column) -> DataFrame:
    """Return the latest gauge reading per key. Taking a maximum needs no deduplication."""
    readings = telemetry.filter("kind = 'gauge' AND value IS NOT NULL")
    return (
        readings.withColumn("made", clock.event_sort_key("ts", "event_id"))
        .groupBy(*group_keys)
        .agg(
            F.max_by("value", "made").alias("value"),
            F.max("ts").alias("set_at"),
            F.max_by("event_id", "made").alias("event_id"),
        )
    )
