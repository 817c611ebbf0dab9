"""Unit tests for text, JSON, time and histogram expressions."""

import json
import re
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shortlist.functions import clock, histogram, text
from shortlist.functions.json_values import (
    SENTINEL_FIELD,
    as_text,
    parse_object_with_sentinel,
    with_json_object,
)
from shortlist.period import Period, Periods, parse_instant
from tests.helpers import at, create_df, collect_rows

# Deliberately malformed JSON, and valid JSON that is not an object.
INVALID_JSON_OBJECTS = [
    *[None, "", " ", "null", "7", "true", '""', '"{}"', "[]", "[{}]"],
    *[
        '{"a": "x"',
        '{"a": "x"} junk',
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        '{"a": "x",}',
        "{'a': 'x'}",
    ],
    *[
        '{"a": NaN}',
        '{"a": 01}',
        '{"b": "\t"}',
        '{"b": "\\q"}',
        '{"b": [1,]}',
        "\ufeff{}",
    ],
]

VALID_JSON_OBJECTS = {
    "{}": None,
    ' \n{"a" : "\\u00e7"}\t': "ç",
    '{"a": "first", "a": "last"}': "last",
    '{"a": "first", "a": null}': None,
    '{"A": "other", "b": {"a": 1, "a": 2}}': None,
    json.dumps({SENTINEL_FIELD: "1", "a": "x"}): "x",
}


def evaluate(spark, expression, value, data_type="string"):
    return collect_rows(
        create_df(spark, f"x {data_type}", [(value,)]).select(expression)
    )[0][0]


@pytest.mark.parametrize("reader", ["variant", "struct"])
def test_parses_only_valid_json_objects_and_keeps_last_duplicate_key(spark, reader):
    raw_df = create_df(
        spark,
        "text string",
        [(value,) for value in [*INVALID_JSON_OBJECTS, *VALID_JSON_OBJECTS]],
    )
    if reader == "variant":
        parsed_df = with_json_object(raw_df, "text", "members")
    else:
        schema = f"struct<a: string, {SENTINEL_FIELD}: string>"
        parsed_df = raw_df.withColumn(
            "members", parse_object_with_sentinel(raw_df.text, schema)
        )
    valid_df = parsed_df.filter("members IS NOT NULL").select(
        "text", as_text(parsed_df.members["a"])
    )
    assert dict(valid_df.collect()) == VALID_JSON_OBJECTS


@pytest.mark.parametrize(
    "sample",
    ["Sênior C# .NET ci/cd", "m² a_b x 数据 𝒜𝒷", "gestão", "İSTANBUL ΟΔΟΣ STRAẞE", ""],
)
def test_tokenization_matches_python_regex(spark, sample):
    expected = re.findall(r"\w\w+", sample.lower())
    assert evaluate(spark, text.tokens(F.lower("x")), sample) == expected


def test_stop_word_removal_preserves_duplicate_tokens(spark):
    filtered_tokens = text.remove_stop_words(text.tokens("x"), ["de"])
    assert evaluate(spark, filtered_tokens, "dados de dados") == ["dados", "dados"]


def test_collapses_all_unicode_whitespace(spark):
    spaces = "".join(
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    )
    assert (
        evaluate(
            spark, text.collapse_whitespace("x"), f"{spaces}a{spaces}b\u200b{spaces}"
        )
        == "a b\u200b"
    )


def test_skills_match_as_literal_substrings(spark):
    positions = text.skill_positions(
        F.lower("x"), ["java", "c#", ".net", "git", "deep learning"]
    )
    assert evaluate(
        spark, positions, "JavaScript digital, internet, deep\nlearning"
    ) == [0, 3]


@pytest.mark.parametrize(
    ("instant", "tick"), [(at(0, -1), at(0)), (at(0), at(5)), (at(4.5), at(5))]
)
def test_timestamp_on_tick_boundary_maps_to_next_tick(spark, instant, tick):
    assert (
        evaluate(spark, clock.next_tick("x", clock.FIVE_MINUTES), instant, "timestamp")
        == tick
    )


def test_utc_day_handles_pre_epoch_timestamps(spark):
    instant = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    assert evaluate(spark, clock.utc_day("x"), instant, "timestamp") == date(
        1969, 12, 31
    )


def test_event_sort_key_orders_extreme_timestamps_and_ids(spark):
    timestamps = [
        datetime(1900, 1, 1, tzinfo=UTC),
        at(0),
        at(0, 1),
        datetime(9999, 1, 1, tzinfo=UTC),
    ]
    events = [
        (ts, event_id) for ts in timestamps for event_id in (-(2**63), -1, 0, 2**63 - 1)
    ]
    keyed_df = create_df(spark, "ts timestamp, id bigint", events).withColumn(
        "key", clock.event_sort_key("ts", "id")
    )
    keys = [key for _, _, key in collect_rows(keyed_df)]
    assert keys == sorted(set(keys))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.04] * 9 + [0.2], 0.175),
        ([-1.0], 0.00475),
        ([0.005], 0.00475),
        ([60.0], 10),
        ([], None),
    ],
)
def test_p95_is_interpolated_within_bucket(spark, values, expected):
    counts = create_df(spark, "value double", zip(values)).agg(
        histogram.cumulative_counts("value").alias("counts")
    )
    estimate = counts.select(histogram.histogram_quantile("counts", 0.95)).first()[0]
    assert estimate == pytest.approx(expected)


def test_periods_are_half_open_and_require_time_zone():
    midnight = parse_instant("2025-03-11")
    one_day = Period(midnight, midnight + timedelta(days=1))
    others = Period(end=midnight), Period(at(0), at(1)), Period(start=one_day.end)
    assert list(map(one_day.overlaps, others)) == [False, True, False]
    assert parse_instant("2025-03-11T09:00-03:00") == at(0)
    with pytest.raises(ValueError, match="time zone"):
        Period(midnight.replace(tzinfo=None))


def test_union_of_periods_excludes_gaps(spark):
    df = create_df(
        spark, "ts timestamp", [(at(minutes),) for minutes in (0, 29, 58, 200)]
    )
    periods = Periods.around(df, "ts")
    assert periods.parts == [Period(at(0), at(58, 1)), Period(at(200), at(200, 1))]
    assert not periods.overlaps(Period(at(59), at(200))) and periods.overlaps(
        Period(at(59))
    )
    assert df.filter(periods.within(Period(at(1), at(200))).holds("ts")).count() == 2
    assert Periods([Period(at(5)), Period(end=at(5)), Period(at(9), at(8))]).parts == [
        Period()
    ]
    assert not Periods.around(df.limit(0), "ts").overlaps(Period())
