"""Tests for radix-partitioned deduplication against an in-memory group-by on the full text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shortlist.llm import radix_dedup
from shortlist.llm.radix_dedup import drop_exact_duplicates, with_duplicate_groups
from tests.helpers import create_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )


def test_edge_case_and_very_long_texts_are_compared_in_full(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT + "!",
        VERY_LONG_TEXT[:-1] + "!",
    ]
    texts += ["one ", "One", "one\x00"]
    grouped_df = with_duplicate_groups(create_documents_df(spark, texts))
    assert collect_rows(grouped_df.select(*RESULT_COLUMNS)) == reference_dedup(texts)


@pytest.mark.parametrize("first_digit", [1, 2])
def test_handles_texts_that_end_or_differ_at_any_byte_of_radix_digit(
    spark, first_digit
):
    lengths = [*range(40), *range(270, 278), *range(542, 550)]
    texts = [
        ("a" * length + suffix)
        for length in lengths
        for suffix in ("", "é", "è", "\x00")
    ]
    texts += random.Random(1).choices(texts, k=200)
    grouped_df = with_duplicate_groups(
        create_documents_df(spark, texts).repartition(5), first_digit
    )
    assert collect_rows(grouped_df.select(*RESULT_COLUMNS)) == reference_dedup(texts)


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_group_and_common_prefix_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(radix_dedup, "_BROADCAST_BYTES", 0)
    hot_text = prose(1, 600)
    texts = [
        text for n in range(500) for text in (hot_text, hot_text + str(n % 400), str(n))
    ]
    grouped_df = with_duplicate_groups(create_documents_df(spark, texts))
    assert collect_rows(grouped_df.select(*RESULT_COLUMNS)) == reference_dedup(texts)


def test_distinct_invalid_utf8_bytes_are_not_duplicates(spark):
    invalid_utf8_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(unhex(IF(id = 0, 'FE', 'FF'))) text"
    )
    assert collect_rows(
        with_duplicate_groups(invalid_utf8_df).select("doc_id", "keep_id")
    ) == [(0, 0), (1, 2), (2, 2)]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "ab"),
        (None, "ac"),
        (None, "ac"),
        (None, "b"),
    ]
    documents_df = create_df(spark, "doc_id long, text string", rows)
    assert collect_rows(
        with_duplicate_groups(documents_df, first_digit=1)
    ) == sort_rows(
        [
            (1, "a", 1, 3, True),
            (1, "a", 1, 3, False),
            (None, "a", 1, 3, False),
            (1, "ab", 1, 1, True),
            (None, "ac", None, 2, True),
            (None, "ac", None, 2, False),
            (None, "b", None, 1, True),
        ]
    )


def test_preserves_input_columns_with_conflicting_names(spark):
    column_names = (
        "id",
        "bucket",
        "shared",
        "rest",
        "column0",
        "_0",
        "kept",
        "Keep_Id",
    )
    documents_df = with_conflicting_columns(
        create_documents_df(spark, ["x", None, "x", "", "y"]), *column_names
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_rows(deduplicated_df) == collect_rows(
        documents_df.filter(F.col("doc_id") >= 2)
    )
    assert collect_rows(
        with_duplicate_groups(documents_df)
        .filter("NOT kept")
        .select("bucket", "keep_id")
    ) == [
        ("theirs", 2),
        ("theirs", 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_groups(create_documents_df(spark, [])).isEmpty()
