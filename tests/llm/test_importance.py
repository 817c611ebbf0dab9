"""Tests for importance weights against unhashed models, and for Gumbel top-k sampling probabilities."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.importance import (
    gumbel_top_k,
    log_ratios,
    ngram_counts,
    with_log_weights,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def ngrams(text):
    punctuation = re.escape(string.punctuation)
    words = re.findall(rf"(?a)[{punctuation}]+|[^\s{punctuation}]+", text or "")
    return [*words, *zip([None, *words], words)]


def test_weights_match_unhashed_models(spark):
    texts = ["a b, a", "b a c", None, "$$$ c $$$", "", "a b, a"]
    num_buckets = 2**20
    df = with_conflicting_columns(create_documents_df(spark, texts), "log_weight")
    counts = [
        ngram_counts(corpus_df, num_buckets)
        for corpus_df in (df.filter("doc_id < 2"), df)
    ]

    def log_likelihood(text, corpus):
        freq = Counter(ngram for doc in corpus for ngram in ngrams(doc))
        return sum(
            math.log((freq[ngram] + 1) / (freq.total() + num_buckets))
            for ngram in ngrams(text)
        )

    def expected_log_weight(text):
        return (
            log_likelihood(text, texts[:2]) - log_likelihood(text, texts)
            if text
            else None
        )

    assert_same_rows(
        with_log_weights(df, log_ratios(*counts)).select("doc_id", "log_weight"),
        enumerate(map(expected_log_weight, texts)),
    )


def test_weights_cover_full_text_and_blank_texts_rank_last(spark, as_if_large):
    weighted_df = with_log_weights(
        create_documents_df(spark, EDGE_CASE_TEXTS), np.full(16, -1.0)
    )
    sampled_df = gumbel_top_k(weighted_df, len(EDGE_CASE_TEXTS) - 3).select(
        "doc_id", "log_weight", "kept"
    )
    ngram_totals = [len(ngrams(text)) for text in EDGE_CASE_TEXTS]
    assert collect_rows(sampled_df) == [
        (doc_id, -n or None, n > 0) for doc_id, n in enumerate(ngram_totals)
    ]


def test_counts_all_ngrams_in_edge_case_texts(spark):
    counts = ngram_counts(create_documents_df(spark, EDGE_CASE_TEXTS))
    assert counts.sum() == sum(len(ngrams(text)) for text in EDGE_CASE_TEXTS)


def test_empty_target_gives_uniform_weights(spark):
    empty_df = create_documents_df(spark, [])
    df = create_documents_df(spark, ["a", "b b"])
    ratios = log_ratios(ngram_counts(empty_df), ngram_counts(df))
    assert collect_rows(with_log_weights(df, ratios).select("log_weight")) == [
        (0.0,),
        (0.0,),
    ]
    assert gumbel_top_k(with_log_weights(empty_df, ratios), 5).count() == 0


def test_sampling_follows_weights_and_is_independent_of_partitioning(
    spark, as_if_large
):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    sample = collect_rows(
        gumbel_top_k(weighted_df, 1000).filter("kept").select("doc_id")
    )
    assert len(sample) == 1000
    assert sum(doc_id % 2 for (doc_id,) in sample) == pytest.approx(750, abs=45)
    resampled_df = (
        gumbel_top_k(weighted_df.repartition(3), 1000).filter("kept").select("doc_id")
    )
    assert collect_rows(resampled_df) == sample


def test_sampling_matches_full_sort_by_gumbel_key(spark):
    weighted_df = spark.range(300).selectExpr(
        "id AS doc_id", "sin(id) * 3 AS log_weight"
    )
    hashed_rows = collect_rows(
        weighted_df.withColumn("hash", F.xxhash64("doc_id", F.lit(0)))
    )

    def gumbel_key(row):
        _, log_weight, hash_value = row
        return log_weight - math.log(-math.log(hash_value % 2**64 / 2**64))

    ranked = enumerate(sorted(hashed_rows, key=gumbel_key, reverse=True), 1)
    expected = [
        (doc_id, weight, rank, rank <= 40) for rank, (doc_id, weight, _) in ranked
    ]
    assert_same_rows(gumbel_top_k(weighted_df, 40), expected)


def test_keeps_exactly_k_rows_with_ties_and_duplicates(spark):
    df = create_df(
        spark, "doc_id long, log_weight double", [(1, 0.0)] * 3 + [(None, 0.0)] * 2
    )
    assert [gumbel_top_k(df, k).filter("kept").count() for k in (0, 4, 9)] == [0, 4, 5]


def test_resampling_excludes_held_out_low_quality_documents(
    spark, larger_sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    resampled_df = queries.importance_resample(spark, tmp_path).join(
        labels_df, "doc_id"
    )
    keep_rates_df = (
        resampled_df.filter("doc_id % 4 = 0")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, low_quality_rate), (_, high_quality_rate) = collect_rows(keep_rates_df)
    assert low_quality_rate < 0.25 and high_quality_rate > 0.9
