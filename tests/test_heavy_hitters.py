"""Check sketch-based frequent term search against exact counts."""

import random
from collections import Counter

import pytest

from shortlist.operators.heavy_hitters import (
    TermSketch,
    find_heavy_hitters,
    find_top_terms,
)
from tests.helpers import create_df, collect_rows

SCHEMA = "side string, term string, total_count long"


def make_long_tail_mentions():
    """Return mentions for three sides: one long-tailed, one all ties, one with a single term."""
    rng = random.Random(2)
    ranks = [int(rng.paretovariate(0.7)) for _ in range(20_000)]
    common = [("job", f"t{rank}", rng.randint(1, 9)) for rank in ranks]
    rare = [("job", f"typo{i}", 1) for i in range(20_000)]
    return (
        common + rare + [("flat", f"t{i}", 1) for i in range(500)] + [("one", "x", 3)]
    )


def count_terms(mentions):
    counts = {side: Counter() for side, _, _ in mentions}
    for side, term, count in mentions:
        counts[side][term] += count
    return counts


@pytest.fixture
def recounts(monkeypatch):
    """Record the number of distinct terms shuffled by each exact counting pass."""
    sizes, original_recount = [], TermSketch.recount

    def recount_spy(sketch, min_counts):
        counts_df = original_recount(sketch, min_counts)
        sizes.append(counts_df.count())
        return counts_df

    monkeypatch.setattr(TermSketch, "recount", recount_spy)
    return sizes


def reference_top_terms(mentions, k):
    return sorted(
        (side, *item, rank)
        for side, counts in count_terms(mentions).items()
        for rank, item in enumerate(
            sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k], 1
        )
    )


def test_long_tail_is_not_shuffled(spark, recounts):
    mentions = [mention for mention in make_long_tail_mentions() if mention[0] == "job"]
    assert collect_rows(
        find_top_terms(create_df(spark, SCHEMA, mentions), 30)
    ) == reference_top_terms(mentions, 30)
    assert len(recounts) == 1 and recounts[0] < 2000


@pytest.mark.parametrize("cells_per_term", [3, 32])
def test_ties_and_sketch_collisions_need_third_pass_but_stay_exact(
    spark, recounts, cells_per_term
):
    mentions = make_long_tail_mentions()
    top_terms_df = find_top_terms(
        create_df(spark, SCHEMA, mentions), 30, cells_per_term
    )
    assert collect_rows(top_terms_df) == reference_top_terms(mentions, 30)
    assert len(recounts) == 2


@pytest.mark.parametrize("one_in", [499, 500])
def test_heavy_hitter_threshold_is_inclusive(spark, one_in):
    mentions = make_long_tail_mentions()
    assert collect_rows(
        find_heavy_hitters(create_df(spark, SCHEMA, mentions), one_in)
    ) == sorted(
        (side, term, count)
        for side, counts in count_terms(mentions).items()
        for total in [counts.total()]
        for term, count in counts.items()
        if count * one_in >= total
    )


def test_empty_input_returns_no_terms(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        find_top_terms(empty_df, 5).isEmpty()
        and find_heavy_hitters(empty_df, 5).isEmpty()
    )
