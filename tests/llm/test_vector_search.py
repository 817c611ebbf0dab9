"""Tests for M-tree vector search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from shortlist.llm import queries
from shortlist.llm.metric_tree import Search, build_tree
from shortlist.llm.vector_search import VectorIndex, quantize_embeddings
from tests.helpers import create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, query_stride, k, **index_options):
    embeddings_df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "shard", "rank"
    )
    vectors_df = quantize_embeddings(embeddings_df)
    index = VectorIndex.build(vectors_df, **index_options)
    return collect_rows(
        index.top_k(vectors_df.filter(f"vec_id % {query_stride} = 0"), k, block_rows=20)
    )


@pytest.mark.parametrize(
    "dimensions, largest", [(1, 3), (2, 1), (3, 50), (16, 9), (4, 10**9)]
)
def test_single_tree_search_is_exact_with_varied_norms_and_ties(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    ids = rng.permutation(600)
    vectors = rng.integers(-largest, largest + 1, (600, dimensions))
    result = Search(ids[:40], vectors[:40], 7).run(*build_tree(ids, vectors, 8, 3))
    for query_id, query, neighbor_ids in zip(ids, vectors, result.ids):
        ranked_ids = ids[np.lexsort((ids, -(vectors @ query)))]
        assert neighbor_ids.tolist() == ranked_ids[ranked_ids != query_id][:7].tolist()


def test_bounds_prune_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (40, 16))
    ids = np.arange(8000)
    vectors = centroids[np.arange(8000) % 40] + rng.integers(-3, 4, (8000, 16))
    result = Search(ids[:100], vectors[:100], 10).run(*build_tree(ids, vectors, 32, 8))
    assert result.computed < 0.25 * 100 * 8000


def test_sharded_search_handles_skew_and_edge_case_vectors(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.gauss(0, 0.1) for _ in range(4)] for vec_id in range(-30, 300)
    }
    vectors |= dict.fromkeys(range(0, 300, 3), [0.2, 0.1, 0.0, -0.1])
    edge_cases = [
        None,
        [],
        [0.5],
        [0.0] * 4,
        [0.1] * 9,
        [1, None],
        [math.nan],
        [-math.inf],
        [1e6, -1e6],
    ]
    vectors |= dict(zip(range(300, 400, 5), edge_cases))
    rows = [*vectors.items(), (5, vectors[5]), (None, [1.0])]
    actual = search(spark, rows, 5, 6, shard_rows=80, leaf_size=4, fanout=3)
    assert actual == sorted(brute_force.top_k(vectors, 5, 6))


def test_queries_on_clustered_vectors_are_routed_to_few_shards(spark, monkeypatch):
    visit_counts = []
    shard_counts = set()
    original_search = VectorIndex._search

    def spy_search(index, visits_df, *args):
        visit_counts.append(visits_df.count())
        shard_counts.add(index.routing.shards.sum())
        return original_search(index, visits_df, *args)

    monkeypatch.setattr(VectorIndex, "_search", spy_search)
    rng = np.random.default_rng(0)
    points = rng.choice([-1, 1], (10, 16))[np.arange(2000) % 10] + rng.normal(
        0, 0.05, (2000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    actual = search(spark, vectors.items(), 41, 5, shard_rows=50)
    assert actual == sorted(brute_force.top_k(vectors, 41, 5))
    assert sum(visit_counts) < 0.2 * visit_counts[0] * shard_counts.pop()


def test_handles_small_and_empty_inputs(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.5])], 2, 20) == [(0, 1, 1, -2048)]
    assert search(spark, [(0, []), (1, [])], 2, 20) == [(0, 1, 1, 0)]
    assert search(spark, [(0, [1e30]), (1, [1e30])], 2, 20) == [(0, 1, 1, 2**63 - 1)]
    assert search(spark, [(0, [1.0])], 2, 20) == search(spark, [], 2, 20) == []


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    expected = brute_force.top_k(dict(collect_rows(table)), 20, 20)
    assert collect_rows(queries.nearest_embeddings(spark, sample_dir)) == sorted(
        expected
    )
