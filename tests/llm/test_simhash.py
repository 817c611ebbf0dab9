"""Tests for SimHash fingerprints, Hamming links and connected components against brute force."""

import itertools
import random

import pyarrow.parquet as pq
import pytest

from shortlist.llm import queries
from shortlist.llm.components import connected_components
from shortlist.llm.hamming import hamming_links
from shortlist.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_clusters,
)
from tests.helpers import create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_edge_case_fingerprints_and_clusters_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "two words", EDGE_CASE_TEXTS[-1] + " and a new end"]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "fingerprint", "component_id"
    )
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    clusters = brute_force.hamming_components(fingerprints, 2)
    result_df = near_duplicate_clusters(documents_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert collect_rows(result_df) == [
        (doc_id, to_signed_int64(fingerprints[doc_id]), clusters[doc_id])
        for doc_id in fingerprints
    ]
    assert [clusters[doc_id] for doc_id in (1, 2, 13, 14)] == [0, 0, 4, 12]


@pytest.mark.parametrize(
    "distance, segments, limit",
    [(0, 2, 32), (1, 4, 2), (2, 2, 999), (2, 2, 3), (3, 2, 4), (4, 3, 9)],
)
def test_links_are_within_distance_and_connect_all_close_pairs(
    spark, distance, segments, limit
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    links = collect_rows(hamming_links(fingerprints_df, distance, segments, limit))
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in links
    )
    assert brute_force.components(
        fingerprints, links
    ) == brute_force.hamming_components(fingerprints, distance)


def test_dense_cluster_and_hot_fingerprint_avoid_pair_explosion(spark, as_if_large):
    dense_cluster = [
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(24), 3)
    ]
    links_df = hamming_links(
        create_df(spark, "fingerprint long", zip(dense_cluster)), 2
    )
    assert links_df.count() < 65 * len(dense_cluster)
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", enumerate(dense_cluster + [-1] * 5000)
    )
    cluster_sizes_df = (
        cluster_fingerprints(fingerprints_df, 2).groupBy("component_id").count()
    )
    assert collect_rows(cluster_sizes_df) == [
        (0, len(dense_cluster)),
        (len(dense_cluster), 5000),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(70)] + [
        (999, node) for node in range(100, 300)
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(create_df(spark, "a long, b long", edges * 2))
    assert collect_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = prose(5, 4000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (4, prose(6)),
        (4, prose(6)),
        (4, prose(7)),
    ]
    rows += [(None, prose(8)), (8, None), (9, ""), (9, ""), (10, prose(9))]
    documents_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "fingerprint", "leading"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[index] for index in (1, 2, 4, 6, 9)]
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == sorted(expected)
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in collect_rows(table)
    }
    clusters = brute_force.hamming_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_rows(queries.simhash_classes(spark, sample_dir)) == expected
