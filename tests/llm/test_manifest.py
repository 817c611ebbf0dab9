"""Tests for the manifest against reference Merkle trees built level by level in pure Python."""

import hashlib
import itertools
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.manifest import DIGEST_FIELDS, Manifest, leaf_digest, sibling_digests
from shortlist.llm.postorder_log import PostorderLog, root_from_proof
from tests.helpers import create_df, sort_rows, collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in DIGEST_FIELDS]
    return digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def build_merkle_levels(leaves):
    levels = [list(leaves)]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*children) for children in itertools.batched(levels[-1], 2)]
        )
    return levels


def get_merkle_path(levels, index):
    """Return the sibling group of the leaf's ancestor at each level, with its offset in that group."""
    positions = [index >> height for height in range(len(levels) - 1)]
    return [
        (level[i - i % 2 : i - i % 2 + 2], i % 2) for level, i in zip(levels, positions)
    ]


def build_expected_proofs(rows):
    """Yield each row with its language subroot, the manifest root and its Merkle path."""
    sorted_rows = sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    )
    languages = sorted(
        {r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    language_groups = [
        [row for row in sorted_rows if row["lang"] == language]
        for language in languages
    ]
    trees = [build_merkle_levels(map(leaf_of, group)) for group in language_groups]
    top_tree = build_merkle_levels(tree[-1][0] for tree in trees)
    for tree_index, (group, tree) in enumerate(zip(language_groups, trees)):
        for index, row in enumerate(group):
            yield row, tree[-1][0], top_tree[-1][0], get_merkle_path(
                tree, index
            ) + get_merkle_path(top_tree, tree_index)


def get_sibling_hashes(path):
    return [
        node for group, offset in path for i, node in enumerate(group) if i != offset
    ]


def assert_proofs_match(df, **build_kwargs):
    proofs_df = Manifest.build(df, **build_kwargs).proofs()
    actual_df = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sibling_digests("proof"),
        root_from_proof("leaf", "proof"),
    )
    assert collect_rows(actual_df) == sort_rows(
        (row["doc_id"], leaf_of(row), subroot, root, get_sibling_hashes(path), root)
        for row, subroot, root, path in build_expected_proofs(collect_dicts(df))
    )


@pytest.mark.parametrize("block_height", [1, 2, 10])
def test_log_stores_trees_of_varying_sizes_in_postorder(spark, block_height):
    def traverse_postorder(levels, height, index):
        for child in (2 * index, 2 * index + 1) if height else ():
            if child < len(levels[height - 1]):
                yield from traverse_postorder(levels, height - 1, child)
        yield levels[height][index]

    trees = {
        size: build_merkle_levels(digest(f"{size}/{n}") for n in range(size))
        for size in range(1, 35)
    }
    leaves = [
        (size, *leaf) for size, levels in trees.items() for leaf in enumerate(levels[0])
    ]
    leaves = create_df(spark, "tree int, index long, digest string", leaves)
    log = PostorderLog.build(leaves, block_height)
    assert collect_rows(log.nodes()) == [
        (size, *node)
        for size, levels in trees.items()
        for node in enumerate(traverse_postorder(levels, len(levels) - 1, 0))
    ]
    proofs_df = log.with_proofs(leaves)
    proofs_df = proofs_df.select(
        "tree", "index", sibling_digests("proof"), root_from_proof("digest", "proof")
    )
    assert collect_rows(proofs_df) == [
        (size, index, get_sibling_hashes(get_merkle_path(levels, index)), levels[-1][0])
        for size, levels in trees.items()
        for index in range(size)
    ]


def test_handles_nulls_duplicates_edge_cases_and_conflicting_columns(spark):
    languages = itertools.cycle([None, "", "en", "￿", "🙂"])
    rows = [
        (-n, text, next(languages), "s", n) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,), (None,), (None, "b"), (-2, "again", "en")]
    rows += [(7, "-", "lone"), (8, None, "en", "-")]
    df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    assert_proofs_match(
        with_conflicting_columns(df, "leaf", "tree", "index", "root", "proof")
    )


@pytest.mark.usefixtures("as_if_large")
def test_proofs_match_for_skewed_language_across_partitions_and_tiers(spark):
    rows = [
        (n * 37 % 1009, str(n), "en" if n % 5 else f"l{n % 45}") for n in range(1000)
    ]
    assert_proofs_match(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(7), block_height=3
    )


def test_single_document_is_root_and_empty_input_has_no_root(spark):
    (row,) = Manifest.build(create_documents_df(spark, ["one"])).proofs().collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    empty_manifest = Manifest.build(create_documents_df(spark, []))
    assert empty_manifest.root() is None and empty_manifest.proofs().isEmpty()


def test_saved_manifest_verifies_selected_documents_and_detects_tampering(
    spark, tmp_path
):
    df = create_documents_df(spark, map(str, range(21)))
    Manifest.build(df, block_height=2).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert collect_rows(manifest.languages()) == [("xx", 21, manifest.root())]

    proofs_df = manifest.proofs("doc_id IN (3, 20)").select("doc_id", "proof")
    tampered_df = df.replace("20", "02", "text").join(proofs_df, "doc_id")
    result = tampered_df.select(
        "doc_id", root_from_proof(leaf_digest(), "proof") == F.lit(manifest.root())
    )
    assert collect_rows(result) == [(3, True), (20, False)]
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path / "nothing"))


def test_audit_flags_only_tampered_documents(spark, larger_sample_dir):
    expected = []
    rows = pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    for row, subroot, root, path in build_expected_proofs(rows):
        is_tampered = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
        node = leaf_of(row | {"n_chars": row["n_chars"] + is_tampered})
        for group, offset in path:
            node = digest(*group[:offset], node, *group[offset + 1 :])
        proof_digest = digest(*get_sibling_hashes(path))
        expected.append(
            (
                row["doc_id"],
                leaf_of(row),
                subroot,
                root,
                proof_digest,
                node,
                not is_tampered,
            )
        )
    assert collect_rows(queries.manifest_audit(spark, larger_sample_dir)) == sorted(
        expected
    )
