"""Tests that sequence packing preserves all tokens, respects window capacity and minimizes padding."""

import random
import struct
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortlist.llm import queries
from shortlist.llm.differencing import partition_balanced, pack_windows
from shortlist.llm.packing import (
    cached_tokenizer,
    pack_documents,
    build_training_sequences,
)
from shortlist.llm.token_cache import resolve_tokenizer_path
from tests.helpers import executed_plan, create_df, collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def packed(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_to_bytes(text):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    return encode_to_bytes


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_partition_balanced_matches_textbook_examples():
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    with pytest.raises(ValueError):
        pack_windows([3], 2)


@given(st.lists(st.integers(0, 20), max_size=60))
def test_each_item_is_packed_once_within_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in window) <= 20 for window in windows)


def test_window_loads_are_balanced():
    loads = [
        load
        for load, _ in partition_balanced(
            random.Random(0).choices(range(1, 513), k=1000), 250
        )
    ]
    assert max(loads) - min(loads) < 25


def test_edge_case_documents_can_be_reassembled(spark, path, packed):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "start", "length", "sequence_id"
    )
    pieces = collect_dicts(pack_documents(documents_df, path, window=64, pool_size=5))
    reassembled = defaultdict(bytearray)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert 4 * piece["start"] == len(reassembled[piece["doc_id"]])
        reassembled[piece["doc_id"]] += piece["packed_ids"]
    assert reassembled == {
        doc_id: packed(text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert all(
        4 * piece["doc_tokens"] == len(reassembled[piece["doc_id"]]) for piece in pieces
    )
    assert max(sequence_lengths(pieces)) == 64


def test_duplicate_rows_and_null_ids_are_packed_as_separate_documents(
    spark, path, packed
):
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "b")]
    ).coalesce(1)
    sequences_df = build_training_sequences(
        pack_documents(documents_df, path, window=8), window=8, pad_id=7
    )
    padding = struct.pack("<2I", 7, 7)
    assert collect_rows(sequences_df) == [
        (0, 6, packed("b") + 2 * packed("a") + padding)
    ]
    assert pack_documents(create_documents_df(spark, []), path).count() == 0


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(50)]
    forward_df, reversed_df = (
        pack_documents(
            create_df(spark, DOCUMENTS_SCHEMA, ordered_rows).coalesce(1),
            path,
            window=64,
            pool_size=9,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df)
    assert "Exchange" not in executed_plan(forward_df)


def test_cached_tokenizer_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        cached_tokenizer(
            Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json")).to_str()
        )


def test_query_returns_valid_checksums_with_minimal_padding(spark, sample_dir, packed):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    token_bytes = {doc_id: packed(text) for doc_id, text in collect_rows(table)}
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    for piece in pieces:
        piece_bytes = token_bytes[piece["doc_id"]][4 * piece["start"] :][
            : 4 * piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(piece_bytes)
    lengths = sequence_lengths(pieces)
    assert 4 * sum(lengths) == sum(map(len, token_bytes.values()))
    assert max(lengths) == 1024 and sum(lengths) > 0.985 * 1024 * len(lengths)


def test_partition_balanced_matches_reference_karmarkar_karp():
    rng = random.Random(8)
    for num_bins in (2, 3, 7, 40):
        sizes = rng.sample(range(1, 10**12), 30)
        partitions = [[size] + [0] * (num_bins - 1) for size in sizes]
        while len(partitions) > 1:
            partitions.sort(key=lambda loads: max(loads) - min(loads))
            ascending, descending = sorted(partitions.pop()), sorted(
                partitions.pop(), reverse=True
            )
            partitions.append(
                [left + right for left, right in zip(ascending, descending)]
            )
        loads = [load for load, _ in partition_balanced(sizes, num_bins)]
        assert sorted(loads) == sorted(filter(None, partitions[0]))
