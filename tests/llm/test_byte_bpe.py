"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.llm import queries, token_cache
from shortlist.llm.byte_bpe import ByteBpe, ArrowBpeCodec, read_ranks
from shortlist.llm.prefix_table import PrefixTable, Vocabulary
from shortlist.llm.split_pattern import SPLIT_PATTERN, compile_split_pattern
from shortlist.llm.token_cache import resolve_tokenizer_path
from tests.helpers import executed_plan, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab e'stlr1.\n\t\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000éà—漢🙂", max_size=40
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    return ArrowBpeCodec(ranks)


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, resolve_tokenizer_path(queries.RANKS_FILE))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_character_classes_match_tiktoken(kind, member):
    chars = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    class_encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    match_first_piece = compile_split_pattern().match
    class_chars = "".join(
        char for char in chars if match_first_piece(member + char).end() == 2
    )
    assert class_chars == class_encoding.decode(
        class_encoding.encode_ordinary("".join(chars))
    )


def test_characters_from_newer_unicode_versions_are_not_letters(codec, expected):
    texts = ["\u0558's", "\u1c89's", "a\U000323b0'll 1\U00011de0'd"]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_edit_matches_reencoding_edited_text(codec, expected, prefix, old, suffix, new):
    ids = pa.array([expected(prefix + old + suffix)], pa.list_(pa.int32()))
    assert codec.edit(ids, len(prefix), len(prefix + old), new).tolist() == expected(
        prefix + new + suffix
    )


def test_prefix_table_encodes_every_prefix(ranks, expected):
    word = "".join(
        random.Random(0).choices(["a", "aa", "the", "re", "ing", "oo"], k=200)
    )
    table = PrefixTable(Vocabulary(ranks))
    for end, letter in enumerate(word, 1):
        table.append(letter.encode())
        assert table.ids() == expected(word[:end])


def test_appending_byte_can_undo_merge():
    table = PrefixTable(Vocabulary(BYTE_RANKS | {b"bc": 256, b"ab": 257}))
    table.append(b"ab")
    assert table.ids() == [257]
    table.append(b"c")
    assert table.ids() == [ord("a"), 256]


@pytest.mark.parametrize("broken", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_vocabulary_rejects_invalid_merge_ranks(broken):
    with pytest.raises(ValueError):
        Vocabulary(broken)


def test_encoding_matches_tiktoken_with_other_vocabulary_and_full_cache(monkeypatch):
    monkeypatch.setattr(token_cache, "_MOST_CACHED_CHUNKS", 50)
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    codec = ArrowBpeCodec(ranks)
    expected = make_reference_encoder(ranks)
    for text in [*EDGE_CASE_TEXTS[1:-1], *map(prose, range(20))]:
        assert codec.encode(pa.array([text])).to_pylist() == [expected(text)]


def test_edge_case_rows_round_trip_without_shuffle(spark, bpe, expected):
    df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "ids", "DECODED"
    )
    result = bpe.with_round_trip(df).select("doc_id", "ids", "decoded", "_result")
    assert collect_rows(result) == [
        (doc_id, expected(text or ""), (text or "").encode(), "theirs")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert "Exchange" not in executed_plan(result)
    assert bpe.with_round_trip(create_documents_df(spark, [])).count() == 0


def test_encodes_edits_and_decodes_columns(spark, bpe, expected):
    df = create_df(
        spark, "text string, more string", [("né under", "stand"), (None, None)]
    )
    encoded_df = df.coalesce(1).withColumn("ids", bpe.encode("text"))
    edit_cols = bpe.append("ids", "more"), bpe.edit("ids", F.lit(-5), F.lit(2), "more")
    assert collect_rows(encoded_df.select(bpe.decode("ids"), *edit_cols)) == [
        (b"", [], []),
        ("né under".encode(), expected("né understand"), expected("stand under")),
    ]


def test_decode_skips_null_and_unknown_ids(codec, expected):
    id_lists = pa.array(
        [None, [-1, None, *expected("hi"), 10**6]], pa.list_(pa.int32())
    )
    assert codec.decode(id_lists).to_pylist() == [b"", b"hi"]


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, sample_dir, expected):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(expected(text)),
            sha256_hex(" ".join(map(str, expected(text)))),
            sha256_hex(text),
        )
        for doc_id, text in documents
    ]
