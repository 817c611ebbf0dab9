"""Pack tokenized documents into training sequences of nearly equal length.

Each document is split into full windows and a remaining tail. Tails are buffered in pools, and each
pool is bin-packed into windows with Karmarkar-Karp differencing. A pool of a thousand tails already
keeps padding well under one percent, so each task packs its own partition. This avoids a shuffle
and any skew from a large source or duplicate group.
"""

import itertools
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shortlist.llm.columns import sanitize_text
from shortlist.llm.differencing import pack_windows
from shortlist.llm.tasks import WorkerSingleton, as_list, unflatten_bytes, iter_slices
from shortlist.llm.token_cache import PACKED_ID, ChunkCache

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "packed_ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
# Sequence ids store the partition id above this many bits, like monotonically_increasing_id.
_SEQUENCE_BITS = 33
_SEQUENCES_PER_BATCH = 1024
_CHUNKS_PER_CALL = 1000


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    packed_ids: bytes
    doc_tokens: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    longest_tail: int | None = None,
    pool_size: int = 1000,
) -> DataFrame:
    """Tokenize each document's ``text``, append ``end_id``, and pack the token ids into sequences.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ids as ``packed_ids`` (little-endian 32-bit integers), and its
    ``offset`` in the sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Tails longer than ``longest_tail`` tokens are split further. The default, half a window, leaves
    about 0.3% padding; a full window never splits a document that fits in one, and leaves about 2%.

    Null or empty text yields only ``end_id``, and special tokens are encoded as ordinary text. Each
    row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    Long texts span as many sequences as needed, and empty input returns no rows.
    Rows are sorted within each partition, so task retries produce the same sequences.
    """
    longest_tail = max(window // 2, 1) if longest_tail is None else longest_tail
    if not 1 <= longest_tail <= window:
        raise ValueError("longest_tail must lie between 1 and the window length")
    description = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = WorkerSingleton(documents.sparkSession, cached_tokenizer, description)
    packed_end_id = struct.pack("<I", end_id)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                packed = as_list(tokenizer.get().encode(batch["text"][row_slice]))
                for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), packed):
                    yield doc_id, ids + packed_end_id

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(tokenize_batches(batches), window, longest_tail)
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        sequences = enumerate(_pack_sequences(pieces, window, pool_size), first_id)
        return map(_to_record_batch, itertools.batched(sequences, _SEQUENCES_PER_BATCH))

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def build_training_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``length`` and padded ``packed_ids``."""
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "packed_ids")))[
        "packed_ids"
    ]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, window * PACKED_ID.itemsize, F.lit(struct.pack("<I", pad_id))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), padded.alias("packed_ids")
    )


def cached_tokenizer(description: str) -> ChunkCache:
    """Load a byte-level BPE tokenizer from its JSON description and wrap it in a chunk cache."""
    tokenizer = Tokenizer.from_str(description)
    splitter = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not is_supported
        or tokenizer.normalizer is not None
        or not all(token.special for token in added_tokens)
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer that only applies the split pattern"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_chunks(chunks: list[bytes]) -> Iterator[bytes]:
        for batch in itertools.batched(chunks, _CHUNKS_PER_CALL):
            words = [chunk.decode() for chunk in batch]
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, PACKED_ID)
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield from as_list(unflatten_bytes(ids, offsets * PACKED_ID.itemsize))

    return ChunkCache(encode_chunks)


def _split_documents(
    documents: Iterable[tuple[int | None, bytes]], window: int, longest_tail: int
) -> Iterator[_Piece]:
    width = PACKED_ID.itemsize
    for doc_id, packed in documents:
        start, total = 0, len(packed) // width
        while start < total:
            end = start + (
                window if total - start >= window else min(total - start, longest_tail)
            )
            yield _Piece(
                doc_id, start, end - start, packed[start * width : end * width], total
            )
            start = end


def _pack_sequences(
    pieces: Iterable[_Piece], window: int, pool_size: int
) -> Iterator[list[_Piece]]:
    def pack_pool(pool: list[_Piece]) -> Iterator[list[_Piece]]:
        # Emit pairs of half windows first: they fit exactly and would only degrade differencing.
        pool.sort(key=lambda piece: piece.length)
        while len(pool) > 1 and pool[-1].length + pool[-2].length == window:
            yield [pool.pop(), pool.pop()]
        for indices in pack_windows([piece.length for piece in pool], window):
            yield [pool[index] for index in indices]

    tails = []
    for piece in pieces:
        if piece.length == window:
            yield [piece]
            continue
        tails.append(piece)
        if len(tails) >= pool_size:
            yield from pack_pool(tails)
            tails = []
    yield from pack_pool(tails)


def _to_record_batch(sequences: Sequence[tuple[int, list[_Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
        rows += [
            (*piece, sequence_id, offset) for piece, offset in zip(pieces, offsets)
        ]
    return pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
