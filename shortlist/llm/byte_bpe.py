"""Encode text as byte-level BPE token ids, decode them, and edit them without a full re-encode.

All three are projections: they need no shuffle and return one result per row, including duplicate
rows. Empty input produces empty output.
"""

import base64
import re
import struct
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.columns import sanitize_text, with_struct_fields
from shortlist.llm.prefix_table import PrefixTable, Vocabulary
from shortlist.llm.split_pattern import compile_split_pattern
from shortlist.llm.tasks import (
    WorkerSingleton,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    iter_slices,
)
from shortlist.llm.token_cache import PACKED_ID, ChunkCache, guaranteed_boundaries


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, in which each line holds a base64-encoded token and its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class ByteBpe:
    """Column functions for the BPE vocabulary in a rank file. Only the driver reads the file.

    Each match of the split pattern is encoded separately, and there are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        self._codec = WorkerSingleton(spark, ArrowBpeCodec, read_ranks(ranks_path))

    def encode(self, text: str) -> Column:
        """Encode text as token ids, without truncation. Null or empty text gives an empty array."""
        codec = self._codec
        return apply_text_udf(
            lambda texts: codec.get().encode(texts), text, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null arrays and null or unknown ids decode to empty bytes."""
        codec = self._codec

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for batch_slice in iter_slices(id_lists):
                    yield codec.get().decode(id_lists[batch_slice])

        return decode(ids)

    def with_round_trip(self, documents_df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace each text's ``ids`` and their ``decoded`` bytes in a single UDF pass."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.get().decode(ids)], ["ids", "decoded"]
            )

        round_trip = apply_text_udf(
            encode_and_decode, text, "ids array<int>, decoded binary"
        )
        return with_struct_fields(documents_df, round_trip)

    def edit(self, ids: str, start: Column, end: Column, replacement: str) -> Column:
        """Return the token ids after replacing code points ``[start, end)`` with ``replacement``.

        The result equals encoding the edited text, but only words next to the edit are re-encoded.
        Offsets are 0-based and clamped to the text; a null offset means the end of the text.
        """
        codec = self._codec

        @F.arrow_udf("array<int>")
        def edit(
            id_lists: pa.Array, starts: pa.Array, ends: pa.Array, texts: pa.Array
        ) -> pa.Array:
            edits = zip(starts.to_pylist(), ends.to_pylist(), texts.to_pylist())
            edited = [
                codec.get().edit(id_lists[i : i + 1], *change)
                for i, change in enumerate(edits)
            ]
            return pa.array(edited, pa.list_(pa.int32()))

        return edit(
            ids, start.cast("long"), end.cast("long"), sanitize_text(replacement)
        )

    def append(self, ids: str, text: str) -> Column:
        """Return the token ids after appending ``text``. Trailing tokens may merge with it."""
        return self.edit(ids, F.lit(None), F.lit(None), text)


class ArrowBpeCodec:
    """Executor-side implementation of ``ByteBpe`` that operates on Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        vocabulary = Vocabulary(ranks)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
        self._lengths = np.array([*vocabulary.lengths, 0])
        self._cache = ChunkCache(
            partial(_encode_chunks, compile_split_pattern(), PrefixTable(vocabulary))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed, offsets = flatten_bytes(self._cache.encode(texts))
        ids = np.frombuffer(packed, PACKED_ID).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets // PACKED_ID.itemsize, pa.int32()), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        data, token_offsets = flatten_bytes(self._tokens.take(self._flat_ids(id_lists)))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return unflatten_bytes(data, token_offsets[sizes_to_offsets(counts)])

    def edit(
        self, row: pa.ListArray, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray:
        """Apply an edit to a single-row array and return its token ids; see ``ByteBpe.edit``."""
        ids = self._flat_ids(row)
        data = self.decode(row)[0].as_py()
        ids = ids[self._lengths[ids] > 0]
        char_offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
        )
        start_byte, end_byte = (
            len(data) if index is None else char_offsets.take(index, mode="clip")
            for index in (start, end)
        )
        end_byte = max(start_byte, end_byte)
        # A boundary stays valid if the two bytes before it and the one after it are not edited.
        boundaries = np.flatnonzero(guaranteed_boundaries(data))
        left = boundaries[boundaries < start_byte].max(initial=0)
        right = boundaries[boundaries >= end_byte + 2].min(initial=len(data))
        window = (
            data[left:start_byte] + replacement.encode() + data[end_byte:right]
        ).decode(errors="replace")
        prefix_end, suffix_start = np.searchsorted(
            sizes_to_offsets(self._lengths[ids]), [left, right]
        )
        window_ids = self.encode(pa.array([window])).flatten().to_numpy()
        return np.concatenate([ids[:prefix_end], window_ids, ids[suffix_start:]])

    def _flat_ids(self, id_lists: pa.ListArray) -> np.ndarray:
        """Flatten the id lists, replacing null or unknown ids with the id of the empty token."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        return np.where(
            (ids >= 0) & (ids < empty_token_id), ids, empty_token_id
        ).astype(np.int32)


def _encode_chunks(
    pattern: re.Pattern, table: PrefixTable, chunks: list[bytes]
) -> list[bytes]:
    """Encode chunks in sorted order, so that each reuses most of the previous prefix table."""
    packed_by_chunk = {}
    for chunk in sorted(chunks):
        ids = []
        for piece in pattern.findall(chunk.decode()):
            table.rewrite(piece.encode())
            ids += table.ids()
        packed_by_chunk[chunk] = struct.pack(f"<{len(ids)}I", *ids)
    return [packed_by_chunk[chunk] for chunk in chunks]
