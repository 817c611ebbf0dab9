"""Cache tokenizer output so that each distinct word is tokenized once.

Byte-level BPE tokenizers pre-tokenize text with ``SPLIT_PATTERN`` and never merge across matches.
Some positions are match boundaries regardless of context. The *chunks* between those positions can
be tokenized independently, and in natural text nearly all of them are cache hits.

Token ids are passed around *packed*: as little-endian unsigned 32-bit integers in a byte string.
"""

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from shortlist.llm.tasks import as_list, unflatten_bytes, flatten_bytes

PACKED_ID = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
# Together these limits cap the cache at about 50 MB.
_MOST_CACHED_CHUNKS = 340_000
_LONGEST_CACHED_CHUNK = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def guaranteed_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the positions, 0 to ``len(data)``, where a pattern match must end.

    These are both ends of the data, any position where an ASCII letter is followed by an ASCII
    non-letter, and the start of a whitespace run. Each position depends only on the two bytes
    before it and the one after it.
    """

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(b in members for b in range(256))), bool
        )

    is_letter = byte_mask(string.ascii_letters.encode())
    is_space = byte_mask(string.whitespace.encode())
    is_ascii = np.frombuffer(data, np.uint8) < 128
    may_end_space = is_space.copy()
    may_end_space[1:] |= byte_mask(_WIDE_SPACE_BYTES)[:-1] & ~is_ascii[1:]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
        | is_space[1:] & ~may_end_space[:-1]
    )
    return is_boundary


class ChunkCache:
    """Caching tokenizer that calls ``encode_chunks`` for packed ids only on cache misses."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = guaranteed_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = unflatten_bytes(data, boundaries).dictionary_encode()
        packed = pa.array(self._look_up(as_list(chunks.dictionary)), pa.binary())
        ids, chunk_offsets = flatten_bytes(packed.take(chunks.indices))
        return unflatten_bytes(ids, chunk_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        # Frequent chunks tend to be cached first, so evict the newest entries (LIFO).
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - _MOST_CACHED_CHUNKS)
        ):
            cache.popitem()
        uncached = [chunks[i] for i in miss_indices]
        for i, chunk, ids in zip(
            miss_indices, uncached, self._encode_chunks(uncached), strict=True
        ):
            results[i] = ids
            if len(chunk) <= _LONGEST_CACHED_CHUNK:
                cache[chunk] = ids
        return results
