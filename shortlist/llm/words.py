"""Vectorized word splitting and hashing that avoids creating a Python object for each word."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shortlist.llm.tasks import unflatten_bytes, flatten_bytes


def build_byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a lookup table that classifies bytes as separator (0), regular (1) or punctuation (2)."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in punctuation else 1
        for b in range(256)
    )


WHITESPACE_SPLIT_TABLE = build_byte_classes(string.whitespace)
DROP_PUNCTUATION_TABLE = build_byte_classes(string.whitespace + string.punctuation)
SPLIT_PUNCTUATION_TABLE = build_byte_classes(string.whitespace, string.punctuation)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def split_words(texts: pa.Array, class_table: bytes) -> TokenizedTexts:
    """Split texts into words, each a maximal run of non-separator bytes of the same class."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    in_word = byte_classes != 0
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    is_word_start = is_boundary[:-1] & in_word
    word_bytes = np.frombuffer(data, np.uint8)[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = words.view(pa.string()).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array, stem_lengths: Sequence[int] = ()) -> list[np.ndarray]:
    """Return 64-bit hashes of the full words, then of their byte prefixes for each stem length."""
    data, offsets = flatten_bytes(words)
    starts, ends = offsets[:-1], offsets[1:]
    positions = np.arange(len(data)) - np.repeat(starts, ends - starts)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    byte_hashes = splitmix64(
        (positions * 256 + np.frombuffer(data, np.uint8)).astype(np.uint64)
    )
    np.cumsum(byte_hashes, out=prefix_sums[1:])
    stops = [ends, *(np.minimum(starts + length, ends) for length in stem_lengths)]
    return [
        splitmix64(prefix_sums[stop] - prefix_sums[starts] + np.uint64(salt))
        for salt, stop in enumerate(stops)
    ]
