"""Exact full-text statistics, used to fit and apply quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shortlist.llm.columns import with_struct_fields
from shortlist.llm.tasks import as_list, sizes_to_offsets, flatten_bytes, apply_text_udf
from shortlist.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    splitmix64,
    split_words,
)

REPEAT_WINDOW = 8

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each text, replacing existing columns with the same names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_doubled_words`` counts words equal to the previous word. ``n_repeat_words`` counts words in
    an 8-gram that occurs more than once in the text. Blank lines are ignored, and ``n_dup_lines``
    counts lines that duplicate an earlier one. Only ASCII capitals and digits are counted. All
    counts are 0 for a null or empty text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(documents, apply_text_udf(_compute_counts, text, schema))


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    text_indices = words.owners()
    # Composite key of text index and word code, so words never match across texts.
    word_keys = text_indices.astype(np.int64) << 32 | words.codes
    n_lines, n_distinct_lines = np.array(
        list(map(_count_lines, as_list(texts.cast(pa.binary()))))
    ).T
    counts = {
        "n_words": words.counts,
        "word_chars": words.totals(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_doubled_words": words.totals(np.diff(word_keys, prepend=-1) == 0),
        "n_repeat_words": words.totals(_in_repeated_window(words, text_indices)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }
    word_bytes, word_offsets = flatten_bytes(words.distinct)
    for name, characters in _COUNTED_CHARACTERS.items():
        char_mask = word_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        per_word = np.diff(
            sizes_to_offsets(np.frombuffer(char_mask, np.uint8))[word_offsets]
        )
        counts[name] = words.totals(per_word[words.codes])
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(set(lines))


def _in_repeated_window(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in windows that repeat within their text.

    Candidates are found by hash, then compared exactly to rule out collisions.
    """
    mask = np.zeros(len(text_indices), bool)
    n_windows = len(text_indices) - REPEAT_WINDOW + 1
    if n_windows < 2:
        return mask
    shifted = [words.codes[shift : shift + n_windows] for shift in range(REPEAT_WINDOW)]
    hashes = splitmix64(text_indices[:n_windows].astype(np.uint64))
    for codes in shifted:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes.astype(np.uint64)
    starts = np.flatnonzero(
        _is_repeated(pa.array(hashes))
        & (text_indices[:n_windows] == text_indices[-n_windows:])
    )
    windows = np.column_stack(
        [text_indices[starts], *(codes[starts] for codes in shifted)]
    )
    window_type = pa.binary(windows.shape[1] * windows.itemsize)
    window_keys = pa.Array.from_buffers(
        window_type, len(starts), [None, pa.py_buffer(windows)]
    )
    starts = starts[_is_repeated(window_keys)]
    for shift in range(REPEAT_WINDOW):
        mask[starts + shift] = True
    return mask


def _is_repeated(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
