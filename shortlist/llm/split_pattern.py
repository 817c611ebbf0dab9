"""Pre-tokenization regex for byte-level BPE, pinned to Unicode 16.0.

Which characters count as letters or numbers depends on the regex engine's Unicode version. The
tokenizer libraries use 16.0, so the character classes are expanded explicitly for that version,
which keeps token ids stable across package upgrades.
"""

import itertools
import re
import unicodedata

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers added in Unicode 15.1 and 16.0. Python 3.14+ includes all of them.
_RECENT_UNICODE_RANGES = {
    "L": """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
        11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
        16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# Higher planes contain no letters or numbers.
_END_OF_FOURTH_PLANE = 0x40000


def compile_split_pattern() -> re.Pattern[str]:
    """Compile ``SPLIT_PATTERN`` with its character classes expanded. This is relatively slow."""
    letters = _category_ranges("L")
    numbers = _category_ranges("N")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_WHITESPACE_CHARS}{letters}{numbers}]+"
        f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


def _category_ranges(category: str) -> str:
    """Return the regex character class ranges for a major Unicode general category."""

    def in_category(char: str) -> bool:
        return unicodedata.category(char)[0] == category

    ranges = [
        [chr(int(code, 16)) for code in span.split("-")]
        for span in _RECENT_UNICODE_RANGES[category].split()
    ]
    for is_match, run in itertools.groupby(
        map(chr, range(_END_OF_FOURTH_PLANE)), in_category
    ):
        if is_match:
            chars = "".join(run)
            ranges.append([chars[0], chars[-1]])
    return "".join(map("-".join, ranges))
