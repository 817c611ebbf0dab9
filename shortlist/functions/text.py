"""Text concatenation, normalization and tokenization."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal, evaluate_once

# A token is a run of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Unicode whitespace, plus the four ASCII separator control characters.
WHITE_SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def join_texts(texts: Iterable[Column | str]) -> Column:
    """Concatenate texts with single spaces. A null is treated as '' and keeps its separator."""
    return F.array_join(F.array(*texts), " ", null_replacement="")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE_PATTERN, " "))


def tokens(lowercase_text: Column | str) -> Column:
    """Tokenize lowercase text, preserving order and duplicates."""
    return F.regexp_extract_all(lowercase_text, F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from an array. Unlike ``array_except``, this preserves duplicates."""
    if not stop_words:
        return words
    return F.filter(words, lambda word: ~word.isin(*stop_words))


def skill_positions(lowercase_text: Column | str, skills: Sequence[str]) -> Column:
    """Return the ascending 0-based indices of the ``skills`` found in a lowercase text.

    Skills are matched as substrings: "javascript" matches both java and javascript.
    """
    skills_array = array_literal(skills, "string")

    def find_positions(text: Column) -> Column:
        return F.transform(
            skills_array, lambda skill, position: F.when(text.contains(skill), position)
        )

    return F.array_compact(evaluate_once(lowercase_text, find_positions))
