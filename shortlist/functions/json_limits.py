"""String operations for valid JSON that exceeds the limits of Spark's parser.

Spark's parser is recursive and fails at 1,000 nesting levels, field names of 50,000 characters and
numbers of 1,000 digits. These functions avoid recursion by tokenizing with regular expressions and
deriving each token's depth from a running bracket count. They are intended only as a fallback for
the few rows that the parser rejects.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.functions.arrays import evaluate_once, cumulative_sums

MAX_NAME_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1000
MAX_NESTING_DEPTH = 100

# Each bracket becomes a token, using a few hundred bytes of memory while its row is processed.
_MAX_BRACKETS = 2_000_000
_NAME_PREFIX_LENGTH = 64

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_CHAR_PATTERN = r"[-+.\deE]"
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
# Matches each long field name, string or number as one token, and each span between them as another.
_TOKEN_LENGTH_PATTERN = (
    rf'(?s)(?:[^-+.\deE"]++|{_NUMBER_CHAR_PATTERN}{{1,{MAX_NUMBER_LENGTH}}}+(?!{_NUMBER_CHAR_PATTERN})'
    rf'|"(?:[^"\\]|\\.){{0,{MAX_NAME_LENGTH // 2}}}+")++|{_NUMBER_CHAR_PATTERN}++|{_STRING_PATTERN}(?:[ \t\r\n]*+:)?|.+'
)
_BETWEEN_BRACKETS_PATTERN = rf'(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'
_NEXT_NAME_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})\s*+:'
)
# These control characters cannot appear unescaped in valid JSON, so they are safe delimiters.
_BEFORE_NAME, _AFTER_NAME = "\x01", "\x02"


def truncate_long_tokens(text: Column) -> Column:
    """Truncate oversized field names and numbers. The result is valid JSON iff ``text`` is.

    An oversized name becomes its prefix plus the SHA-256 of the full name, so distinct names stay
    distinct. An oversized number becomes the nearest double, matching how Spark handles numbers
    with more than 38 digits.
    """

    def truncate_name(name: Column) -> Column:
        truncated = F.concat(
            F.left(name, F.lit(_NAME_PREFIX_LENGTH)), F.lit("#"), F.sha2(name, 256)
        )
        return quote_json_string(
            F.when(F.octet_length(name) > MAX_NAME_LENGTH, truncated).otherwise(name)
        )

    def truncate_token(token: Column) -> Column:
        name = evaluate_once(
            _unquote_json_string(F.rtrim(token, F.lit(":"))), truncate_name
        )
        number = F.replace(
            token.cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return (
            F.when(
                token.rlike(rf"\A{_STRING_PATTERN}\s*+:\z"), F.concat(name, F.lit(":"))
            )
            .when(token.rlike(_NUMBER_PATTERN), number)
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_LENGTH_PATTERN), 0)
    return F.array_join(F.transform(tokens, truncate_token), "", null_replacement="?")


def limit_nesting_depth(json_str: Column) -> Column:
    """Convert values nested deeper than ``MAX_NESTING_DEPTH`` in valid JSON to JSON strings.

    Returns null if the input has more than ``_MAX_BRACKETS`` brackets.
    """

    def stringify_deep_token(token: Column, depth: Column) -> Column:
        is_boundary = depth == MAX_NESTING_DEPTH + 1
        escaped = F.regexp_replace(
            F.translate(token, "\t\r\n", "   "), r'["\\]', r"\\$0"
        )
        return (
            F.when(depth <= MAX_NESTING_DEPTH, token)
            .when(is_boundary & _is_open_bracket(token), F.concat(F.lit('"'), token))
            .when(is_boundary & _is_close_bracket(token), F.concat(token, F.lit('"')))
            .otherwise(escaped)
        )

    return _rewrite_tokens(json_str, stringify_deep_token)


def split_object_members(json_str: Column) -> Column:
    """Split a valid JSON object into an ordered array of ``name`` and raw ``json`` structs.

    Returns null if the input has more than ``_MAX_BRACKETS`` brackets.
    """

    def delimit_names(token: Column, depth: Column) -> Column:
        delimited = F.regexp_replace(
            token, _NEXT_NAME_PATTERN, f"$1{_BEFORE_NAME}$2{_AFTER_NAME}"
        )
        return (
            F.when(depth > 1, token)
            .when(_is_close_bracket(token), "")
            .otherwise(delimited)
        )

    def parse_member(text: Column) -> Column:
        name = _unquote_json_string(F.substring_index(text, _AFTER_NAME, 1))
        value = F.btrim(F.substring_index(text, _AFTER_NAME, -1), F.lit(", \t\r\n"))
        return F.struct(name.alias("name"), value.alias("json"))

    parts = F.split(_rewrite_tokens(json_str, delimit_names), _BEFORE_NAME)
    return F.transform(F.filter(parts, lambda _, i: i > 0), parse_member)


def quote_json_string(text: Column | str) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _unquote_json_string(quoted: Column) -> Column:
    json_array = F.concat(F.lit("["), quoted, F.lit("]"))
    return F.get(
        F.from_json(json_array, "array<string>", {"maxStringLen": str(2**31 - 1)}), 0
    )


def _rewrite_tokens(
    json_str: Column, rewrite_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each token with ``rewrite_fn(token, depth)``. Brackets share their contents' depth."""

    def rewrite_and_join(tokens: Column) -> Column:
        depth_deltas = F.transform(
            tokens,
            lambda t: _is_open_bracket(t).cast("int")
            - _is_close_bracket(t).cast("int"),
        )
        rewritten = F.zip_with(
            tokens,
            cumulative_sums(depth_deltas),
            lambda token, depth: rewrite_fn(
                token, depth + _is_close_bracket(token).cast("int")
            ),
        )
        return F.array_join(rewritten, "")

    bracket_count = F.octet_length(
        F.regexp_replace(json_str, _BETWEEN_BRACKETS_PATTERN, "")
    )
    tokens = F.regexp_extract_all(json_str, F.lit(f"{_BETWEEN_BRACKETS_PATTERN}|."), 0)
    return F.when(
        bracket_count <= _MAX_BRACKETS, evaluate_once(tokens, rewrite_and_join)
    )


def _is_open_bracket(token: Column) -> Column:
    return token.isin("[", "{")


def _is_close_bracket(token: Column) -> Column:
    return token.isin("]", "}")
