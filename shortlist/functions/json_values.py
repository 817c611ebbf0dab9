"""Strict JSON parsing on Spark's variant type.

Objects are represented as ``map<string, variant>``. This preserves distinctions that ``from_json``
loses: a missing field is SQL NULL while a JSON null is a variant, and numbers never become strings.

Spark stops parsing after the first value and would accept ``{} junk``. The input is therefore
wrapped in an array and followed by a *sentinel*: its own hash, which it cannot contain.

Input that the parser rejects is retried through :mod:`json_limits` in the same pass. Valid JSON is
thus parsed regardless of nesting depth or key length, and only malformed JSON yields null.
"""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions import json_limits
from shortlist.functions.arrays import evaluate_once

JSON_OBJECT_TYPE = "map<string, variant>"
SENTINEL_FIELD = "_seal"

_UNLIMITED = str(2**31 - 1)
# Options that make `from_json` reject non-standard JSON and accept strings of any length.
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": str(json_limits.MAX_NUMBER_LENGTH),
}
# Skipping a value validates it in linear time and without recursion, so no limits are needed.
_SKIP_OPTIONS = _STRICT_OPTIONS | {
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}


def with_json_object(
    rows: DataFrame, text: str, output_col: str, key: str | None = None
) -> DataFrame:
    """Parse column ``text`` into ``output_col``, which is null unless the input is a JSON object.

    For duplicate keys the last value wins; see :func:`allow_duplicate_keys`. Malformed input never
    raises. A valid object over Spark's 128 MiB limit raises an error that reports the row's
    ``key``. Without a key it also yields null; :func:`is_object` distinguishes the two cases.
    """
    allow_duplicate_keys(rows)
    # Filters are not pushed through a generator, so downstream filters do not re-parse the JSON.
    return rows.withColumn(
        output_col, F.explode(F.array(_parse_json_object(text, key)))
    )


@functools.cache
def projected(text: str, struct_type: str) -> Column:
    """Apply :func:`parse_object_with_sentinel` to a column, with a fallback for parser limits."""
    return _parse_with_fallback(
        F.col(text), lambda json: parse_object_with_sentinel(json, struct_type)
    )


@functools.cache
def members_as_text(text: str) -> Column:
    """Return each member's ``name`` and ``json``, including duplicates; null for non-objects."""
    parsed = F.transform(
        F.map_entries(parse_object_with_sentinel(F.col(text), JSON_OBJECT_TYPE)),
        lambda entry: F.struct(
            entry["key"].alias("name"), F.to_json(entry["value"]).alias("json")
        ),
    )
    return F.coalesce(parsed, members_as_written(text))


@functools.cache
def members_as_written(text: str) -> Column:
    """Like :func:`members_as_text`, but slower, and preserves key order in nested objects."""
    return F.when(is_object(text), json_limits.split_object_members(F.col(text)))


@functools.cache
def is_object(text: str) -> Column:
    """Check whether a column holds exactly one valid JSON object, of any size. Never null."""
    return evaluate_once(
        json_limits.truncate_long_tokens(F.col(text)), _is_skippable_object
    )


def is_large_json_object(text: str) -> Column:
    """Like :func:`is_object` with a larger plan, but skips rewriting input within parser limits."""
    return _is_skippable_object(F.col(text)) | is_object(text)


def parse_object_with_sentinel(
    text: Column, object_type: str, options: Mapping[str, str] = _STRICT_OPTIONS
) -> Column:
    """Parse a JSON object as a map, or a struct with a string ``SENTINEL_FIELD``; otherwise null.

    A struct skips fields outside its schema, which is much faster than building a variant.
    A map preserves duplicate keys, in order.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )

    def unwrap(objects: Column) -> Column:
        return F.when(
            F.get(objects, 1)[SENTINEL_FIELD].cast("string") == sentinel,
            F.get(objects, 0),
        )

    return evaluate_once(F.from_json(wrapped, f"array<{object_type}>", options), unwrap)


def allow_duplicate_keys(rows: DataFrame) -> None:
    """Configure the session of ``rows`` to keep the last duplicate JSON key instead of failing.

    Tasks read the setting at execution time, so it must stay set. ``build_session`` already
    enables it; this is for sessions created elsewhere.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map, or return null for any other value."""
    return value.try_cast(JSON_OBJECT_TYPE)


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants, or return null for any other value."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast a JSON value to a string; null if it is missing or JSON null."""
    return value.try_cast("string")


def as_text_or_blank(value: Column) -> Column:
    """Cast a JSON value to a string; '' if it is missing, but null if it is JSON null."""
    return F.when(value.isNull(), "").otherwise(as_text(value))


def is_string(value: Column) -> Column:
    """Check whether a value is present and a JSON string. Never null."""
    # Inferring the schema of an array or object would recurse through all of it.
    is_scalar = as_list(value).isNull() & as_object(value).isNull()
    return is_scalar & F.schema_of_variant(value).eqNullSafe("STRING")


@functools.cache
def _parse_json_object(text: str, key: str | None) -> Column:
    if key is None:
        return _parse_with_fallback(F.col(text), _parse_variant_map)
    error_message = F.concat_ws(" ", F.lit(f"JSON too large to read at {key}"), key)
    return _parse_with_fallback(
        F.col(text), _parse_variant_map, F.raise_error(error_message)
    )


def _parse_with_fallback(
    text: Column, parse: Callable[[Column], Column], *on_too_large: Column
) -> Column:
    """Apply ``parse``; if that fails on a valid object, rewrite it to fit the limits and retry."""

    def retry(truncated: Column) -> Column:
        depth_limited = evaluate_once(json_limits.limit_nesting_depth(truncated), parse)
        return F.when(
            _is_skippable_object(truncated), F.coalesce(depth_limited, *on_too_large)
        )

    may_exceed_limit = F.octet_length(text) > json_limits.MAX_NUMBER_LENGTH
    fallback = F.when(
        may_exceed_limit, evaluate_once(json_limits.truncate_long_tokens(text), retry)
    )
    return F.coalesce(parse(text), fallback)


def _parse_variant_map(text: Column) -> Column:
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(parsed, "$[0]", JSON_OBJECT_TYPE)
        )

    return evaluate_once(F.from_json(wrapped, "variant", _STRICT_OPTIONS), unwrap)


def _is_skippable_object(text: Column) -> Column:
    return parse_object_with_sentinel(
        text, f"struct<{SENTINEL_FIELD}: string>", _SKIP_OPTIONS
    ).isNotNull()
