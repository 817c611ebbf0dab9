"""Many-to-one joins that handle heavily skewed join keys.

Lookup joins add no broadcast hint: Spark broadcasts the lookup table only if its estimated size is
small enough. The estimate is based on compressed file sizes and column types, and is far too low
for data parsed from JSON. Wrap such tables in :func:`force_shuffle_join` or
:func:`broadcast_or_shuffle`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal
from shortlist.functions.text import or_blank
from shortlist.operators.skew import find_hot_keys
from shortlist.session import repartition_small_input

_MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow table if its known maximum row count is small, else let Spark decide."""
    return F.broadcast(rows) if max_row_count <= _MAX_BROADCAST_ROWS else rows


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast via the driver, whatever the size estimate."""
    return rows.hint("merge")


def broadcast_or_shuffle(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow table if ``count`` is small, else apply :func:`force_shuffle_join`."""
    return (
        F.broadcast(rows) if count <= _MAX_BROADCAST_ROWS else force_shuffle_join(rows)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``keys``. The join is null-safe.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case when ``lookup`` was just aggregated by the same keys. Joining on
    a struct of the keys forces a separate shuffle for that side.
    """
    keyed_lookup = lookup.withColumn("_key", F.struct(*keys)).drop(*keys)
    return rows.join(keyed_lookup, F.struct(*keys) == F.col("_key"), how).drop("_key")


def salted_lookup_join(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    row_key: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join several lookup tables, salting hot keys. ``lookups`` maps each join key to its table.

    Rows with a hot key are spread over as many tasks as needed by a hash of ``row_key``, and only
    the lookup rows of hot keys are replicated. ``rows`` is sampled first, so it should be
    materialized.
    """
    for key, salt_counts in find_hot_keys(rows, list(lookups)).items():
        if not salt_counts:
            rows = lookup_join(rows, lookups[key], key, how=how)
            continue
        salt_count_by_hash = F.map_from_arrays(
            array_literal(salt_counts, "bigint"),
            array_literal(salt_counts.values(), "bigint"),
        )
        num_salts = F.when(
            F.xxhash64(key).isin(*salt_counts), salt_count_by_hash[F.xxhash64(key)]
        ).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*row_key), num_salts))
        replicated = lookups[key].withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        rows = lookup_join(salted, replicated, key, "_salt", how=how).drop("_salt")
    return rows


def derive_per_distinct_value(
    rows: DataFrame,
    derivations: Mapping[str, Callable[[DataFrame], DataFrame]],
    row_key: str,
) -> DataFrame:
    """Replace long text columns with derived columns, computed once per distinct text.

    The same CV or job description recurs in many rows, and analysing a text costs far more than
    shuffling it. Each function receives a DataFrame of its column's distinct values, with null
    treated as '', and adds columns to it. Results are joined back on a digest, so ``rows`` is
    shuffled without its texts.
    """
    lookups = {}
    for column, derive in derivations.items():
        distinct_values = repartition_small_input(
            rows.select(or_blank(column).alias(column)).distinct()
        )
        lookups[column] = derive(distinct_values).withColumn(
            column, text_digest(column)
        )
    hashed = rows.withColumns({column: text_digest(column) for column in derivations})
    return salted_lookup_join(hashed, lookups, [row_key]).drop(*derivations)


def text_digest(column: str) -> Column:
    """Return a text's SHA-256 digest for use as a compact join key, treating null as ''."""
    return F.unhex(F.sha2(or_blank(column), 256))
