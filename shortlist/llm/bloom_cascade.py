"""Exact set membership without a join, using a Bloom filter cascade built from Spark expressions.

The first filter holds the listed keys. The second holds the false positives of the first, the third
holds the listed keys that are false positives of the second, and so on until a filter has none
(Larisch et al., "CRLite", 2017). Lookups are exact for keys in the universe that the cascade was
built over, and the cascade takes about two bytes per listed key regardless of key length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.session import materialize, materialize_with_counts

_NUM_HASHES = 8
_BITS_PER_KEY = 16
# Size of the bitmap returned by `bitmap_construct_agg`.
_CHUNK_BYTES = 4096
# Minimum size even for a few keys, so that a very large universe yields almost no false positives.
_MIN_FILTER_BYTES = 128


@dataclass(frozen=True)
class _Level:
    number: int
    bitmap: bytes

    @classmethod
    def holding(cls, keys_df: DataFrame, number: int, num_bytes: int) -> "_Level":
        """Build a filter of ``num_bytes``. Tasks set bits in chunks that an aggregation merges."""
        chunk_bits = 8 * _CHUNK_BYTES
        bits_df = keys_df.select(
            F.explode(_bit_positions(F.col("key"), number, num_bytes)).alias("bit")
        )
        by_chunk = bits_df.groupBy(F.expr(f"bit div {chunk_bits}"))
        chunks = dict(
            by_chunk.agg(F.bitmap_construct_agg(F.col("bit") % chunk_bits)).collect()
        )
        num_chunks = math.ceil(num_bytes / _CHUNK_BYTES)
        empty_chunk = bytes(_CHUNK_BYTES)
        return cls(
            number,
            b"".join(chunks.get(i, empty_chunk) for i in range(num_chunks))[:num_bytes],
        )

    def admits(self, key: Column) -> Column:
        """Check whether the filter might contain a key, i.e. all of the key's bits are set."""
        bitmap = F.lit(self.bitmap)

        def is_set(bit: Column) -> Column:
            byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return F.forall(_bit_positions(key, self.number, len(self.bitmap)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between listed and unlisted keys."""

    levels: tuple[_Level, ...]

    @classmethod
    def build(
        cls,
        listed: DataFrame,
        universe_df: DataFrame,
        bits_per_key: float = _BITS_PER_KEY,
        max_bytes: int = 64 * 1024 * 1024,
    ) -> "BloomCascade":
        """Build a cascade that separates ``key`` values in ``listed`` from the rest of a universe.

        Either input may contain duplicates or be empty; null is never listed. The universe is
        scanned once, and only keys that pass the first filter are shuffled. The filters are
        embedded in query plans, so a list that needs more than ``max_bytes`` raises ``ValueError``.
        """
        included_df = materialize(listed.select("key").dropna().distinct())
        excluded_df = universe_df.select("key").dropna()
        levels = []
        remaining_bytes = max_bytes
        num_keys = included_df.count()
        while num_keys:
            num_bytes = max(math.ceil(num_keys * bits_per_key / 8), _MIN_FILTER_BYTES)
            if (remaining_bytes := remaining_bytes - num_bytes) < 0:
                raise ValueError(
                    f"The list does not fit a cascade of {max_bytes:,} bytes"
                )
            levels.append(_Level.holding(included_df, len(levels), num_bytes))
            false_positives_df = excluded_df.filter(levels[-1].admits(F.col("key")))
            if len(levels) == 1:
                false_positives_df = _distinct_keys_not_in(
                    false_positives_df, included_df
                )
            excluded_df = included_df
            included_df, (num_keys,) = materialize_with_counts(
                false_positives_df, F.col("key").isNotNull()
            )
        return cls(tuple(levels))

    @property
    def size(self) -> int:
        """The total size of all levels, in bytes."""
        return sum(len(level.bitmap) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is listed. The first level to reject it decides."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return key.isNotNull() & is_member


def _distinct_keys_not_in(keys_df: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``listed``. Partial aggregation handles skewed keys."""
    flagged_df = keys_df.withColumn("listed", F.lit(False)).union(
        listed.withColumn("listed", F.lit(True))
    )
    deduplicated_df = flagged_df.groupBy("key").agg(F.max("listed").alias("listed"))
    return deduplicated_df.filter(~F.col("listed")).select("key")


def _bit_positions(key: Column, level: int, num_bytes: int) -> Column:
    salts = range(level * _NUM_HASHES, (level + 1) * _NUM_HASHES)
    return F.array(
        *[F.pmod(F.xxhash64(F.lit(salt), key), 8 * num_bytes) for salt in salts]
    )
