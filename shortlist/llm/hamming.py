"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints are indexed by each of their segments. Two that are close overall must be very close in
at least one segment, so probing a small Hamming ball around each segment finds every match
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

A large cluster of near-duplicates creates hot buckets, and joining on those would enumerate all of
its pairs. Fingerprints in hot buckets are excluded from the index but still probe it, and are
linked to each other through Hamming balls around the full fingerprint. In both cases, the work per
fingerprint is bounded.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal
from shortlist.operators.joins import lookup_join
from shortlist.session import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class _Segment:
    bits: range
    radius: int

    def key(self, flip_mask: Column) -> Column:
        """Return the bucket key: the fingerprint XOR ``flip_mask``, masked to this segment's bits.

        The bits are not shifted, so all segments can share one index. Only their all-zero keys
        collide, which does not lose any matches.
        """
        return (
            F.col("fingerprint")
            .bitwiseXOR(flip_mask)
            .bitwiseAND(F.lit(_bit_mask(self.bits)))
        )


def hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return edges ``(a, b)`` between ``fingerprint`` values, which must be distinct.

    Every edge has a Hamming distance of at most ``max_distance``, and any two fingerprints within
    that distance are in the same connected component. Buckets larger than ``max_bucket_size`` are
    treated as hot; like ``num_segments``, this affects performance but not connectivity.
    ``fingerprints_df`` should be persisted.
    """
    if not (
        1 <= num_segments <= FINGERPRINT_BITS and 0 <= max_distance <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"Need 1 to {FINGERPRINT_BITS} segments and a distance of 0 to {FINGERPRINT_BITS} bits"
        )
    segments = _plan_segments(max_distance, num_segments)
    index_df = _index_by_bucket(fingerprints_df, segments)
    hot_keys_df = (
        index_df.groupBy("key").count().filter(F.col("count") > max_bucket_size)
    )
    hot_df = (
        lookup_join(index_df, hot_keys_df, "key", how="left_semi")
        .drop("key")
        .distinct()
    )
    hot_df = materialize(hot_df)
    regular_df = fingerprints_df.join(hot_df, "fingerprint", "left_anti")

    # When both fingerprints are indexed, the pair only needs to be found in one direction.
    probes_df = _probe_buckets(regular_df, segments, downward=True).union(
        _probe_buckets(hot_df, segments, downward=False)
    )
    candidates_df = probes_df.toDF("a", "key").join(
        _index_by_bucket(regular_df, segments).toDF("b", "key"), "key"
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    verified_df = candidates_df.filter(distance.between(1, max_distance)).select(
        "a", "b"
    )
    return verified_df.union(_link_via_midpoints(hot_df, max_distance))


def _plan_segments(max_distance: int, num_segments: int) -> list[_Segment]:
    """Return segments with the smallest radii that still cover every pair within ``max_distance``."""
    boundaries = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        _Segment(range(*boundaries[i : i + 2]), (max_distance - i) // num_segments)
        for i in range(min(num_segments, max_distance + 1))
    ]


def _index_by_bucket(
    fingerprints_df: DataFrame, segments: Sequence[_Segment]
) -> DataFrame:
    keys = F.array(*[segment.key(F.lit(0)) for segment in segments])
    return fingerprints_df.select("fingerprint", F.explode(keys).alias("key"))


def _probe_buckets(
    fingerprints_df: DataFrame, segments: Sequence[_Segment], downward: bool
) -> DataFrame:
    """Explode each fingerprint into its probe keys, skipping keys above its own if ``downward``."""

    def build_probe_keys(segment: _Segment) -> Column:
        keys = F.transform(
            _hamming_ball_masks(segment.bits, segment.radius),
            lambda mask: segment.key(mask),
        )
        return (
            F.filter(keys, lambda key: key <= segment.key(F.lit(0)))
            if downward
            else keys
        )

    return fingerprints_df.select(
        "fingerprint",
        F.explode(F.concat(*map(build_probe_keys, segments))).alias("key"),
    )


def _link_via_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint in Hamming space.

    With d = ``max_distance``, a fingerprint within ceil(d / 2) of a point is at most d from every
    fingerprint within floor(d / 2) of that point. One edge to the minimum of the latter is thus
    enough to connect all those pairs.
    """
    inner_radius = max_distance // 2
    flip_mask = F.explode(
        _hamming_ball_masks(range(FINGERPRINT_BITS), max_distance - inner_radius)
    )
    neighbors_df = fingerprints_df.select("fingerprint", flip_mask.alias("flips"))
    midpoint_window = Window.partitionBy(
        F.col("fingerprint").bitwiseXOR(F.col("flips"))
    )
    min_fingerprint = F.min(
        F.when(F.bit_count("flips") <= inner_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    edges_df = neighbors_df.select(
        F.col("fingerprint").alias("a"), min_fingerprint.alias("b")
    )
    return edges_df.filter(F.col("a") != F.col("b"))


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return an array of all masks that flip at most ``radius`` of the given bits."""
    bit_combinations = (
        itertools.combinations(bits, num_flips) for num_flips in range(radius + 1)
    )
    return array_literal(
        map(_bit_mask, itertools.chain.from_iterable(bit_combinations)), "bigint"
    )


def _bit_mask(bits: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(FINGERPRINT_BITS // 8), signed=True
    )
