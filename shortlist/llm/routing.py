"""Routing layer above the per-shard M-trees: partitions vectors into cells and routes queries.

Each cell has a routing vector c and a covering radius r, so ``q.c + |q| r`` is an upper bound on
the score of its vectors for a query q. The routing vectors are a bounded sample, which affects only
how much is pruned, never the results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal
from shortlist.llm.tasks import sizes_to_offsets
from shortlist.session import materialize

# The routing vectors are broadcast, so cap their total number of elements.
_MAX_ELEMENTS = 4 * 1024 * 1024
_MAX_CELLS = 16_384
_ROWS_PER_BATCH = 256
# Relative to the maximum possible score, and well above the rounding error of a bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Routing:
    """Routing vector, radius and shard count per cell. A cell's shard ids are consecutive."""

    routers: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    @classmethod
    def divide(cls, vectors: DataFrame, shard_rows: int) -> tuple["Routing", DataFrame]:
        """Assign persisted vectors a ``shard``. Oversized cells (e.g. duplicates) are split by id."""
        count, dim = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        sample_size = min(
            math.ceil(count / shard_rows), _MAX_CELLS, _MAX_ELEMENTS // dim or 1
        )
        sample = (
            vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()["vector"]
        )
        routers = np.unique(as_matrix(sample, dim), axis=0).astype(np.float64)
        routers_bc = vectors.sparkSession.sparkContext.broadcast(routers)

        def find_nearest_cell(points: np.ndarray) -> pa.Array:
            cells = (
                2 * points @ routers_bc.value.T - np.square(routers_bc.value).sum(1)
            ).argmax(1)
            distances = np.linalg.norm(points - routers_bc.value[cells], axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        assignment = _apply_vector_udf(
            find_nearest_cell, dim, "struct<cell: long, distance: double>"
        )
        assigned_df = materialize(vectors.select("*", F.inline(F.array(assignment))))
        cell_stats = assigned_df.groupBy("cell").agg(
            F.max("distance"), F.ceil(F.count("*") / shard_rows)
        )
        used_cells, radii, shard_counts = map(
            np.array, zip(*sorted(cell_stats.collect()))
        )
        routing = cls(routers[used_cells], radii, shard_counts)
        cell = _lookup_element(
            np.searchsorted(used_cells, range(len(routers))), F.col("cell")
        )
        return routing, assigned_df.select(
            "vec_id", "vector", routing._own_shard(cell).alias("shard")
        )

    def with_home_shard(self, queries: DataFrame) -> DataFrame:
        """Assign each query a ``shard`` in the cell with the highest-scoring routing vector."""
        routers_bc = queries.sparkSession.sparkContext.broadcast(self.routers)

        def find_best_cell(points: np.ndarray) -> pa.Array:
            return pa.array((points @ routers_bc.value.T).argmax(1))

        cell = _apply_vector_udf(find_best_cell, self.routers.shape[1], "long")
        return queries.withColumn("shard", self._own_shard(cell))

    def with_rival_shards(self, queries: DataFrame) -> DataFrame:
        """Explode each query to every ``shard`` that may meet its ``to_reach`` threshold, if any."""
        cells_bc = queries.sparkSession.sparkContext.broadcast(
            (self.routers, self.radii)
        )

        def find_candidate_cells(
            points: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            routers, radii = cells_bc.value
            padded_radii = radii + _TOLERANCE * (
                np.linalg.norm(routers, axis=1) + radii
            )
            upper_bounds = points @ routers.T + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            # Scores saturate at the limits of a long, and a missing (NaN) threshold prunes nothing.
            is_candidate = ~(np.maximum(upper_bounds, -(2.0**63)) < thresholds[:, None])
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_candidate.sum(1)), is_candidate.nonzero()[1]
            )

        cells = _apply_vector_udf(
            find_candidate_cells, self.routers.shape[1], "array<long>", "to_reach"
        )
        start, end = (
            _lookup_element(sizes_to_offsets(self.shards), F.col("cell") + n)
            for n in (0, 1)
        )
        shards = F.explode(F.sequence(start, end - 1))
        return (
            queries.withColumn("cell", F.explode(cells))
            .withColumn("shard", shards)
            .drop("cell")
        )

    def _own_shard(self, cell: Column) -> Column:
        shard_in_cell = F.pmod(F.xxhash64("vec_id"), _lookup_element(self.shards, cell))
        return _lookup_element(sizes_to_offsets(self.shards), cell) + shard_in_cell


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded or truncated to ``dim`` columns."""
    truncated = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    mask = np.arange(dim) < pc.list_value_length(truncated).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(truncated).to_numpy()
    return matrix


def _apply_vector_udf(
    func: Callable, dim: int, return_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` in small batches, passing ``vector`` as a matrix and then any extra columns."""

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                vectors, *extras = batch.slice(start, _ROWS_PER_BATCH).flatten()
                points = as_matrix(vectors, dim).astype(np.float64)
                yield func(
                    points, *[extra.to_numpy(zero_copy_only=False) for extra in extras]
                )

    return apply_in_slices(F.struct("vector", *extra_cols))


def _lookup_element(values: np.ndarray, index: Column) -> Column:
    return F.get(array_literal(values.tolist(), "long"), index.cast("int"))
