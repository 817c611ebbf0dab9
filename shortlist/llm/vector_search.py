"""Exact top-k search by integer inner product, over M-trees that are stored as a table of pages.

Vectors are sharded by proximity. Each query first searches its home shard, the most promising one.
Its k-th best score there is a lower bound used to prune the other shards, so the query is routed
only to those that could improve the result. Each task searches one shard for one block of queries,
and only its top matches are shuffled.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shortlist.llm.metric_tree import Page, Search, build_tree
from shortlist.llm.routing import Routing, as_matrix
from shortlist.operators.joins import lookup_join
from shortlist.operators.ordered import top_n_per_group
from shortlist.session import materialize

_PAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "number": pa.int64(),
        "ceiling": pa.float64(),
        "is_leaf": pa.bool_(),
        "links": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` as a ``vector`` of longs: floor(scale * x).

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    Components that overflow a long are clamped to its range. Other columns are ignored.
    """
    doubles = F.col("embedding").cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    vector = F.transform(doubles, lambda x: F.floor(scale * x)).alias("vector")
    return embeddings.where(is_finite & F.col("vec_id").isNotNull()).select(
        "vec_id", vector
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index with one M-tree per shard, plus query routing if there are multiple shards."""

    pages: DataFrame
    routing: Routing | None = None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 16_384,
        leaf_size: int = 128,
        fanout: int = 16,
    ) -> "VectorIndex":
        """Index the output of ``quantize_embeddings``, keeping the minimum vector for each id."""
        if leaf_size < 1 or fanout < 2:
            raise ValueError(
                "A leaf must hold a vector, and any other page two entries"
            )

        def build_shard(shard: pa.Table) -> pa.Table:
            max_dim = pc.max(pc.list_value_length(shard["vector"])).as_py()
            matrix = as_matrix(shard["vector"], max(max_dim, 1))
            pages, ceiling = build_tree(
                shard["vec_id"].to_numpy(), matrix, leaf_size, fanout
            )
            shard_fields = {"shard": shard["shard"][0].as_py(), "ceiling": ceiling}
            rows = [
                shard_fields
                | vars(page)
                | {"number": page_number, "vectors": page.vectors.ravel()}
                for page_number, page in pages.items()
            ]
            return pa.Table.from_pylist(rows, _PAGE_SCHEMA)

        if vectors.count() <= shard_rows:
            routing = None
            sharded = _deduplicate_by_id(vectors).withColumn(
                "shard", F.lit(0).cast("long")
            )
        else:
            routing, sharded = Routing.divide(
                materialize(_deduplicate_by_id(vectors)), shard_rows
            )
        pages = sharded.groupBy("shard").applyInArrow(
            build_shard, from_arrow_schema(_PAGE_SCHEMA)
        )
        return cls(materialize(pages), routing)

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries must also come from ``quantize_embeddings``. Self-matches are excluded, ties go to
        the smaller id, and a query with fewer than ``k`` candidates gets all of them. Shorter
        vectors are zero-padded. The result is empty if there are no queries or no indexed vectors.
        """
        queries = _deduplicate_by_id(queries)
        order_by = [-F.col("score"), "vec_id"]
        if self.routing is None:
            matches = self._search(queries.withColumn("shard", F.lit(0)), k, block_rows)
        else:
            home_queries = materialize(self.routing.with_home_shard(queries))
            home_matches = materialize(self._search(home_queries, k, block_rows))
            kth_score = F.when(F.count("*") == k, F.min("score")).alias("to_reach")
            lower_bounds = home_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
                kth_score
            )
            bounded_queries = home_queries.withColumnRenamed("shard", "home").join(
                lower_bounds, "vec_id", "left"
            )
            cross_shard_queries = self.routing.with_rival_shards(
                materialize(bounded_queries)
            ).where("shard != home")
            matches = home_matches.union(
                self._search(cross_shard_queries, k, block_rows)
            )
        ranked = top_n_per_group(matches, ["query_id"], order_by, k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _search(self, queries: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Search each query's ``shard``, replicating a shard only once per block of its queries."""

        def search_block(block: pa.Table, page_table: pa.Table) -> pa.Table:
            if not (len(block) and len(page_table)):
                return _MATCH_SCHEMA.empty_table()
            pages = {
                row["number"].as_py(): _page_from_row(row)
                for row in page_table.to_struct_array()
            }
            matrix = as_matrix(block["vector"], pages[0].vectors.shape[1])
            search = Search(block["vec_id"].to_numpy(), matrix, k)
            search.run(pages, page_table["ceiling"][0].as_py())
            return pa.table(list(search.matches()), _MATCH_SCHEMA)

        queries = queries.select("vec_id", "vector", F.col("shard").cast("long"))
        block_counts = queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        block_id = F.pmod(F.hash("vec_id"), "blocks")
        all_block_ids = F.expr("explode(sequence(0, blocks - 1))")
        query_blocks = (
            lookup_join(queries, block_counts, "shard")
            .withColumn("block", block_id)
            .drop("blocks")
        )
        replicated_pages = (
            lookup_join(self.pages, block_counts, "shard")
            .withColumn("block", all_block_ids)
            .drop("blocks")
        )
        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            replicated_pages.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search_block, from_arrow_schema(_MATCH_SCHEMA))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(F.col("vec_id").cast("long")).agg(
        F.min("vector").alias("vector")
    )


def _page_from_row(row: pa.StructScalar) -> Page:
    links, vectors, radii, parent_distances = (
        row[name].values.to_numpy()
        for name in ("links", "vectors", "radii", "parent_distances")
    )
    matrix = vectors.reshape(len(links), len(vectors) // len(links))
    return Page(row["is_leaf"].as_py(), links, matrix, radii, parent_distances)
