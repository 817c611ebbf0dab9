"""Merkle trees stored as append-only logs in postorder.

A log lists a tree's nodes in the order they are completed as leaves are appended. At each level,
adjacent pairs are hashed into a parent and an unpaired last node is hashed alone, until only the
root remains. Digests are lowercase hex SHA-256 strings and are hashed as text.

The subtree over an aligned *block* of leaves is a contiguous range of the log, so blocks are built
independently. Their roots are then combined in the same way to form the upper levels, or *crown*.
Nodes store no pointers: :func:`postorder_position` computes the position of any node.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.tasks import as_list
from shortlist.operators.joins import salted_lookup_join
from shortlist.session import materialize
from shortlist.sources.files import stored

BLOCK_HEIGHT = 10

_BLOCK_KEYS = ("tree", "block")
_MAX_HEIGHT = 61


@dataclass(frozen=True)
class PostorderLog:
    """Postorder logs for any number of trees, split into blocks of ``2 ** block_height`` leaves.

    ``blocks`` holds each block's ``digests``, and ``crown`` has one row per node from the block
    roots upward. ``roots`` holds each ``tree`` with its leaf count (``size``) and its ``root``.
    """

    blocks: DataFrame
    crown: DataFrame
    roots: DataFrame
    block_height: int

    @classmethod
    def build(
        cls, leaves: DataFrame, block_height: int = BLOCK_HEIGHT
    ) -> "PostorderLog":
        """Build from leaves with ``tree``, ``index`` (contiguous from 0 per tree), ``digest``."""
        if block_height < 1:
            raise ValueError("A block needs room for at least two leaves")
        leaf_nodes = leaves.withColumns({"end": F.col("index") + 1, "base": F.lit(0)})
        blocks = tier = stored(_build_blocks(leaf_nodes, block_height), "merkle")
        upper_tiers = []
        while not upper_tiers or not tier.filter("block > 0").isEmpty():
            tier = materialize(_build_blocks(_block_roots(tier), block_height))
            upper_tiers.append(_nodes_with_positions(tier, block_height))
        roots = _block_roots(tier).selectExpr("tree", "end AS size", "digest AS root")
        return cls(
            blocks, reduce(DataFrame.union, upper_tiers).distinct(), roots, block_height
        )

    def nodes(self) -> DataFrame:
        """Return the ``tree``, ``position`` and ``digest`` of every node."""
        non_root_digests = F.slice("digests", 1, F.size("digests") - 1)
        exploded = self.blocks.select(
            "*", F.posexplode(non_root_digests).alias("offset", "digest")
        )
        position = self._run_start() + F.col("offset")
        return exploded.select("tree", position.alias("position"), "digest").union(
            self.crown
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add an inclusion ``proof`` and the ``roots`` columns to rows with ``tree`` and ``index``.

        A proof has one step per level, with the sibling in ``left`` or ``right`` and '' in the
        other. Leaves are grouped by block, so each block and its upper steps are joined only once.
        """
        block = F.shiftright("index", self.block_height).alias("block")
        grouped = leaves.groupBy("tree", block).agg(
            F.collect_list(F.struct("*")).alias("leaves")
        )
        heights = F.slice(F.lit(list(range(self.block_height))), 1, F.col("height"))

        def add_proof(leaf: Column) -> Column:
            def build_step(height: Column) -> Column:
                offset = (
                    _sibling_position(height, leaf["index"], F.col("end"))
                    - self._run_start()
                )
                return _step(
                    height, leaf["index"], F.get("digests", offset.cast("int"))
                )

            return leaf.withField(
                "proof", F.concat(F.transform(heights, build_step), "upper_steps")
            )

        joined = grouped.join(self.blocks, [*_BLOCK_KEYS]).join(
            self._upper_steps(), [*_BLOCK_KEYS]
        )
        return joined.select(F.inline(F.transform("leaves", add_proof)), "of_tree.*")

    def _upper_steps(self) -> DataFrame:
        """Return the proof steps from each block's root to the tree root."""
        tree_info = F.struct(*self.roots.drop("tree").columns).alias("of_tree")
        tree_lookup = {"tree": self.roots.select("tree", tree_info)}
        blocks = salted_lookup_join(
            self.blocks.select(*_BLOCK_KEYS), tree_lookup, _BLOCK_KEYS
        )
        size = F.col("of_tree.size")
        first_leaf = F.shiftleft("block", self.block_height)
        upper_heights = F.lit(list(range(self.block_height, _MAX_HEIGHT + 1)))
        heights = F.explode_outer(
            F.filter(upper_heights, lambda height: _leaf_count(height) < size)
        )
        height = F.col("height")
        join_key = F.struct(
            "tree", _sibling_position(height, first_leaf, size).alias("position")
        )
        siblings = materialize(
            blocks.withColumn("height", heights).withColumn("address", join_key)
        )

        nodes = self.crown.select(
            F.struct("tree", "position").alias("address"), "digest"
        )
        step = F.struct(
            height, _step(height, first_leaf, F.col("digest")).alias("step")
        )
        steps = F.sort_array(F.collect_list(F.when(height.isNotNull(), step)))["step"]
        joined = salted_lookup_join(siblings, {"address": nodes}, _BLOCK_KEYS)
        return joined.groupBy(*_BLOCK_KEYS, "of_tree").agg(steps.alias("upper_steps"))

    def _run_start(self) -> Column:
        return postorder_position(
            F.lit(0), F.shiftleft("block", self.block_height), F.col("end")
        )


def postorder_position(height: Column, index: Column, num_leaves: Column) -> Column:
    """Return a node's position in the log. Heights, indices and positions are zero-based.

    The n leaves before the node's last leaf form one perfect subtree per set bit of n, and a
    subtree with m leaves has 2m - 1 nodes. That last leaf is directly followed by its ancestors.
    """
    preceding_leaves = F.least((index + 1) * _leaf_count(height), num_leaves) - 1
    return 2 * preceding_leaves - F.bit_count(preceding_leaves) + height


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf digest and its inclusion proof, without reading the log."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def iter_postorder_digests(digests: Sequence[str], height: int) -> Iterator[str]:
    """Yield each input digest, followed by the ancestors it completes up to ``height``."""
    stack = []
    for index, digest in enumerate(digests):
        yield digest
        for level in range(height):
            if index >> level & 1:
                digest = stack.pop() + digest
            elif index < len(digests) - 1:
                stack.append(digest)
                break
            digest = hashlib.sha256(digest.encode()).hexdigest()
            yield digest


def _build_blocks(nodes: DataFrame, block_height: int) -> DataFrame:
    """Build the subtree over each aligned block of nodes at height ``base``.

    ``end`` is the exclusive end index of the leaf range covered by a node or block.
    """

    @F.arrow_udf("array<string>")
    def build_subtrees(inputs: pa.Array, heights: pa.Array) -> pa.Array:
        blocks = zip(inputs, heights.to_pylist())
        logs = [
            list(iter_postorder_digests(as_list(row.values), height))
            for row, height in blocks
        ]
        return pa.array(logs, pa.list_(pa.string()))

    blocks = nodes.groupBy(
        "tree", F.shiftright("index", block_height).alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"].alias(
            "inputs"
        ),
        F.max("end").alias("end"),
        F.max("base").alias("base"),
    )
    # A partial first block is the entire tree, so stop hashing as soon as one node remains.
    heights = F.lit(list(range(block_height)))
    min_height = F.size(
        F.filter(heights, lambda height: _leaf_count(height) < F.size("inputs"))
    )
    blocks = blocks.withColumn(
        "height", F.when(F.col("block") > 0, block_height).otherwise(min_height)
    )
    return blocks.select(
        *_BLOCK_KEYS,
        "end",
        "base",
        "height",
        F.size("inputs").alias("inputs"),
        build_subtrees("inputs", "height").alias("digests"),
    )


def _block_roots(blocks: DataFrame) -> DataFrame:
    root_expr = "element_at(digests, -1) AS digest"
    return blocks.selectExpr(
        "tree", "block AS index", root_expr, "end", "base + height AS base"
    )


def _nodes_with_positions(blocks: DataFrame, block_height: int) -> DataFrame:
    """Explode built blocks into one row per node, with its position in the full log."""
    level = F.col("level")
    last_index = F.call_function("shiftright", F.col("inputs") - 1, level)
    first_index = F.col("block") * _leaf_count(block_height - level)

    def build_node(index: Column) -> Column:
        position = postorder_position(
            F.col("base") + level, first_index + index, F.col("end")
        )
        offset = postorder_position(level, index, F.col("inputs")).cast("int")
        return F.struct(
            position.alias("position"), F.get("digests", offset).alias("digest")
        )

    levels = blocks.withColumn("level", F.explode(F.sequence(F.lit(0), "height")))
    return levels.select(
        "tree", F.inline(F.transform(F.sequence(F.lit(0), last_index), build_node))
    )


def _sibling_position(height: Column, leaf_index: Column, num_leaves: Column) -> Column:
    """Return the position of the sibling of a leaf's ancestor at ``height``, or null if absent."""
    index = F.call_function("shiftright", leaf_index, height).bitwiseXOR(1)
    return F.when(
        index * _leaf_count(height) < num_leaves,
        postorder_position(height, index, num_leaves),
    )


def _step(height: Column, leaf_index: Column, sibling: Column) -> Column:
    sibling = F.coalesce(sibling, F.lit(""))
    empty = F.lit("")
    left_step = F.struct(sibling.alias("left"), empty.alias("right"))
    right_step = F.struct(empty.alias("left"), sibling.alias("right"))
    return F.when(F.bit_get(leaf_index, height) == 1, left_step).otherwise(right_step)


def _leaf_count(height: Column) -> Column:
    """Return the number of leaves in a perfect subtree of the given height."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), height)
