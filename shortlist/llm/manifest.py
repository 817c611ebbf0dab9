"""Merkle manifest of a corpus, with a single root hash and an inclusion proof per document.

Each language's documents, sorted by ``doc_id``, form a Merkle tree whose root is the language's
*subroot*. The subroots, sorted by language in byte order with null first, are the leaves of the
top-level tree. A change to one language therefore does not affect the other subroots.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.postorder_log import BLOCK_HEIGHT, PostorderLog
from shortlist.operators.ordered import with_rank
from shortlist.session import materialize
from shortlist.sources.files import Folder, VersionedFolder, stored

DIGEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLES = ("entries", "blocks", "crown", "roots")
_SETTINGS_FILE = "settings.json"


def leaf_digest(fields: Sequence[Column | str] = DIGEST_FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding each field as '<byte length>:<text>' or '-' if null."""

    def encode_field(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def sibling_digests(proof: Column | str) -> Column:
    """Return the sibling digests in a proof, ordered from leaf to root."""
    return F.array_remove(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class Manifest:
    """A corpus manifest. ``entries`` holds each ``doc_id``, its ``leaf`` and its position in ``log``."""

    entries: DataFrame
    log: PostorderLog

    @classmethod
    def build(
        cls,
        documents_df: DataFrame,
        notes: Mapping[str, Column] | None = None,
        block_height: int = BLOCK_HEIGHT,
    ) -> "Manifest":
        """Scan the corpus once and build the Merkle trees from the row digests.

        Every row becomes a leaf, and texts are hashed in full. Null and '' are distinct values,
        including for the language. Null ids sort first, rows with the same id are ordered by leaf
        digest, and duplicates are retained. Columns outside ``DIGEST_FIELDS`` are ignored, but
        ``notes`` can attach small metadata values to each entry. Empty input produces no entries
        and no root.
        """
        notes_cols = (
            [F.struct(*[v.alias(k) for k, v in notes.items()]).alias("notes")]
            if notes
            else []
        )
        leaves_df = documents_df.select(
            "lang", "doc_id", leaf_digest().alias("leaf"), *notes_cols
        )
        indexed_df = _with_index(
            leaves_df.withColumn("tree", F.struct("lang")), ["tree"], "doc_id", "leaf"
        )
        entries_df = stored(indexed_df, "manifest")
        log = PostorderLog.build(
            entries_df.withColumnRenamed("leaf", "digest"), block_height
        )
        return cls(
            entries_df, replace(log, roots=_build_top_tree(log.roots, block_height))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest version saved at ``path``."""
        current_version = VersionedFolder(Folder(spark, path)).current()
        if current_version is None:
            raise FileNotFoundError(f"No manifest has been saved at {path}")
        entries_df, *log_tables = (
            spark.read.parquet(f"{current_version.path}/{name}") for name in _TABLES
        )
        return cls(
            entries_df,
            PostorderLog(*log_tables, **current_version.read_json(_SETTINGS_FILE)),
        )

    def save(self, path: str) -> None:
        """Atomically publish the manifest as the next version at ``path``."""
        tables = self.entries, self.log.blocks, self.log.crown, self.log.roots
        with VersionedFolder(
            Folder(self.entries.sparkSession, path)
        ).publishing() as staging_dir:
            for name, df in zip(_TABLES, tables):
                df.write.parquet(f"{staging_dir.path}/{name}")
            staging_dir.write_json(
                _SETTINGS_FILE, {"block_height": self.log.block_height}
            )

    def root(self) -> str | None:
        """Return the Merkle root of the whole corpus."""
        return self.log.roots.agg(F.first("root")).first()[0]

    def languages(self) -> DataFrame:
        """Return each ``lang`` with its ``documents`` count and ``subroot``."""
        return self.log.roots.selectExpr("tree.lang", "size AS documents", "subroot")

    def proofs(self, condition: Column | str = "true") -> DataFrame:
        """Return entries matching ``condition`` with their ``subroot``, ``root`` and ``proof``.

        To verify a document against its proof, check ``folded(leaf_digest(), proof) == root``.
        """
        proofs_df = self.log.with_proofs(self.entries.filter(condition))
        full_proofs_df = proofs_df.withColumn(
            "proof", F.concat("proof", "onward_proof")
        )
        return full_proofs_df.drop("tree", "size", "onward_proof")


def _build_top_tree(roots_df: DataFrame, block_height: int) -> DataFrame:
    """Build the top-level tree over the language subroots and attach each one's inclusion proof."""
    languages_df = roots_df.toDF("language", "documents", "digest").withColumn(
        "tree", F.lit(0)
    )
    languages_df = materialize(_with_index(languages_df, [], "language.lang"))
    proofs_df = PostorderLog.build(languages_df, block_height).with_proofs(languages_df)
    proofs_df = proofs_df.select("language", "documents", "digest", "root", "proof")
    return materialize(
        proofs_df.toDF("tree", "size", "subroot", "root", "onward_proof")
    )


def _with_index(
    rows: DataFrame, partition_by: Sequence[str], *order_by: str
) -> DataFrame:
    return with_rank(rows, partition_by, order_by, "index").withColumn(
        "index", F.col("index") - 1
    )
