"""Find and remove near-duplicate documents by their SimHash fingerprints."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import unique_column_name, sanitize_text
from shortlist.llm.components import connected_components
from shortlist.llm.hamming import FINGERPRINT_BITS, hamming_links
from shortlist.llm.tasks import as_list, apply_text_udf
from shortlist.operators.joins import broadcast_if_small, lookup_join
from shortlist.session import materialize

# The largest batch whose per-bit counts fit in a uint16.
_HASHES_PER_BATCH = 65_535


def fingerprint(text_col: str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a 64-bit SimHash, as a long, by bitwise strict majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text with too few words forms a single shingle, and a null or blank text yields 0.
    """

    def simhash_text(data: bytes) -> int:
        words = data.lower().split()
        starts = range(min(shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(itertools.islice(words, start, None) for start in starts))
        )
        digests = map(xxhash.xxh64_digest, shingles, itertools.repeat(seed))
        bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while hashes := b"".join(itertools.islice(digests, _HASHES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_votes += bits.sum(axis=0, dtype=np.uint16).astype(np.int64) * 2 - len(
                bits
            )
        return int.from_bytes(np.packbits(bit_votes > 0), signed=True)

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(simhash_text, as_list(texts.cast(pa.binary()))), pa.int64())

    return apply_text_udf(simhash_batch, text_col, "long")


def near_duplicate_clusters(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Blank texts
    all have fingerprint 0 and are linked like any others. Rows with a null id are dropped, and other
    columns are ignored. Rows that share an id each get a result, and that id is a candidate
    ``component_id`` for every cluster they belong to.

    Texts are read once, in full, and never shuffled. Fingerprints are deduplicated before the
    search. Empty input produces empty output.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    fingerprints = valid_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, **index_options: int
) -> DataFrame:
    """Add ``component_id`` to persisted fingerprints, passing ``index_options`` to ``hamming_links``."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        hamming_links(distinct_df, max_distance, **index_options)
    )
    members = distinct_df.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint",
        "first_id",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup_join(members, component_ids, "component", how="inner").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, clusters, "fingerprint", how="inner")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows with a null id are dropped. Among rows that share both id and fingerprint, one whose text
    sorts first is kept.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    clusters = materialize(
        near_duplicate_clusters(valid_df, shingle_words, max_distance)
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    id_stats = clusters.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(is_canonical).alias("leads")
    )
    flagged_df = materialize(id_stats.filter((F.col("rows") > 1) | ~F.col("leads")))
    num_flagged, num_repeated_canonical = flagged_df.agg(
        F.count("*"), F.count_if("leads")
    ).first()

    join_key = unique_column_name(documents, "id")
    same_id = F.col("doc_id") == F.col(join_key)
    flagged_ids = broadcast_if_small(
        flagged_df.select("doc_id").toDF(join_key), num_flagged
    )
    deduplicated_df = valid_df.join(flagged_ids, same_id, "left_anti")
    if not num_repeated_canonical:
        return deduplicated_df
    canonical_df = (
        clusters.filter(is_canonical)
        .select("doc_id", "fingerprint")
        .toDF(join_key, "leading")
    )
    return deduplicated_df.union(
        valid_df.join(
            flagged_df.filter("leads").select("doc_id").toDF(join_key),
            same_id,
            "left_semi",
        )
        .select("doc_id", "text", F.struct("*").alias("row"))
        .withColumn("fingerprint", fingerprint("text", shingle_words))
        .join(
            canonical_df,
            same_id & (F.col("fingerprint") == F.col("leading")),
            "left_semi",
        )
        .groupBy("doc_id", "fingerprint")
        .agg(F.min_by("row", sanitize_text("text")).alias("row"))
        .select("row.*")
    )
