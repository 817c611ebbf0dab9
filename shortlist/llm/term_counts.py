"""Exact term counts per language and source, using one ``CountVectorizer`` per language.

A *term* is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. The
normalized corpus is written once, partitioned by language, so each vectorizer reads only its own
documents. Each file is sorted by source, so adjacent documents can be counted together.
"""

import math
import string
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shortlist.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    iter_slices,
)
from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import with_sequential_ids
from shortlist.session import (
    collect_at_most,
    create_indexed_df,
    scratch_folder,
    repartition_small_input,
)
from shortlist.sources.files import temporary_folder

MIN_DOCUMENTS = 10
VOCABULARY_BYTES = 128 * 1024 * 1024

COUNTS_SCHEMA = "lang string, source string, term string, count long"

_OCCURRENCES_SCHEMA = "part long, term string, count long"
_MAX_VOCAB_SIZE = 2**31 - 1
# Approximate vectorizer memory overhead per term, excluding the term's text.
_BYTES_PER_TERM = 100
_MAX_LANGUAGES = 100_000
_MAX_CONCURRENT_FITS = 4
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def term_counts(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return the non-zero ``count`` of each vocabulary ``term`` per ``lang`` and ``source``.

    A language's vocabulary is every term that occurs in at least ``min_documents`` of its rows,
    with no size cap. ``lang`` must not be null. A vectorizer holds its vocabulary in memory and
    broadcasts it, so an upper bound on the size is computed first, and a vocabulary whose bound
    exceeds ``vocabulary_bytes`` is fitted in several shards.
    """
    if min_documents < 1:
        raise ValueError("min_documents is a number of documents, at least 1")
    spark = documents.sparkSession
    output_dir = scratch_folder(spark, "term-counts")
    doc_counts = (
        documents.groupBy("lang").count().filter(F.col("count") >= min_documents)
    )
    languages, num_languages = with_sequential_ids(doc_counts.select("lang"), "part", 0)
    indexed_df = repartition_small_input(documents).join(
        broadcast_if_small(languages, num_languages), "lang"
    )
    normalized_terms = apply_text_udf(_normalize_terms, "text", "string").alias("terms")

    with temporary_folder(spark, "terms") as temp_dir:
        corpus = _PartitionedTerms(
            indexed_df.select("part", "lang", "source", normalized_terms),
            f"{temp_dir}/languages",
        )

        def write_language_counts(language: Row) -> list[str]:
            shards = [corpus.part(language.part)]
            if (num_shards := math.ceil(language.bytes / vocabulary_bytes)) > 1:
                shards = _shard_by_term_hash(
                    shards[0], num_shards, f"{temp_dir}/{language.part}"
                )
            paths = [
                f"{output_dir}/{language.part}-{shard_id}"
                for shard_id in range(len(shards))
            ]
            for shard, path in zip(shards, paths):
                _sum_count_vectors(shard, min_documents).write.parquet(path)
            return paths

        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            size_bounds = _vocabulary_size_bounds(corpus.whole(), min_documents)
            output_paths = pool.map(
                inheritable_thread_target(spark)(write_language_counts), size_bounds
            )
            return spark.read.schema(COUNTS_SCHEMA).parquet(
                *[path for paths in output_paths for path in paths]
            )


class _PartitionedTerms:
    """A Parquet dataset partitioned by ``part``. Reads skip rows with empty ``terms``."""

    def __init__(self, rows: DataFrame, path: str) -> None:
        sorted_df = rows.sortWithinPartitions("part", "source")
        writer = sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("part").parquet(path)
        self._rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    def whole(self) -> DataFrame:
        return self._rows.filter("terms != ''")

    def part(self, partition_id: int) -> DataFrame:
        return self.whole().filter(F.col("part") == partition_id)


def _normalize_terms(texts: pa.Array) -> pa.Array:
    """Normalize each text to terms separated by single spaces, possibly with a trailing space."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
    in_term = normalized != ord(" ")
    after_term = np.concatenate([[False], in_term])
    after_term[offsets] = False
    keep_mask = in_term | after_term[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return unflatten_bytes(normalized[keep_mask], offsets - dropped_before).view(
        pa.string()
    )


def _split_terms() -> Column:
    return F.split(F.rtrim("terms"), " ")


def _concat_terms_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the space-separated terms of consecutive rows with equal keys into one list, per slice."""
    for batch in batches:
        keys, texts = batch.columns
        for row_slice in iter_slices(texts):
            runs = pc.run_end_encode(keys[row_slice])
            term_lists = pc.split_pattern(pc.ascii_rtrim(texts[row_slice], " "), " ")
            offsets = term_lists.offsets.take(np.append(0, runs.run_ends))
            merged_terms = pa.ListArray.from_arrays(offsets, term_lists.values)
            yield pa.record_batch([runs.values, merged_terms], names=batch.schema.names)
    pa.default_memory_pool().release_unused()


def _partial_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate space-separated terms into a ``count`` per ``part`` and ``term``, per slice."""
    for merged_batch in _concat_terms_by_key(batches):
        for partition_id, terms in zip(*merged_batch.columns):
            counts = pc.value_counts(terms.values)
            columns = [pa.repeat(partition_id, len(counts)), *counts.flatten()]
            yield pa.record_batch(columns, names=["part", "term", "count"])


def _vocabulary_size_bounds(texts: DataFrame, min_documents: int) -> list[Row]:
    """Return an upper bound on each vocabulary's size in ``bytes``, largest first.

    A term that occurs in ``min_documents`` documents has at least that many total occurrences.
    """
    partial_counts = texts.select("part", "terms").mapInArrow(
        _partial_term_counts, _OCCURRENCES_SCHEMA
    )
    total_counts = partial_counts.groupBy("part", "term").agg(
        F.sum("count").alias("count")
    )
    frequent_terms = total_counts.filter(F.col("count") >= min_documents)
    size = F.sum(F.octet_length("term") + _BYTES_PER_TERM).alias("bytes")
    size_bounds = collect_at_most(
        frequent_terms.groupBy("part").agg(size), _MAX_LANGUAGES, "languages"
    )
    return sorted(size_bounds, key=lambda language: -language.bytes)


def _shard_by_term_hash(
    texts: DataFrame, num_shards: int, path: str
) -> list[DataFrame]:
    """Hash-partition each document's terms, so that the shards have disjoint vocabularies."""
    document_key = F.struct("_metadata.file_name", "_metadata.row_index").alias(
        "document"
    )
    exploded_df = texts.select(
        document_key, "lang", "source", F.explode(_split_terms()).alias("term")
    )
    shard = F.pmod(F.xxhash64("term"), F.lit(num_shards)).alias("part")
    terms = F.array_join(F.collect_list("term"), " ").alias("terms")
    sharded_df = (
        exploded_df.groupBy("document", "lang", "source", shard)
        .agg(terms)
        .drop("document")
    )
    shards = _PartitionedTerms(sharded_df, path)
    return [shards.part(shard_id) for shard_id in range(num_shards)]


def _sum_count_vectors(texts: DataFrame, min_documents: int) -> DataFrame:
    """Convert one language's documents to sparse count vectors and sum them by source.

    The vectorizer is fitted on individual documents. Counts are additive, so adjacent documents
    from the same source are then merged into one vector, which has far fewer entries than their
    separate vectors combined.

    MLlib's ``Summarizer`` would store each source's sum densely and derive it from a running mean.
    Summing the entries gives the same result as exact integers, and stays sparse.
    """
    documents = texts.select("source", _split_terms().alias("terms"))
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=float(min_documents),
        vocabSize=_MAX_VOCAB_SIZE,
    ).fit(documents)
    merged_df = texts.select("source", "terms").mapInArrow(
        _concat_terms_by_key, documents.schema
    )
    vector = F.unwrap_udt("vector")
    entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "index", "count"
    )
    counts_df = (
        vectorizer.transform(merged_df)
        .select("source", entries)
        .groupBy("source", "index")
        .agg(F.sum(F.col("count").cast("long")).alias("count"))
    )
    vocabulary_df = create_indexed_df(
        texts.sparkSession, vectorizer.vocabulary, "index", "term"
    )
    lang = texts.select("lang").limit(1).scalar().alias("lang")
    return counts_df.join(vocabulary_df, "index").select(
        lang, "source", "term", "count"
    )
