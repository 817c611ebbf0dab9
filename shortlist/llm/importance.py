"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models, and the Gumbel top-k trick samples documents by
weight without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling").
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import sanitize_text, with_struct_fields
from shortlist.llm.tasks import apply_text_udf, iter_slices
from shortlist.llm.words import (
    SPLIT_PUNCTUATION_TABLE,
    TokenizedTexts,
    hash_words,
    splitmix64,
    split_words,
)
from shortlist.operators.ordered import with_rank

_UNIFORM_BITS = 52


def ngram_counts(documents: DataFrame, buckets: int = 2**16) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all texts.

    Each task pre-aggregates into one array, so the shuffle and the result have at most one row per
    bucket per task. Case is preserved and punctuation runs count as tokens, since both help
    distinguish low-quality text from prose.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                for features in _hash_ngram_features(
                    batch["text"][batch_slice], buckets
                )[1:]:
                    counts += np.bincount(features, minlength=buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    texts_df = documents.select(sanitize_text("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "bucket long, n long")
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's target log probability minus its raw log probability.

    Both use add-one smoothing. An empty target carries no information, so all ratios are then 0.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    return np.log((target_counts + 1) / (target_counts + 1).sum()) - np.log(
        (raw_counts + 1) / (raw_counts + 1).sum()
    )


def with_log_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add or replace ``log_weight``, the sum of the log ratios over the full, untruncated text.

    Null, empty or blank texts have no features and get a null weight. All rows are preserved, no
    shuffle is needed, and empty input returns no rows.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        tokens, unigrams, bigrams = _hash_ngram_features(
            texts, len(broadcast_ratios.value)
        )
        weights = tokens.totals(
            broadcast_ratios.value[unigrams] + broadcast_ratios.value[bigrams]
        )
        return pa.array(weights, mask=tokens.counts == 0)

    return with_struct_fields(
        documents,
        F.struct(
            apply_text_udf(compute_log_weights, "text", "double").alias("log_weight")
        ),
    )


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample by weight, returning each row's ``doc_id``, ``log_weight``, ``rank`` and ``kept`` flag.

    Exactly ``k`` rows are kept, or all if there are fewer. The noise is a hash of the id and the
    seed, so sampling is deterministic and duplicate texts are sampled independently. Rows with the
    same id, including null, get the same noise. Null weights rank last, and ties are broken by
    ascending id. Other columns are ignored, and empty input returns no rows.
    """
    hash_bits = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - _UNIFORM_BITS
    )
    gumbel_noise = -F.log(-F.log((hash_bits + 0.5) / 2**_UNIFORM_BITS))
    sort_key = F.coalesce(F.col("log_weight") + gumbel_noise, F.lit(-math.inf))
    keyed_df = weighted_df.select("doc_id", "log_weight", sort_key.alias("key"))
    ranked_df = with_rank(keyed_df, [], [-F.col("key"), "doc_id"])
    return ranked_df.drop("key").withColumn("kept", F.col("rank") <= k)


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokens, their unigram buckets, and the bucket of the bigram ending at each token.

    The first token of a text is paired with a start-of-text marker.
    """
    tokens = split_words(texts, SPLIT_PUNCTUATION_TABLE)
    unigram_hashes = hash_words(tokens.distinct)[0][tokens.codes]
    prev_hashes = np.append(np.uint64(0), unigram_hashes)
    prev_hashes[tokens.bounds] = 0
    bigram_hashes = splitmix64(prev_hashes[:-1] * np.uint64(3) + unigram_hashes)
    return tokens, *(
        (hashes % np.uint64(buckets)).view(np.int64)
        for hashes in (unigram_hashes, bigram_hashes)
    )
