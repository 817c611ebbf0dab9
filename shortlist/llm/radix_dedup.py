"""Exact deduplication by most-significant-digit radix partitioning.

Texts are partitioned into buckets by their leading bytes, and each bucket is recursively split on
the following bytes until it holds a single text or its texts are exhausted. Texts in the same final
bucket are byte-identical, so there is no risk of hash collisions.

A *digit* is the byte range compared in one pass. Most texts differ early and exact duplicates never
differ, so the first digit is short and each subsequent one is several times longer.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import salted_lookup_join
from shortlist.session import materialize
from shortlist.sources.files import stored

FIRST_DIGIT_BYTES = 128

_RESULTS = ("keep_id", "group_size", "kept")
_DIGIT_GROWTH = 16
_WIDEST_DIGIT_BYTES = 4 * 1024 * 1024
_BROADCAST_BYTES = 16 * 1024 * 1024


def with_duplicate_groups(
    documents: DataFrame, first_digit: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Add or replace ``keep_id``, ``group_size`` and ``kept``, preserving all rows and other columns.

    Rows with byte-identical ``text`` form a group, regardless of length; null is treated as ''.
    Exactly one row per group is marked as kept, one with the largest ``doc_id``. Null ids sort
    lowest, and duplicate rows are counted individually. Empty input produces empty output.

    Only texts that share their first ``first_digit`` bytes with another are persisted and split further.
    """
    input_df = documents.drop(*_RESULTS)
    aliases = [f"column{i}" for i in range(len(input_df.columns))]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    bucketed_df = input_df.select("*", "doc_id", text.substr(1, first_digit)).toDF(
        *aliases, "id", "bucket"
    )
    flagged_df = _flag_shared_buckets(bucketed_df, first_digit)
    unique_df = flagged_df.filter("shared IS NULL").selectExpr(
        *aliases, "id", "1L", "true"
    )

    candidates_df = flagged_df.filter("shared").withColumn(
        "row", F.monotonically_increasing_id()
    )
    candidates_df = stored(candidates_df, "radix")
    text_alias = aliases[[name.lower() for name in input_df.columns].index("text")]
    suffix = F.coalesce(
        F.substr(F.col(text_alias).cast("binary"), F.lit(first_digit + 1)), F.lit(b"")
    )
    resolved_df = _resolve_buckets(
        candidates_df.select("row", "id", "bucket", suffix.alias("rest")), first_digit
    )
    grouped_df = candidates_df.select(*aliases, "row").join(resolved_df, "row", "left")
    grouped_df = grouped_df.selectExpr(
        *aliases, "bucket.id", "group_size", "bucket.row = row"
    )
    return unique_df.union(grouped_df).toDF(*input_df.columns, *_RESULTS)


def drop_exact_duplicates(
    documents: DataFrame, first_digit: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Return one row per distinct text, with columns unchanged; see :func:`with_duplicate_groups`."""
    text_index = [name.lower() for name in documents.columns].index("text")
    aliases = [
        "text" if i == text_index else f"_{i}" for i in range(len(documents.columns))
    ]
    grouped_df = with_duplicate_groups(
        documents.select("*", "doc_id").toDF(*aliases, "doc_id"), first_digit
    )
    return grouped_df.filter("kept").select(*aliases).toDF(*documents.columns)


def _flag_shared_buckets(rows: DataFrame, digit_bytes: int) -> DataFrame:
    """Add a ``shared`` flag, which is null when a row is the only one in its ``bucket``."""
    bucket_sizes = rows.groupBy("bucket").count()
    shared_buckets = materialize(
        bucket_sizes.filter("count > 1").selectExpr("bucket", "true AS shared")
    )
    if shared_buckets.count() * digit_bytes <= _BROADCAST_BYTES:
        return rows.join(F.broadcast(shared_buckets), "bucket", "left")
    return salted_lookup_join(rows, {"bucket": shared_buckets}, ["id"])


def _resolve_buckets(pending_df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split buckets until all are resolved, and return each ``row``'s final bucket and group size."""
    passes = []
    while not passes or not pending_df.isEmpty():
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _WIDEST_DIGIT_BYTES)
        passes.append(materialize(_split_buckets(pending_df, digit_bytes)))
        pending_df = passes[-1].filter("rest IS NOT NULL")
    return reduce(DataFrame.union, passes).filter("rest IS NULL").drop("id", "rest")


def _split_buckets(pending_df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each bucket on the next digit of ``rest``, setting ``rest`` to null for resolved rows.

    Each new bucket is keyed by the row it would keep. Duplicates are partially aggregated before
    the shuffle, and the join is salted to spread skewed buckets across several tasks.
    """
    digit = F.substring("rest", 1, digit_bytes).alias("digit")
    suffix = F.substr("rest", F.lit(digit_bytes + 1)).alias("rest")
    keyed_df = pending_df.select(
        "row", "id", F.struct("bucket", digit).alias("branch"), suffix
    )
    branches_df = keyed_df.groupBy("branch").agg(
        F.max(F.struct("id", "row")).alias("bucket"), F.count("*").alias("group_size")
    )
    needs_split = (F.col("group_size") > 1) & (F.length("branch.digit") == digit_bytes)
    return salted_lookup_join(keyed_df, {"branch": branches_df}, ["row"]).select(
        "row",
        "id",
        "bucket",
        "group_size",
        F.when(needs_split, F.col("rest")).alias("rest"),
    )
