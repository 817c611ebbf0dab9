"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a session, the output of the previous stage, and the directory containing the
``documents`` and ``labels`` tables used to fit its model. All stages except the last preserve the
input schema. The quality stage drops null and empty texts, and the deduplication stage drops
duplicates and rows with a null id. Every stage processes texts without truncation and tolerates
extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shortlist.llm import credentials, quality_rules, queries, simhash, toxicity
from shortlist.operators.joins import broadcast_if_small
from shortlist.session import build_session, scratch_folder
from shortlist.sources.files import temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and a null language is treated as its own group.
    Duplicate rows are either all kept or all dropped.
    """
    model, calibration, out_of_fold = queries.build_toxicity_model(spark, sf_dir)
    labelled_df = queries.read_table(spark, sf_dir, "documents").join(
        broadcast_if_small(calibration, calibration.count()), "doc_id", "left_semi"
    )
    scored_df = toxicity.with_toxicity_scores(labelled_df, model)
    thresholds = toxicity.calibrate_thresholds(scored_df, calibration, out_of_fold)
    return toxicity.drop_toxic(docs, model, thresholds)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule.

    Null and empty texts fail the minimum word count. Duplicate rows are either all kept or all
    dropped.
    """
    training_dfs = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.drop_low_quality(
        docs, quality_rules.learn_quality_rules(*training_dfs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, using 3-word shingles and a maximum Hamming distance of 2.

    Keeps one row per cluster, the one with the smallest id, even if that row is duplicated. Rows
    with a null id are dropped, and null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return credentials.redact_secrets(docs, length=length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its ids.

    A null or empty text yields only its end token. Long texts are split across sequences.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus") as tmp_dir:
        paths = [f"{tmp_dir}/{name}" for name, _ in STAGES[:-1]] + [
            scratch_folder(spark, "packed")
        ]
        for (_, stage), path in zip(STAGES, paths):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
            docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
