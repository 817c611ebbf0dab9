"""Tests for the pipeline on a corpus with injected cases. The insults and the password are fake."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shortlist.llm import queries
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    VERY_LONG_TEXT,
    make_toxic_text,
    prose,
    with_conflicting_columns,
)

TOXIC, JUNK = range(0, 300, 5), range(1, 300, 5)


def make_text(doc_id):
    if doc_id in TOXIC:
        return make_toxic_text(doc_id)
    return prose(doc_id).replace(" ", "$$$ ") if doc_id in JUNK else prose(doc_id)


def write_tables(spark, output_dir, rows, labels):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "score", "kept", "fingerprint"
    )
    pq.write_table(docs_df.toArrow(), output_dir / "documents.parquet")
    pq.write_table(
        create_df(spark, LABELS_SCHEMA, labels).toArrow(), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = [(doc_id, make_text(doc_id), "xx") for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, "too short"),
        (303, make_text(2)),
        (304, VERY_LONG_TEXT),
    ]
    rows += [
        (305, VERY_LONG_TEXT + " more"),
        (306, f"{prose(306)} password=madeup123 end"),
    ]
    rows += [rows[3], (None, prose(307))]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in range(240)
    ]
    return write_tables(spark, tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_removes_only_expected_documents(spark, planted_dir, tmp_path):
    docs_df = queries.read_table(spark, planted_dir, "documents")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted_dir).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append([doc_id for (doc_id,) in collect_rows(removed_df)])
        docs_df = output_df
    assert removed_ids == [[*TOXIC], [*JUNK, 300, 301, 302], [None, 3, 303, 305], []]
    expected_text = f"{prose(306)} password=[SECRET] end"
    redacted_df = docs_df.filter("doc_id = 306").select("text", "n_chars")
    assert collect_rows(redacted_df) == [(expected_text, len(expected_text))]

    tokens_df = (
        corpus_pipeline.pack(spark, docs_df, planted_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    full_run_df = (
        corpus_pipeline.run(spark, planted_dir).groupBy("doc_id").max("doc_tokens")
    )
    assert (
        collect_rows(full_run_df) == collect_rows(tokens_df)
        and tokens_df.count() == docs_df.count()
    )


def test_redacts_entire_secret_without_length_column(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "password=madeup12!TAIL#9 end")]
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert collect_rows(redacted_df) == [(1, "password=[SECRET] end")]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
