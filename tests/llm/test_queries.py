"""Tests for the queries against their reference SQL and through the CLI."""

import duckdb
import pytest

from shortlist.llm import __main__ as command_line
from shortlist.llm import queries, queries_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.source_audit, queries_sql.SOURCE_AUDIT_SQL),
    ],
    ids=["search", "urls", "copies", "sources"],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{larger_sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, larger_sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_cli_writes_article_text_for_every_page(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["page_texts", "--data", sample_dir, "--output", f"{tmp_path}/texts"]
    )
    texts_df = spark.read.parquet(f"{tmp_path}/texts")
    articles_df = texts_df.filter(
        "n_chars = length(text) AND n_chars > 0 AND NOT contains(text, '©')"
    )
    assert articles_df.count() == queries.read_table(spark, sample_dir, "pages").count()
