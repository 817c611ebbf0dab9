"""Tests for the sparse divergence audit against a dense reference over all terms and source pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel

from shortlist.llm import tasks
from shortlist.llm.divergence import compare_sources, source_divergence
from shortlist.llm.term_counts import COUNTS_SCHEMA, term_counts
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

SCHEMA = "lang string, source string, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def count_terms(rows, min_documents):
    """Count terms by language and source, keeping those that meet the minimum document frequency."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = Counter()
    for lang, source, text in rows:
        terms = [
            term.decode()
            for term in TERM_PATTERN.findall((text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))
    return {
        lang: {
            source: Counter(
                {
                    t: n
                    for t, n in term_freq.items()
                    if doc_freq[lang, t] >= min_documents
                }
            )
            for source, term_freq in sources.items()
        }
        for lang, sources in counts.items()
    }


def reference_audit(counts, top_terms=10):
    rows = []
    for lang, sources in counts.items():
        lang_counts = sum(sources.values(), Counter())

        def smoothed_probs(term_freq):
            total = term_freq.total() + 2 * len(lang_counts)
            return {
                term: 1 + 10**9 * (term_freq[term] + 2) // total for term in lang_counts
            }

        def divergences(p, q):
            return {
                term: (p[term] - q[term]) ** 2 // (p[term] + q[term])
                for term in lang_counts
            }

        for source, term_freq in sources.items():
            p, q = smoothed_probs(term_freq), smoothed_probs(lang_counts)
            pairs = {
                s: sum(divergences(p, smoothed_probs(tf)).values())
                for s, tf in sources.items()
                if s != source
            }
            terms = {
                t: score
                for t, score in divergences(p, q).items()
                if term_freq[t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                rows += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked[:limit], 1)
                ]
    return sorted(rows)


def skewed_corpus():
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["a", "b", "c", "🙂", "￿"]
    return [(rng.choice("xxy"), rng.choice(sources), prose(n, 40)) for n in range(150)]


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    rows = [(None, f"s{n % 3}", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [("", None, "ÉA éa Éa@[`{z"), ("", "", "ÉA éa"), ("", "silent", None)]
    rows += [
        ("", "mute", "1 2"),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
        ("lone", "a", "x"),
    ]
    rows += [
        ("echo", "a", "so so so"),
        ("echo", "b", "no"),
        ("solo", "a", "x"),
        ("solo", "a", "x"),
    ]
    df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "part", "terms", "term", "rank"
    )
    actual = collect_rows(source_divergence(df, min_documents=2))
    assert actual == reference_audit(count_terms(rows, 2))
    assert ("rare", "a", "pair", "b", 0, 1) in actual


@pytest.mark.usefixtures("as_if_large")
def test_vocabulary_over_size_limit_is_fitted_in_shards(spark, monkeypatch):
    vocab_sizes = []
    original_fit = CountVectorizer.fit

    def spy_fit(vectorizer, rows):
        model = original_fit(vectorizer, rows)
        vocab_sizes.append(len(model.vocabulary))
        return model

    monkeypatch.setattr(CountVectorizer, "fit", spy_fit)
    rows = skewed_corpus()
    result = source_divergence(
        create_df(spark, SCHEMA, rows), 3, top_terms=4, vocabulary_bytes=10_000
    )
    assert collect_rows(result) == reference_audit(count_terms(rows, 3), top_terms=4)
    assert len(vocab_sizes) > 2 and max(vocab_sizes) < 120


def test_vectors_are_batched_by_source_but_document_frequency_is_per_document(
    spark, monkeypatch
):
    vector_counts = []
    original_transform = CountVectorizerModel.transform

    def spy_transform(model, rows):
        vector_counts.append(rows.count())
        return original_transform(model, rows)

    monkeypatch.setattr(CountVectorizerModel, "transform", spy_transform)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 500)
    rows = [("en", source, "To be, to É.") for source in ("a", "b", None)] * 300
    rows += [("en", "a", "kept")] * 10 + [("en", "a", "lost lost")] * 9
    actual = {
        tuple(row) for row in term_counts(create_df(spark, SCHEMA, rows)).collect()
    }
    term_freq = {"to": 600, "be": 300, "É": 300}
    common_rows = {
        ("en", source, *item)
        for source in ("a", "b", None)
        for item in term_freq.items()
    }
    assert actual == common_rows | {("en", "a", "kept", 10)}
    assert 0 < sum(vector_counts) < len(rows) / 5


def test_divergence_is_exact_for_counts_in_trillions(spark):
    source_counts = {
        "a": Counter(the=3 * 10**12 + 1, of=7),
        "b": Counter(of=10**12, to=10**11 - 1),
    }
    count_rows = [
        ("en", source, *item)
        for source, terms in source_counts.items()
        for item in terms.items()
    ]
    sources_df = create_df(
        spark, "lang string, source string", [("en", "a"), ("en", "b")]
    )
    result = compare_sources(sources_df, create_df(spark, COUNTS_SCHEMA, count_rows))
    assert collect_rows(result) == reference_audit({"en": source_counts})


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_df(spark, SCHEMA, [])).isEmpty()
