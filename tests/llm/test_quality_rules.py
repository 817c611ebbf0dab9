"""Tests for text statistics (against a Python reference) and learned rules (against known and held-out labels)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from shortlist.llm.quality_rules import (
    drop_low_quality,
    learn_quality_rules,
    with_quality_verdicts,
)
from shortlist.llm.samples import sample_labels_per_class, clean_labels
from shortlist.llm.text_statistics import with_statistics
from tests.helpers import executed_plan, create_df, collect_rows
from tests.llm import brute_force, plain_covering
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_RULE = Rule((Condition("symbols_per_word", True, 0.5),))
UPPERCASE_RULE = Rule(
    (Condition("capital_share", True, 0.5), Condition("digit_share", False, 0.1))
)


@pytest.mark.parametrize("seed", range(8))
def test_learner_matches_exhaustive_threshold_search(seed):
    rng = random.Random(seed)
    rows = [
        {name: float(rng.randrange(12)) for name in "abc"} | {"flat": 1.0}
        for _ in range(240)
    ]
    labels = [
        (r["a"] > 7 and r["b"] < 6 or r["c"] < 2) != (rng.random() < 0.03) for r in rows
    ]
    features = {name: np.array([row[name] for row in rows]) for name in rows[0]}
    learned_rules = learn_decision_list(features, np.array(labels)).rules
    actual = [
        [(c.feature, c.above, c.threshold) for c in rule.conditions]
        for rule in learned_rules
    ]
    assert actual and actual == plain_covering.learn_rules(list(zip(rows, labels)))


def test_base_counts_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        EDGE_CASE_TEXTS[-1] + " " + EDGE_CASE_TEXTS[-1][:999],
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "N_WORDS"
    )
    assert collect_rows(
        with_statistics(documents_df).select("doc_id", *BASE_COLUMNS)
    ) == [(doc_id, *brute_force.text_counts(text)) for doc_id, text in enumerate(texts)]


def test_computes_additional_counts(spark):
    stats_df = with_statistics(
        create_documents_df(spark, ["No no no 42!\n\nOK. x", "x y"]).coalesce(1)
    )
    counts_df = stats_df.select(
        "n_doubled_words", "n_lines", "n_capitals", "n_digits", "n_stops"
    )
    assert collect_rows(counts_df) == [(0, 1, 0, 0, 0), (1, 2, 3, 2, 2)]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (features["b"] > 0.6) & (features["c"] <= 0.3)
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03))
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert rule_features == [{"a"}, {"b", "c"}]
    assert (
        np.any([rule.holds(features) for rule in model.rules], 0) == true_labels
    ).mean() > 0.99


def test_learner_prefers_exact_features_over_noisy_proxy():
    rng = np.random.default_rng(2)
    defect_type = rng.choice(3, 9000, p=[0.8, 0.1, 0.1])
    proxy = (defect_type > 0) | (rng.random(9000) < 0.02)
    features = {
        "proxy": 1.0 * proxy,
        "first": 1.0 * (defect_type == 1),
        "second": 1.0 * (defect_type == 2),
    }
    model = learn_decision_list(features, defect_type > 0)
    assert sorted(map(str, model.rules)) == ["first > 0.5", "second > 0.5"]


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(1)
    assert not learn_decision_list(
        {"a": rng.random(3000)}, rng.random(3000) < 0.3
    ).rules
    assert not learn_decision_list({"a": np.ones(30)}, np.arange(30) < 15).rules


def test_verdict_reports_first_matching_rule(spark):
    nineteen_words = " ".join("abcdefghijklmnopqrs")
    exactly_30_percent = "x " * 9 + prose(2, 21)
    texts = [
        prose(0),
        prose(0).upper(),
        prose(0).upper().replace(" ", "# "),
        None,
        nineteen_words,
    ]
    texts += [nineteen_words + " t", exactly_30_percent, "x " + exactly_30_percent]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "kept", "failed_rule"
    )
    verdicts_df = with_quality_verdicts(
        documents_df, DecisionList((SYMBOL_RULE, UPPERCASE_RULE))
    )
    assert collect_rows(
        verdicts_df.select("doc_id", "base_failed", "failed_rule", "kept")
    ) == [
        (0, False, None, True),
        (1, False, "capital_share > 0.5 AND digit_share <= 0.1", False),
        (2, False, "symbols_per_word > 0.5", False),
        (3, True, None, False),
        (4, True, None, False),
        (5, False, None, True),
        (6, False, None, True),
        (7, True, None, False),
    ]
    filtered_df = drop_low_quality(
        documents_df, DecisionList((SYMBOL_RULE, UPPERCASE_RULE))
    )
    assert collect_rows(filtered_df) == collect_rows(
        documents_df.filter("doc_id IN (0, 5, 6)")
    )
    plan = executed_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_learns_no_rules_without_usable_documents_or_labels(spark):
    labels_df = create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0), (2, None)])
    for texts, case_labels_df in (
        ([], labels_df),
        (["a", None, ""], labels_df),
        (["a"], labels_df.limit(0)),
    ):
        documents_df = create_documents_df(spark, texts)
        model = learn_quality_rules(documents_df.union(documents_df), case_labels_df)
        assert not model.rules
        assert with_quality_verdicts(
            documents_df.union(documents_df), model
        ).count() == 2 * len(texts)


def test_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    invalid_labels = [(100, 0), (100, 1), (101, None), (None, 1), (102, 7)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id > 2)) for doc_id in [0, *range(50)]] + invalid_labels,
    )
    valid_df = clean_labels(labels_df, "quality")
    assert valid_df.count() == 50
    assert collect_rows(
        sample_labels_per_class(valid_df, 10).groupBy("label").count()
    ) == [(0, 3), (1, 10)]


def test_learned_rules_generalize_to_held_out_labels(spark, larger_sample_dir):
    documents_df = queries.read_table(spark, larger_sample_dir, "documents")
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    model = learn_quality_rules(documents_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = with_quality_verdicts(documents_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = F.col("failed_rule").isNull() == (F.col("quality") == 1)
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97
