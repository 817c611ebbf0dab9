"""Check features and scores for a few pairs against hand-computed values."""

import math

import pytest

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, JOB, LABEL, WordLists
from shortlist.model import FeatureSpace, Model
from shortlist.operators import features, scoring, splits, vocabulary
from shortlist.sources.inputs import TRAINING_PAIRS
from tests.helpers import assert_same_rows, create_df, collect_rows

WORDS = WordLists(skills=("java", "javascript", "sql"), stop_words=("com",))

# IDF of a term that appears in one (RARE) or two (COMMON) of the three documents.
RARE = math.log(4 / 2) + 1
COMMON = math.log(4 / 3) + 1


@pytest.fixture
def pairs(spark):
    rows = [
        {
            "pair_id": 1,
            APPLICANT.text: "SQL, sql com JavaScript",
            JOB.text: "javascript",
            LABEL: 1,
        },
        {
            "pair_id": 2,
            APPLICANT.text: "Sql e R",
            JOB.text: "javascript",
            "local": "Sul",
            LABEL: 0,
        },
        {"pair_id": 3, JOB.text: "ágil zelo", "local": "", LABEL: 1},
    ]
    return create_df(spark, TRAINING_PAIRS.schema, rows)


def test_vocabulary_counts_each_pair_as_document_and_breaks_ties_by_code_point(pairs):
    assert_same_rows(
        vocabulary.fit_vocabularies(pairs, WORDS.stop_words, max_terms=2),
        [
            ("applicant", "javascript", 0, 1, 1, RARE),
            ("applicant", "sql", 1, 3, 2, COMMON),
            ("job", "javascript", 0, 2, 2, COMMON),
            ("job", "zelo", 1, 1, 1, RARE),
        ],
    )


def test_feature_blocks_are_concatenated_in_order(pairs):
    space = vocabulary.fit_feature_space(pairs, WORDS)
    assert [len(names) for names in space.blocks.values()] == [2, 3, 10, 3, 3, 1]

    features_df = (
        features.explode_features(pairs, space).filter("pair_id = 1").drop("pair_id")
    )
    l2_norm = math.hypot(RARE, 2 * COMMON)
    assert features_df.filter("block = 'category'").count() == len(CATEGORICAL_COLUMNS)
    assert_same_rows(
        features_df.filter("block != 'category'"),
        [
            (0, "applicant_term", "javascript", RARE / l2_norm),
            (1, "applicant_term", "sql", 2 * COMMON / l2_norm),
            (2, "job_term", "javascript", 1.0),
            (15, "applicant_has", "java", 1.0),
            (16, "applicant_has", "javascript", 1.0),
            (17, "applicant_has", "sql", 1.0),
            (18, "job_requires", "java", 1.0),
            (19, "job_requires", "javascript", 1.0),
            (21, "overlap", "common_skills_count", 2.0),
        ],
    )


def test_class_weights_balance_labels(pairs):
    assert_same_rows(
        splits.summarize_class_balance(pairs), [(0, 1, 1 / 3, 1.5), (1, 2, 2 / 3, 0.75)]
    )


def test_long_text_is_not_truncated_and_extreme_logits_give_valid_probabilities(spark):
    space = FeatureSpace(
        {APPLICANT.term_block: {"fim": 2.0}, JOB.term_block: {}}, [], [], []
    )
    model = Model("test", space, coefficients=[2000.0, 0.0], intercept=-1000.0)
    pairs = create_df(
        spark, TRAINING_PAIRS.schema, [(1, "meio " * 200_000 + "FIM"), (2, None)]
    )
    scored = scoring.with_decision(
        scoring.with_probabilities(pairs, {"probability": model})
    )
    assert collect_rows(scored.select("pair_id", "probability", "predicted")) == [
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_rejects_feature_space_too_large_to_broadcast(pairs, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_FEATURES", 12)
    with pytest.raises(ValueError, match="category values"):
        vocabulary.fit_feature_space(pairs, WORDS)
