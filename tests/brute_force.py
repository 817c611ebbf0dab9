"""Reference implementation of the model using dense NumPy matrices, for validating Spark results."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from shortlist.domain import CATEGORICAL_COLUMNS, SIDES, WordLists

Feature = tuple[str, str]


def term_counts(text: str | None, word_lists: WordLists) -> Counter:
    tokens = re.findall(r"\w{2,}", (text or "").lower())
    return Counter(token for token in tokens if token not in word_lists.stop_words)


def design_matrix(
    pairs: Sequence[dict],
    train_pairs: Sequence[dict],
    word_lists: WordLists,
    max_terms: int = 5000,
) -> tuple[list[Feature], np.ndarray]:
    """Fit features on ``train_pairs`` and return their names and the design matrix for ``pairs``."""
    columns: dict[Feature, np.ndarray] = {}
    for side in SIDES:
        documents = [term_counts(pair[side.text], word_lists) for pair in train_pairs]
        corpus_counts = sum(documents, Counter())
        terms = sorted(
            sorted(corpus_counts, key=lambda term: (-corpus_counts[term], term))[
                :max_terms
            ]
        )
        doc_freq = Counter(term for document in documents for term in document)
        idf = [
            math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1 for term in terms
        ]
        term_freqs = [term_counts(pair[side.text], word_lists) for pair in pairs]
        tfidf = np.array([[tf[term] for term in terms] for tf in term_freqs]) * idf
        norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
        tfidf /= np.where(norms > 0, norms, 1)
        columns |= {
            (side.term_block, term): column for term, column in zip(terms, tfidf.T)
        }
    for name in CATEGORICAL_COLUMNS:
        values = [pair[name] or "" for pair in pairs]
        for category in sorted({pair[name] or "" for pair in train_pairs}):
            columns["category", f"{name}_{category}"] = np.array(
                [value == category for value in values]
            )
    for side in SIDES:
        lowercase_texts = [(pair[side.text] or "").lower() for pair in pairs]
        for skill in word_lists.skills:
            columns[side.skill_block, skill] = np.array(
                [skill in text for text in lowercase_texts]
            )
    skill_matches = [
        columns["applicant_has", s] & columns["job_requires", s]
        for s in word_lists.skills
    ]
    columns["overlap", "common_skills_count"] = sum(skill_matches, np.zeros(len(pairs)))
    return list(columns), np.column_stack(list(columns.values())).astype(float)


class LogLossObjective:
    """Class-balanced log loss with L2 regularization. The last coefficient is the intercept."""

    def __init__(
        self, matrix: np.ndarray, labels: Sequence[int], penalty_c: float = 1.0
    ) -> None:
        self.matrix = add_intercept_column(matrix)
        self.labels = np.array(labels)
        self.weights = (
            penalty_c * len(labels) / (2 * np.bincount(self.labels)[self.labels])
        )
        self.penalised = np.append(np.ones(matrix.shape[1]), 0)

    def __call__(self, coefficients: np.ndarray) -> float:
        logits = self.matrix @ coefficients
        losses = np.logaddexp(0, logits) - self.labels * logits
        return self.penalised @ coefficients**2 / 2 + self.weights @ losses

    def gradient(self, coefficients: np.ndarray) -> np.ndarray:
        residuals = sigmoid(self.matrix @ coefficients) - self.labels
        return self.penalised * coefficients + self.matrix.T @ (
            self.weights * residuals
        )

    def minimiser(self) -> np.ndarray:
        """Return the coefficients that minimize the loss, using Newton's method."""
        coefficients = np.zeros(self.matrix.shape[1])
        for _ in range(50):
            probabilities = sigmoid(self.matrix @ coefficients)
            loss_hessian = (
                self.matrix.T * self.weights * probabilities * (1 - probabilities)
            ) @ self.matrix
            hessian = loss_hessian + np.diag(self.penalised)
            coefficients -= np.linalg.solve(hessian, self.gradient(coefficients))
        assert np.linalg.norm(self.gradient(coefficients)) < 1e-8
        return coefficients


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def exact_probabilities(
    matrix: np.ndarray,
    labels: Sequence[int],
    is_train: Sequence[bool],
    penalty_c: float = 1.0,
) -> np.ndarray:
    """Fit the exact solution on the training rows and return predicted probabilities for all rows."""
    train_mask = np.array(is_train)
    coefficients = LogLossObjective(
        matrix[train_mask], np.array(labels)[train_mask], penalty_c
    ).minimiser()
    return sigmoid(add_intercept_column(matrix) @ coefficients)
