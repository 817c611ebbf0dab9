"""The fitted state of the hiring model: its features and their coefficients.

Training and scoring share one :class:`FeatureSpace`, which guarantees that they use the same
feature layout.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from shortlist.domain import SIDES

CATEGORY_BLOCK = "category"
OVERLAP_BLOCK = "overlap"
OVERLAP_FEATURE = "common_skills_count"
INTERCEPT = "intercept"

# The model is held in memory and broadcast, so its size is checked at fit time and at load time.
MAX_FEATURES = 2_000_000


@dataclass(frozen=True)
class FeatureSpace:
    """The features of a model. ``vocabularies`` maps each term block to its terms and their IDF."""

    vocabularies: Mapping[str, Mapping[str, float]]
    indicators: Sequence[str]
    skills: Sequence[str]
    stop_words: Sequence[str]

    @property
    def blocks(self) -> dict[str, Sequence[str]]:
        """The feature names of each block, with blocks and names in index order."""
        return {
            **{
                side.term_block: list(self.vocabularies[side.term_block])
                for side in SIDES
            },
            CATEGORY_BLOCK: self.indicators,
            **{side.skill_block: self.skills for side in SIDES},
            OVERLAP_BLOCK: [OVERLAP_FEATURE],
        }

    @property
    def features(self) -> list[tuple[str, str]]:
        """The block and name of every feature, in index order."""
        return [(block, name) for block, names in self.blocks.items() for name in names]

    def span(self, block: str) -> slice:
        """Return the slice of feature indices for a block."""
        start = 0
        for block_name, names in self.blocks.items():
            if block_name == block:
                return slice(start, start + len(names))
            start += len(names)
        raise KeyError(block)


@dataclass(frozen=True)
class Model:
    """A logistic regression model, with one coefficient per feature of ``space`` in index order."""

    version: str
    space: FeatureSpace
    coefficients: Sequence[float]
    intercept: float

    def block_coefficients(self, block: str) -> Sequence[float]:
        """Return the coefficients of one block."""
        return self.coefficients[self.space.span(block)]

    @property
    def overlap_coefficient(self) -> float:
        """The log-odds contribution of each skill shared by the applicant and the job."""
        return self.block_coefficients(OVERLAP_BLOCK)[0]
