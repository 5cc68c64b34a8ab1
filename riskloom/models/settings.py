"""Boosting hyperparameters, with presets for the three model families that the lender compares."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

LARGEST_CLASS = "largest_class"
BALANCED = "balanced"

# MLlib's trees have no L2 penalty on leaf values, so a minimum number of rows per leaf is used instead. Like L2,
# it regularises small leaves and has less effect as the dataset grows.
PENALTY_KIND = "min_leaf_rows_in_tens"
_ROWS_PER_PENALTY = 10


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for one boosted-tree classifier.

    Attributes:
        family: Name under which the model is reported.
        max_trees: Maximum number of trees.
        patience: Number of iterations without a better validation AUC before early stopping.
        num_leaves: Maximum leaves per tree. Depth is capped so that a full tree cannot exceed it.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features considered at each split.
        class_weight: None, ``largest_class`` or ``balanced``; see ``ClassSizes``.
        positive_weight: Additional weight multiplier for rows with flag 1.
        penalty: Regularisation strength. Each leaf must contain at least ten times this many rows.
        max_bins: Number of candidate thresholds per feature, plus one.
        partitions: Minimum number of training partitions; a large matrix uses a multiple based only on its size.
            MLlib samples rows per partition, so this affects the fitted model, like the seed. With both fixed,
            training is reproducible on any cluster.
    """

    family: str
    learning_rate: float
    max_depth: int
    max_trees: int
    patience: int
    num_leaves: int | None = None
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    class_weight: str | None = None
    positive_weight: float = 1.0
    penalty: float = 0.0
    max_bins: int = 32
    partitions: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.class_weight not in (None, LARGEST_CLASS, BALANCED):
            raise ValueError(f"unknown class_weight {self.class_weight!r}")
        if self.max_trees < 1 or (self.num_leaves is not None and self.num_leaves < 2):
            raise ValueError("a model needs at least one tree and two leaves")
        if self.positive_weight <= 0 or self.partitions < 1:
            raise ValueError("positive_weight and partitions must be positive")

    @classmethod
    def from_candidate(cls, candidate: Mapping[str, Any]) -> Settings:
        """Build settings from a row of the candidate table.

        The row's leaf penalty ``l2`` maps to ``penalty``. Unspecified fields use the family's defaults.
        """
        copied_fields = (
            "family",
            "learning_rate",
            "max_depth",
            "max_trees",
            "patience",
            "num_leaves",
        )
        defaults = FAMILIES.get(candidate["family"], FAST_BALANCED)
        return replace(
            defaults,
            **{name: candidate[name] for name in copied_fields},
            penalty=candidate["l2"] if candidate["l2"] > 0 else 0.0,
            class_weight=(
                (defaults.class_weight or BALANCED) if candidate["balanced"] else None
            ),
        )

    @property
    def min_leaf_rows(self) -> int:
        return max(round(min(self.penalty * _ROWS_PER_PENALTY, 2**31 - 1)), 1)

    @property
    def fitted_depth(self) -> int:
        """``max_depth``, capped so that a full tree has at most ``num_leaves`` leaves."""
        return (
            self.max_depth
            if self.num_leaves is None
            else min(self.max_depth, self.num_leaves.bit_length() - 1)
        )

    @property
    def unpenalised(self) -> Settings:
        """Normalised settings without the penalty; equal for fits that differ only in minimum rows per leaf."""
        return replace(self, max_depth=self.fitted_depth, num_leaves=None, penalty=0.0)

    def within_budget(self, max_trees: int | None) -> Settings:
        """Return these settings capped at ``max_trees`` trees, or unchanged if it is None."""
        return (
            self
            if max_trees is None
            else replace(self, max_trees=min(self.max_trees, max_trees))
        )


SLOW_BALANCED = Settings(
    "slow_balanced",
    learning_rate=0.01,
    max_depth=5,
    max_trees=5000,
    patience=400,
    row_fraction=0.5,
    class_weight=LARGEST_CLASS,
    penalty=3.0,
)
SUBSAMPLED = Settings(
    "subsampled",
    learning_rate=0.1,
    max_depth=4,
    max_trees=1500,
    patience=100,
    row_fraction=0.8,
    feature_fraction=0.8,
    penalty=1.0,
)
FAST_BALANCED = Settings(
    "fast_balanced",
    learning_rate=0.1,
    max_depth=4,
    max_trees=2500,
    patience=100,
    num_leaves=31,
    class_weight=BALANCED,
    penalty=1.0,
)
FAMILIES = {
    settings.family: settings for settings in (SLOW_BALANCED, SUBSAMPLED, FAST_BALANCED)
}
