"""Expressions for computing predictions and losses from class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY = "probability"
PREDICTION = "target_pred"
DEFAULT_CUTOFF = 0.5

# Keeps the loss of a confidently wrong prediction finite.
_MIN_LIKELIHOOD = 1e-15


def positive_probability(class_probabilities: Column) -> Column:
    """Return the class 1 probability from a ``[p0, p1]`` array, or null if it is missing or outside [0, 1]."""
    probability = F.get(class_probabilities, 1)
    return F.when(probability.between(0.0, 1.0), probability)


def hard_label(probability: Column, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1 if the probability exceeds the cutoff, 0 if it does not, and null if it is null."""
    return (probability > cutoff).cast("int")


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute the per-row log loss: the negative natural log of the probability assigned to the true class."""
    likelihood = F.when(label == 1, probability).otherwise(1.0 - probability)
    return 0.0 - F.log(F.greatest(likelihood, F.lit(_MIN_LIKELIHOOD)))
