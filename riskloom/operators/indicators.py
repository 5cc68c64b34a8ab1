"""One-hot encoding of individual history rows. No category is dropped, and nulls encode as all zeros."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    all_not_null,
    array_literal,
    quoted,
    without_codegen,
)
from riskloom.operators.vocabulary import Vocabulary

_NO_SLOT = -1


def one_hot_encode_sparse(history: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's keys and position, the vector size (``width``) and the active indices (``ones``)."""
    spec = vocabulary.spec
    category_type = vocabulary.category_type
    indices_by_feature: dict[str, dict[int | str, int]] = defaultdict(dict)
    for index, (feature, category) in enumerate(vocabulary.terms):
        indices_by_feature[feature][category] = index

    lookups = []
    for feature, indices in indices_by_feature.items():
        index_map = F.map_from_arrays(
            array_literal(indices, category_type),
            array_literal(indices.values(), "int"),
        )
        lookups.append(
            F.coalesce(F.try_element_at(index_map, quoted(feature)), F.lit(_NO_SLOT))
        )
    return history.where(all_not_null(spec.keys)).select(
        *spec.keys,
        spec.position,
        F.expr(without_codegen(str(len(vocabulary.terms)))).alias("width"),
        F.array_remove(F.array(*lookups).cast("array<int>"), _NO_SLOT).alias("ones"),
    )


def one_hot_encode_dense(history: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's keys and position, plus a 0/1 column ``<feature>_<value>`` per known category."""
    spec = vocabulary.spec
    indicators = [
        F.col(quoted(term.feature))
        .eqNullSafe(term.category)
        .cast("int")
        .alias(term.column())
        for term in vocabulary.terms
    ]
    return history.where(all_not_null(spec.keys)).select(
        *spec.keys, spec.position, *indicators
    )
