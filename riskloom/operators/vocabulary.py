"""The vocabulary of observed feature values and the matrix columns derived from it."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.operators.bounded import collect_bounded, create_small_dataframe
from riskloom.operators.packing import build_feature_array
from riskloom.operators.profiles import aggregate_cells
from riskloom.schema import CREDIT, HISTORY_LENGTH, HistorySpec

# A higher cardinality means that some feature is an amount or an id rather than categorical.
MAX_VOCABULARY_SIZE = 50_000

# Name suffixes for count columns and recency-share columns.
COUNT, SHARE = "x", "y"

_INTEGER_COLUMN = re.compile(
    rf"(?P<feature>.+)_(?P<code>0|-?[1-9][0-9]*)_(?P<measure>{COUNT}|{SHARE})"
)


class Term(NamedTuple):
    """A (feature, category) pair."""

    feature: str
    category: int | str

    def column(self, measure: str | None = None) -> str:
        indicator = f"{self.feature}_{self.category}"
        return indicator if measure is None else f"{indicator}_{measure}"


@dataclass(frozen=True)
class Vocabulary:
    """The fitted state needed to encode new histories exactly like the training histories.

    Attributes:
        spec: The history columns and the recency weighting.
        terms: The known feature values; a term's index in this list is its slot.
        columns: The matrix columns in order. A column with no matching term is encoded as 0.
    """

    spec: HistorySpec
    terms: tuple[Term, ...]
    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        duplicates = [
            name
            for name, count in Counter(map(str.lower, self.columns)).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"matrix column names must differ by more than case: {sorted(duplicates)}"
            )

    @classmethod
    def from_terms(
        cls, terms: Iterable[Sequence], spec: HistorySpec = CREDIT
    ) -> Vocabulary:
        """Build a vocabulary sorted by feature and value. Columns are all counts, all shares, then history length."""
        feature_index = {feature: index for index, feature in enumerate(spec.features)}
        sorted_terms = sorted(
            map(Term._make, terms),
            key=lambda term: (feature_index[term.feature], term.category),
        )
        columns = [
            term.column(measure) for measure in (COUNT, SHARE) for term in sorted_terms
        ]
        return cls(spec, tuple(sorted_terms), (*columns, HISTORY_LENGTH))

    @classmethod
    def from_columns(
        cls, columns: Sequence[str], spec: HistorySpec = CREDIT
    ) -> Vocabulary:
        """Recover the vocabulary of a matrix from its column names alone.

        Only integer codes can be recovered: they contain no underscore, so ``enc_paym_1_0_x`` parses
        unambiguously.
        """
        matches = filter(None, map(_INTEGER_COLUMN.fullmatch, columns))
        terms = (Term(match["feature"], int(match["code"])) for match in matches)
        known_terms = dict.fromkeys(
            term for term in terms if term.feature in spec.features
        )
        return cls(spec, tuple(known_terms), tuple(columns))

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        payload = json.loads(text)
        spec = payload["spec"] | {
            name: tuple(payload["spec"][name]) for name in ("features", "keys")
        }
        return cls(
            HistorySpec(**spec),
            tuple(map(Term._make, payload["terms"])),
            tuple(payload["columns"]),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def category_type(self) -> str:
        """The narrowest SQL type that holds every known value."""
        if any(isinstance(term.category, str) for term in self.terms):
            return "string"
        return (
            "int"
            if all(-(2**31) <= term.category < 2**31 for term in self.terms)
            else "bigint"
        )

    @property
    def used_spec(self) -> HistorySpec:
        """``spec`` pruned to the features that some column depends on, so the others need not be read."""
        used_features = {term.feature for term in self.terms}
        return self.spec.with_features(
            feature for feature in self.spec.features if feature in used_features
        )

    def places(self, measure: str) -> list[int | None]:
        """Return the index of each term's count or share column, or None if it has no such column."""
        index_by_column = {name: index for index, name in enumerate(self.columns)}
        return [index_by_column.get(term.column(measure)) for term in self.terms]


def category_counts(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Count rows per ``feature`` and ``category`` as ``n_rows``, ignoring rows with a null key."""
    packed = history.where(all_not_null(spec.keys)).select(build_feature_array(spec))
    return aggregate_cells(packed, spec, [], F.count("*").alias("n_rows"))


def learn_vocabulary(history: DataFrame, spec: HistorySpec = CREDIT) -> Vocabulary:
    """Collect the distinct values of every feature in one scan, with no minimum frequency."""
    return vocabulary_from_cells(category_counts(history, spec), spec)


def vocabulary_from_cells(cells: DataFrame, spec: HistorySpec = CREDIT) -> Vocabulary:
    """Build a vocabulary from any table with ``feature`` and ``category`` columns, such as staged profiles."""
    terms = cells.select("feature", "category").distinct()
    return Vocabulary.from_terms(
        collect_bounded(terms, MAX_VOCABULARY_SIZE, "feature values"), spec
    )


def describe_vocabulary(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Return the vocabulary as a DataFrame with each term's slot, count and share column names, and row count."""
    counts = collect_bounded(
        category_counts(history, spec), MAX_VOCABULARY_SIZE, "feature values"
    )
    count_by_term = {Term(row.feature, row.category): row.n_rows for row in counts}
    vocabulary = Vocabulary.from_terms(count_by_term, spec)
    return create_small_dataframe(
        history.sparkSession,
        (
            (*term, slot, term.column(COUNT), term.column(SHARE), count_by_term[term])
            for slot, term in enumerate(vocabulary.terms)
        ),
        f"feature string, category {vocabulary.category_type}, slot int, "
        "count_column string, share_column string, n_rows bigint",
    )
