"""The feature matrix: one row per history, with its feature values in a single array column.

Using an array keeps query plans small regardless of vocabulary size. Named columns are used only
when a matrix is read or exported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    array_literal,
    array_of,
    alias_expressions,
    quoted,
)
from riskloom.operators.scatter import VECTOR_INDEX, vectorize_histories
from riskloom.operators.vocabulary import COUNT, Vocabulary
from riskloom.operators.weights import (
    group_histories,
    entity_columns,
    add_recency_weights,
)
from riskloom.schema import CREDIT, FEATURES, HISTORY_LENGTH, LABEL, HistorySpec

ROW_INDEX = "row_index"


@dataclass(frozen=True)
class Matrix:
    """Rows with a ``features`` array ordered by ``vocabulary.columns``.

    Lazily encoded rows come with ``owners``, a narrow entity table that is cheaper to count.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    owners: DataFrame | None = None

    @classmethod
    def from_wide(cls, wide_df: DataFrame, spec: HistorySpec = CREDIT) -> Matrix:
        """Build a matrix from a wide table. The row index, keys and label must not leak into the features."""
        reserved = (ROW_INDEX, *spec.keys, spec.label)
        feature_cols = [name for name in wide_df.columns if name not in reserved]
        return cls.aligned(wide_df, Vocabulary.from_columns(feature_cols, spec))

    @classmethod
    def aligned(
        cls,
        wide_df: DataFrame,
        vocabulary: Vocabulary,
        passthrough_cols: Sequence[str] = (),
    ) -> Matrix:
        """Select the vocabulary's columns from a wide table, filling missing columns with 0.

        All other columns are dropped, except the row index, keys, label and ``passthrough_cols``.
        """
        dtypes = dict(wide_df.dtypes)
        spec = vocabulary.spec
        retained_cols = [
            quoted(name)
            for name in (ROW_INDEX, *spec.keys, spec.label, *passthrough_cols)
            if name in dtypes
        ]
        # Cast consecutive columns of the same type together to keep the generated code small enough to compile.
        subarrays = (
            array_of(names) if dtype else F.array_repeat(F.lit(0), len(list(names)))
            for dtype, names in groupby(vocabulary.columns, dtypes.get)
        )
        vector = F.concat(*(subarray.cast("array<double>") for subarray in subarrays))
        return cls(
            wide_df.select(*retained_cols, vector.alias(FEATURES)).withColumnRenamed(
                spec.label, LABEL
            ),
            vocabulary,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.vocabulary.columns

    @property
    def identifiers(self) -> list[str]:
        """The row index column, if present, and the key columns."""
        return [
            name
            for name in (ROW_INDEX, *self.vocabulary.spec.keys)
            if name in self.rows.columns
        ]

    @property
    def row_keys(self) -> list[str]:
        """The columns that uniquely identify a row. External matrices use the row index, as ids may repeat."""
        return (
            [ROW_INDEX]
            if ROW_INDEX in self.rows.columns
            else list(self.vocabulary.spec.keys)
        )

    def most_rows(self) -> int:
        """Return an upper bound on the row count without encoding the rows."""
        return (self.rows if self.owners is None else self.owners).count()

    def with_rows(self, df: DataFrame) -> Matrix:
        return replace(self, rows=df)

    def where(self, condition: Column) -> Matrix:
        return self.with_rows(self.rows.where(condition))

    def in_columns_of(self, vocabulary: Vocabulary) -> Matrix:
        """Align the matrix to another vocabulary, filling missing columns with 0."""
        index_by_name = {name: index for index, name in enumerate(self.columns)}
        source_indices = array_literal(
            map(index_by_name.get, vocabulary.columns), "int"
        )
        vector = F.transform(
            source_indices,
            lambda index: F.when(index.isNull(), 0.0).otherwise(F.col(FEATURES)[index]),
        )
        return Matrix(self.rows.withColumn(FEATURES, vector), vocabulary)

    def to_wide(
        self,
        leading_cols: Sequence[str],
        trailing_cols: Sequence[str] = (),
        whole_counts: bool = False,
    ) -> DataFrame:
        """Expand the features into columns between ``leading_cols`` and ``trailing_cols``, and restore the label name.

        ``whole_counts`` casts counts and the history length to integers. This is safe for a matrix
        encoded here, but an external matrix may contain arbitrary values in those columns.
        """
        integer_cols = {
            HISTORY_LENGTH,
            *(term.column(COUNT) for term in self.vocabulary.terms),
        }
        feature_exprs = alias_expressions(
            (
                f"{FEATURES}[{index}]{'::bigint' if whole_counts and name in integer_cols else ''}",
                name,
            )
            for index, name in enumerate(self.columns)
        )
        label_expr = f"{LABEL} AS {quoted(self.vocabulary.spec.label)}"
        leading_cols, trailing_cols = (
            [label_expr if name == LABEL else quoted(name) for name in names]
            for names in (leading_cols, trailing_cols)
        )
        return self.rows.selectExpr(*leading_cols, *feature_exprs, *trailing_cols)

    def cell(self, column: str) -> Column:
        return F.col(FEATURES)[self.columns.index(column)]

    def cells(self, *passthrough_cols: str) -> DataFrame:
        """Explode to one row per cell, with ``passthrough_cols``, the feature index and the ``value``."""
        return self.rows.select(
            *passthrough_cols, F.posexplode_outer(FEATURES).alias(VECTOR_INDEX, "value")
        )

    def profiles(self, *passthrough_cols: str) -> DataFrame:
        """Convert an encoded matrix to the long format of ``full_profiles``, keeping ``passthrough_cols``."""
        vocabulary = self.vocabulary
        if vocabulary != Vocabulary.from_terms(vocabulary.terms, vocabulary.spec):
            raise ValueError(
                "only a matrix of all counts, all shares and the length has a long form"
            )
        n_terms = len(vocabulary.terms)
        term_index = F.col("slot")
        vector = F.col(FEATURES)
        features = array_literal((term.feature for term in vocabulary.terms), "string")
        categories = array_literal(
            (term.category for term in vocabulary.terms), vocabulary.category_type
        )
        return (
            self.rows.select(
                "*", F.posexplode(F.slice(vector, 1, n_terms)).alias("slot", "cnt")
            )
            .where(F.col("cnt") > 0)
            .select(
                *vocabulary.spec.keys,
                features[term_index].alias("feature"),
                categories[term_index].alias("category"),
                F.col("cnt").cast("bigint"),
                vector[n_terms + term_index].alias("share"),
                vector[2 * n_terms].cast("int").alias(HISTORY_LENGTH),
                *passthrough_cols,
            )
        )

    def name_places(self, df: DataFrame) -> DataFrame:
        """Replace the feature index with ``column_name``. Best done after aggregation, as the index is a cheaper key."""
        column_name = array_literal(self.columns, "string")[F.col(VECTOR_INDEX)]
        return df.withColumn(VECTOR_INDEX, column_name).withColumnRenamed(
            VECTOR_INDEX, "column_name"
        )


def encode(
    history: DataFrame, vocabulary: Vocabulary, entities: DataFrame | None = None
) -> Matrix:
    """Encode each history as keys, ``history_length``, ``n_rows`` and ``features``.

    Out-of-vocabulary values are not encoded, but their rows still count towards the total weight.
    A history with no known values still produces a row. If ``entities`` (one row per key) is given,
    only matching histories are encoded, and its other columns pass through without an extra shuffle.
    """
    spec = vocabulary.used_spec
    entity_cols = [*entity_columns(spec, entities), HISTORY_LENGTH]

    def vectorize_partitions(df: DataFrame) -> DataFrame:
        return vectorize_histories(
            df.fillna({HISTORY_LENGTH: 0}), vocabulary, entity_cols
        )

    # Weighting has already colocated each ordinary history in one partition, so its vector is complete.
    # An oversized history produces one partial vector per input partition.
    encoded = add_recency_weights(group_histories(history, spec, entities), spec).apply(
        vectorize_partitions,
        lambda df: _sum_partial_vectors(
            vectorize_partitions(df), vocabulary, entity_cols
        ),
    )
    return Matrix(encoded.union(), vocabulary, entities)


def _sum_partial_vectors(
    partials: DataFrame, vocabulary: Vocabulary, entity_cols: Sequence[str]
) -> DataFrame:
    length_indices = [
        index for index, name in enumerate(vocabulary.columns) if name == HISTORY_LENGTH
    ]
    exact_sum = F.sum(
        F.col("value").cast(f"decimal(28, {vocabulary.spec.decimals})")
    ).cast("double")
    value = F.when(F.col(VECTOR_INDEX).isin(length_indices), F.max("value")).otherwise(
        exact_sum
    )
    vector = F.sort_array(F.collect_list(F.struct(VECTOR_INDEX, "value")))["value"]
    return (
        Matrix(partials, vocabulary)
        .cells(*entity_cols, "n_rows")
        .groupBy(*entity_cols, VECTOR_INDEX)
        .agg(F.sum("n_rows").alias("n_rows"), value.alias("value"))
        .groupBy(*entity_cols, "n_rows")
        .agg(vector.alias(FEATURES))
    )


def preview_matrix(
    history: DataFrame, vocabulary: Vocabulary, n_rows: int = 5
) -> DataFrame:
    """Encode only the histories with the ``n_rows`` smallest keys, numbering the rows by ``position``."""
    (key,) = vocabulary.spec.keys
    smallest_keys = [
        row[key]
        for row in history.select(key).dropna().distinct().orderBy(key).take(n_rows)
    ]
    matrix = encode(history.where(F.col(key).isin(smallest_keys)), vocabulary)
    sorted_keys = array_literal(
        smallest_keys, history.schema[key].dataType.simpleString()
    )
    position = F.array_position(sorted_keys, F.col(key)).cast("int")
    return matrix.rows.select(position.alias("position"), key, FEATURES)
