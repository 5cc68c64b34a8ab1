"""The per-partition step of building a matrix: sum each entity's consecutive rows into a dense vector.

Spark handles grouping and weighting. It has no scatter-add aggregate (adding into an array by index),
and emulating one with a pivot or hundreds of conditional sums is several times slower than a
``bincount`` per Arrow batch. Only one batch is in memory at a time, however many rows an entity has.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from riskloom.operators.packing import CODES
from riskloom.operators.vocabulary import COUNT, SHARE, Vocabulary
from riskloom.operators.weights import normalized_weight_column
from riskloom.schema import FEATURES, HISTORY_LENGTH

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTOR_INDEX = "place"

_STEPS, _STEPS_IN_ONE = "_steps", "_steps_in_one"
_NORMALIZED_WEIGHT = normalized_weight_column()
_MAX_CELLS_PER_CHUNK = 8_000_000

Batches = Iterable[pa.RecordBatch]


class _SlotLookup:
    """Maps packed feature values to vocabulary slots. Nulls and unknown values share one extra trailing slot."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        terms = vocabulary.terms
        features = vocabulary.used_spec.features
        self.spare = len(terms)
        self._ranks = {
            value: rank
            for rank, value in enumerate(sorted({term.category for term in terms}))
        }
        self._slots = np.full(
            (len(features), len(self._ranks) + 1), self.spare, dtype=np.int32
        )
        for slot, term in enumerate(terms):
            self._slots[features.index(term.feature), self._ranks[term.category]] = slot

    def __call__(self, codes: pa.ListArray) -> np.ndarray:
        ranks = pc.index_in(codes.flatten(), pa.array(list(self._ranks))).fill_null(
            len(self._ranks)
        )
        n_features = len(self._slots)
        return self._slots[
            np.arange(n_features), ranks.to_numpy().reshape(len(codes), n_features)
        ]


def vectorize_histories(
    df: DataFrame, vocabulary: Vocabulary, entity_cols: Sequence[str]
) -> DataFrame:
    """Aggregate weighted rows into ``entity_cols``, ``n_rows`` and ``features`` per partition and history."""
    terms = vocabulary.terms
    keys = vocabulary.spec.keys
    ticks = vocabulary.spec.ticks
    find_slots = _SlotLookup(vocabulary)
    n_slots = len(terms) + 1

    # Index of each matrix column in [row count, counts, shares, history length, zero].
    index_by_column = {term.column(COUNT): 1 + slot for slot, term in enumerate(terms)}
    index_by_column |= {
        term.column(SHARE): 1 + n_slots + slot for slot, term in enumerate(terms)
    }
    index_by_column[HISTORY_LENGTH] = -2
    indices = [index_by_column.get(name, -1) for name in vocabulary.columns]

    def sum_batch(batch: pa.RecordBatch, group_ids: np.ndarray) -> np.ndarray:
        slots = find_slots(batch[CODES])
        weights = np.repeat(
            batch[_NORMALIZED_WEIGHT].to_numpy().astype(float), slots.shape[1]
        )
        counts, shares = _scatter_add(group_ids, slots, n_slots, None, weights)
        return np.hstack([np.bincount(group_ids)[:, None], counts, shares], dtype=float)

    def to_vectors(batches: Batches) -> Batches:
        for entities, sums in _sum_by_entity(
            batches, keys, entity_cols, sum_batch, max(2 * n_slots, len(indices))
        ):
            measures = np.column_stack(
                [sums, entities[HISTORY_LENGTH].to_numpy(), np.zeros(len(entities))]
            )
            measures[:, 1 + n_slots : -2] /= ticks
            with_counts = entities.append_column(
                "n_rows", pa.array(sums[:, 0].astype(np.int64))
            )
            yield with_counts.append_column(
                FEATURES, to_list_array(measures.take(indices, axis=1))
            )

    schema = (
        _entity_schema(df, entity_cols)
        .add("n_rows", LongType())
        .add(FEATURES, ArrayType(DoubleType()))
    )
    return (
        df.select(*entity_cols, _NORMALIZED_WEIGHT, CODES)
        .sortWithinPartitions(*keys)
        .mapInArrow(to_vectors, schema)
    )


def pack_cells(cells: DataFrame, keys: Sequence[str], ticks: int = 1) -> DataFrame:
    """Pack cells into ``place`` and ``value`` arrays per batch and key, which are far cheaper to shuffle and sort.

    If a batch has only small integers, or only small multiples of ``1 / ticks``, its values are quantized to int16.
    """

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            lists = groups.aggregate([(VECTOR_INDEX, "list"), ("value", "list")])
            renamed = lists.select(
                [*keys, f"{VECTOR_INDEX}_list", "value_list"]
            ).rename_columns([*keys, VECTOR_INDEX, "value"])
            yield from (
                _quantize_if_lossless(packed_batch, ticks)
                for packed_batch in renamed.to_batches()
            )

    schema = _entity_schema(cells, keys)
    for name in (VECTOR_INDEX, "value"):
        schema.add(name, ArrayType(cells.schema[name].dataType))
    return cells.mapInArrow(
        pack_batches,
        schema.add(_STEPS, ArrayType(ShortType())).add(_STEPS_IN_ONE, DoubleType()),
    )


def vectorize_cells(cells: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Sum packed cells into ``features`` per partition and key: each ``value`` at index ``place``, 0 elsewhere."""
    entity_cols = [
        name
        for name in cells.columns
        if name not in (VECTOR_INDEX, "value", _STEPS, _STEPS_IN_ONE)
    ]

    def sum_batch(batch: pa.RecordBatch, group_ids: np.ndarray) -> np.ndarray:
        indices, raw, quantized = (
            batch[name].flatten().to_numpy() for name in (VECTOR_INDEX, "value", _STEPS)
        )
        n_cells = batch[VECTOR_INDEX].value_lengths().to_numpy()
        is_raw = np.repeat(
            batch["value"].is_valid().to_numpy(zero_copy_only=False), n_cells
        )
        values = np.empty(len(indices))
        values[is_raw], values[~is_raw] = raw, quantized
        values /= np.repeat(batch[_STEPS_IN_ONE].to_numpy(), n_cells)
        return _scatter_add(
            np.repeat(group_ids, n_cells), indices[:, None], width, values
        )[0]

    def to_vectors(batches: Batches) -> Batches:
        for entities, sums in _sum_by_entity(
            batches, keys, entity_cols, sum_batch, width
        ):
            yield entities.append_column(FEATURES, to_list_array(sums))

    schema = _entity_schema(cells, entity_cols).add(FEATURES, ArrayType(DoubleType()))
    return cells.sortWithinPartitions(*keys).mapInArrow(to_vectors, schema)


def with_compressed_vectors(df: DataFrame) -> DataFrame:
    """Convert fully aggregated ``features`` to MLlib vectors, each sparse or dense, whichever is smaller."""

    def compress_batches(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_vector_array(
                batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1)
            )
            yield batch.set_column(
                batch.schema.get_field_index(FEATURES), FEATURES, vectors
            )

    fields = (
        StructField(
            field.name, VectorUDT() if field.name == FEATURES else field.dataType
        )
        for field in df.schema
    )
    cast_df = df.withColumn(FEATURES, df[FEATURES].cast("array<double>"))
    return cast_df.mapInArrow(compress_batches, StructType(list(fields)))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a two-dimensional array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _quantize_if_lossless(batch: pa.RecordBatch, ticks: int) -> pa.RecordBatch:
    """Quantize a packed batch's values to scaled int16, unless that would change any of them."""
    lists, n_rows = batch["value"], len(batch)
    values = lists.flatten().to_numpy()
    encoded_cols = lists, pa.nulls(n_rows, pa.list_(pa.int16())), pa.repeat(1.0, n_rows)
    for scale in (1.0, float(ticks)):
        quantized = np.rint(values * scale)
        if np.all((np.abs(quantized) < 2**15) & (quantized / scale == values)):
            offsets = np.append(0, lists.value_lengths().to_numpy().cumsum()).astype(
                np.int32
            )
            quantized_lists = pa.ListArray.from_arrays(
                offsets, quantized.astype(np.int16)
            )
            encoded_cols = (
                pa.nulls(n_rows, lists.type),
                quantized_lists,
                pa.repeat(scale, n_rows),
            )
            break
    base = batch.drop_columns("value")
    return pa.record_batch(
        [*base.columns, *encoded_cols],
        [*base.column_names, "value", _STEPS, _STEPS_IN_ONE],
    )


def to_vector_array(matrix: np.ndarray) -> pa.StructArray:
    """Convert the rows of a two-dimensional array to structs matching ``VectorUDT.sqlType``."""
    n_rows, width = matrix.shape
    is_nonzero = matrix != 0
    # A sparse entry takes 12 bytes and a dense entry takes 8.
    is_dense = 3 * is_nonzero.sum(axis=1) >= 2 * width

    def to_masked_lists(cells: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), cells[mask]
        )

    indices = np.broadcast_to(np.arange(width, dtype=np.int32), matrix.shape)
    fields = {
        "type": pa.array(is_dense.astype(np.int8)),
        "size": pa.array(np.full(n_rows, width, dtype=np.int32)),
        "indices": to_masked_lists(indices, is_nonzero & ~is_dense[:, None]),
        "values": to_masked_lists(matrix, is_nonzero | is_dense[:, None]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sum_by_entity(
    batches: Batches,
    keys: Sequence[str],
    entity_cols: Sequence[str],
    sum_batch: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    width: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield entities with their sums. A batch's last entity is buffered, as its rows may continue in the next."""
    max_rows = max(1, _MAX_CELLS_PER_CHUNK // width)
    pending_entity = pending_sums = None
    for chunk in (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    ):
        is_first = np.arange(len(chunk)) == 0
        for key in chunk.select(keys).columns:
            is_first[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                zero_copy_only=False
            )
        entities = chunk.select(entity_cols).filter(is_first)
        sums = sum_batch(chunk, np.cumsum(is_first) - 1)

        if pending_entity is not None and pending_entity.select(keys).equals(
            entities[:1].select(keys)
        ):
            sums[:1] += pending_sums
        elif pending_entity is not None:
            yield pending_entity, pending_sums
        if len(entities) > 1:
            yield entities[:-1], sums[:-1]
        pending_entity = entities[-1:]
        pending_sums = sums[-1:]
    if pending_entity is not None:
        yield pending_entity, pending_sums


def _scatter_add(
    row_ids: np.ndarray, indices: np.ndarray, width: int, *values: np.ndarray | None
) -> list[np.ndarray]:
    """Sum each of ``values`` into a matrix by ``row_ids`` and column ``indices``. Pass None to count instead."""
    shape = (row_ids[-1] + 1, width)
    flat_indices = (indices + row_ids[:, None] * width).ravel()
    return [
        np.bincount(flat_indices, weights, minlength=np.prod(shape)).reshape(shape)
        for weights in values
    ]


def _entity_schema(df: DataFrame, entity_cols: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, df.schema[name].dataType) for name in entity_cols]
    )
