"""Partition rows into size-balanced shards clustered by metadata, with one shard per leaf of a k-d tree.

The tree is built level by level on a narrow table of points. Exact weighted medians are found by iteratively refining
histograms. These use partial aggregation, so no points are shuffled and only a few bins per node are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.columns import array_literal, finite_or_null
from riskloom.session import checkpointed, shuffle_partitions

# A point's sort key on each axis packs its coordinate, group hash and identity hash, from high bits to low.
_COORDINATE_BITS = 12
_GROUP_BITS = 30
_ID_BITS = 20
_TIEBREAK_BITS = _GROUP_BITS + _ID_BITS
# The nodes in a level share about 2^14 histogram bins, with a minimum of 2^4 per node.
_HISTOGRAM_BITS, _MIN_HISTOGRAM_BITS = 14, 4
# Fraction of the shard size up to which a group is kept together, and by which a split may deviate from its target.
_TOLERANCE = 0.02
_BUCKETS_PER_PARTITION = 4


class _Node(NamedTuple):
    """A subtree covering shards ``[first, end)``, with the cumulative weight of all preceding shards."""

    first: int
    end: int
    weight_before: int

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


class _SplitSearch(NamedTuple):
    """Search state: the key range ``[low, high]`` in which the cumulative weight reaches ``goal``."""

    axis: int
    low: int
    high: int
    weight_before: int
    goal: float


class _Split(NamedTuple):
    """A split that routes points whose key on ``axis`` exceeds ``key`` to the right subtree.

    ``weight_before`` is the cumulative weight of all points preceding that subtree.
    """

    axis: int
    key: int
    weight_before: int


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    target_bytes: int = 256 << 20,
    n_shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous index within the shard) to ``docs``, replacing any such columns.

    Nodes are split along their widest dimension, normalised by its global range, until the total ``size`` per shard
    averages ``target_bytes``. If ``n_shards`` is set, the target is the total size divided by it instead. A node with
    an odd number of shards is split at the corresponding quantile. The next widest dimension is tried only when an
    oversized row straddles the split. Non-numeric dimensions are ordered by hash.

    Ties are broken by ``group`` and then by ``doc_id``, so skewed values are still spread across shards. Rows with the
    same dimensions and ``group`` stay together unless their total size exceeds both the largest row and 2% of a shard;
    no shard deviates from the mean by more than that. Only rows that also share ``doc_id`` (or have none) and ``size``
    are never separated. Null, NaN and infinite coordinates are treated as the minimum, and a null size as 0. Small or
    empty inputs leave shards empty.
    """
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    group = F.col("doc_id") if group is None else group
    tiebreaker = F.shiftleft(_hash_bits(_GROUP_BITS, group), _ID_BITS) + _hash_bits(
        _ID_BITS, "doc_id", group, size
    )
    coords = [_to_numeric(docs, dimension) for dimension in dimensions]
    coords_df = checkpointed(
        docs.select(
            size.alias("weight"), tiebreaker.alias("ties"), F.array(*coords).alias("at")
        )
    )
    stored_coords = [F.col("at")[axis] for axis in range(len(coords))]
    total_weight, max_weight, *bounds = coords_df.agg(
        F.sum("weight"),
        F.max("weight"),
        *(F.array(F.min(coord), F.max(coord)) for coord in stored_coords),
    ).first()
    points = coords_df.select(
        "weight", _build_sort_keys(stored_coords, bounds, F.col("ties")).alias("keys")
    )

    n_shards = (
        (n_shards or math.ceil(total_weight / target_bytes)) if total_weight else 1
    )
    shard = _route_to_shard(
        _build_kd_tree(points, len(coords), n_shards, total_weight, max_weight),
        n_shards,
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _build_sort_keys(coords, bounds, tiebreaker).alias("keys"),
    )
    indexed_df = _assign_slots(
        keyed_df.withColumn("shard", shard), points.withColumn("shard", shard), n_shards
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return indexed_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitions ``shard=<n>``. Fails if ``path`` already exists.

    Rows are not reshuffled, so a shard may have several files, each sorted by ``slot``. Empty shards have no files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _to_numeric(docs: DataFrame, dimension: Column) -> Column:
    if isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return finite_or_null(dimension.cast("double"))
    return F.when(dimension.isNotNull(), F.xxhash64(dimension).cast("double"))


def _hash_bits(bits: int, *cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols, F.lit(bits)), 64 - bits)


def _build_sort_keys(
    coords: Sequence[Column],
    bounds: Sequence[Sequence[float | None]],
    tiebreaker: Column,
) -> Column:
    keys = []
    for coord, (low, high) in zip(coords, bounds, strict=True):
        normalised = (
            F.coalesce((coord - low) / (high - low), F.lit(0.0))
            if low != high
            else F.lit(0.0)
        )
        keys.append(
            F.shiftleft(F.floor(normalised * (2**_COORDINATE_BITS - 1)), _TIEBREAK_BITS)
            + tiebreaker
        )
    return F.array(*keys)


def _build_kd_tree(
    points: DataFrame, n_axes: int, n_shards: int, total_weight: int, max_weight: int
) -> dict[int, _Split]:
    """Return the split for each internal node, keyed by the first shard of its right subtree."""
    splits: dict[int, _Split] = {}
    level = [_Node(0, n_shards, 0)]
    while nodes := {node.first: node for node in level if node.middle > node.first}:
        target_weight = total_weight / n_shards
        routed_df = points.withColumn("shard", _route_to_shard(splits, n_shards))
        searches = _plan_split_searches(routed_df, nodes, n_axes, target_weight)
        level = []
        for node_id, split in _choose_balanced_splits(
            routed_df, searches, _TOLERANCE * target_weight, max_weight
        ).items():
            node = nodes[node_id]
            splits[node.middle] = split
            level += [
                node._replace(end=node.middle),
                _Node(node.middle, node.end, split.weight_before),
            ]
    return splits


def _route_to_shard(splits: Mapping[int, _Split], n_shards: int) -> Column:
    """Traverse the tree using a row's ``keys`` and return the first shard of the deepest node reached.

    The structure of the expression is independent of the tree depth.
    """

    def descend(node: Column, _: Column) -> Column:
        middle = F.shiftright(node["first"] + node["end"], 1)
        is_right = F.get(
            node["keys"], _lookup(splits, "axis", middle).cast("int")
        ) > _lookup(splits, "key", middle)
        return (
            F.when(middle == node["first"], node)
            .when(is_right, node.withField("first", middle))
            .when(~is_right, node.withField("end", middle))
            .otherwise(node)
        )

    root = F.struct(F.lit(0).alias("first"), F.lit(n_shards).alias("end"), "keys")
    steps = F.array_repeat(F.lit(0), (n_shards - 1).bit_length())
    return F.coalesce(F.aggregate(steps, root, descend)["first"], F.lit(0))


def _lookup(records: Mapping[int, tuple], field: str, index: Column) -> Column:
    """Return ``field`` of the record at ``index``, or null. Uses an array literal with at most one entry per shard."""
    values = (
        getattr(records.get(i), field, None) for i in range(max(records, default=0) + 1)
    )
    return F.get(array_literal(values, "bigint"), index)


def _plan_split_searches(
    points: DataFrame, nodes: Mapping[int, _Node], n_axes: int, target_weight: float
) -> list[dict[int, _SplitSearch]]:
    """Return the per-node split searches grouped by axis rank, from each node's widest axis to its narrowest."""
    keys = [F.col("keys")[axis] for axis in range(n_axes)]
    searches_by_rank: list[dict[int, _SplitSearch]] = [{} for _ in keys]
    for node_id, *bounds in (
        points.groupBy("shard")
        .agg(*(F.array(F.min(key), F.max(key)) for key in keys))
        .collect()
    ):
        if node := nodes.get(node_id):
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in bounds
            ]
            for searches, axis in zip(
                searches_by_rank,
                sorted(range(n_axes), key=widths.__getitem__, reverse=True),
                strict=True,
            ):
                searches[node_id] = _SplitSearch(
                    axis, *bounds[axis], node.weight_before, node.middle * target_weight
                )
    return searches_by_rank


def _choose_balanced_splits(
    points: DataFrame,
    searches_by_rank: Sequence[Mapping[int, _SplitSearch]],
    tolerance: float,
    max_weight: int,
) -> dict[int, _Split]:
    """Choose each node's first split within ``tolerance`` of its target weight, falling back to the closest."""
    splits = {}
    best_errors = dict.fromkeys(searches_by_rank[0], math.inf)
    for searches in searches_by_rank:
        unbalanced = {
            node_id: search
            for node_id, search in searches.items()
            if best_errors[node_id] > tolerance
        }
        for node_id, split in _find_weighted_medians(
            points, unbalanced, max(max_weight, tolerance)
        ).items():
            error = abs(split.weight_before - searches[node_id].goal)
            if error < best_errors[node_id]:
                splits[node_id], best_errors[node_id] = split, error
    return splits


def _find_weighted_medians(
    points: DataFrame, searches: Mapping[int, _SplitSearch], max_group_weight: float
) -> dict[int, _Split]:
    """Narrow all searches together until each covers one key, or one group within ``max_group_weight``.

    Each split is placed on whichever side of that key or group is closer to the target weight.
    """
    splits = {}
    while searches:
        pending_searches = {}
        for node_id, bins in groupby(
            sorted(_compute_histograms(points, searches).collect()),
            key=lambda row: row.shard,
        ):
            search, bin_weight = _narrow_search(searches[node_id], bins)
            axis, low, high, weight_before, target_weight = search
            if low != high and (
                low >> _ID_BITS != high >> _ID_BITS or bin_weight > max_group_weight
            ):
                pending_searches[node_id] = search
            elif weight_before + bin_weight / 2 <= target_weight:
                splits[node_id] = _Split(axis, high, weight_before + bin_weight)
            else:
                splits[node_id] = _Split(axis, low - 1, weight_before)
        searches = pending_searches
    return splits


def _narrow_search(
    search: _SplitSearch, bins: Iterable[Row]
) -> tuple[_SplitSearch, int]:
    """Return the search narrowed to the first bin that reaches its target (or the last bin), and that bin's weight."""
    cumulative_weight = search.weight_before
    for _, low, high, bin_weight in bins:
        cumulative_weight += bin_weight
        if cumulative_weight >= search.goal:
            break
    return (
        search._replace(
            low=low, high=high, weight_before=cumulative_weight - bin_weight
        ),
        bin_weight,
    )


def _compute_histograms(
    points: DataFrame, searches: Mapping[int, _SplitSearch]
) -> DataFrame:
    """Compute each search's non-empty bins. Groups are not split across bins while a search spans multiple groups."""
    axis, low, high = (
        _lookup(searches, field, F.col("shard")) for field in ("axis", "low", "high")
    )
    bits = max(_HISTOGRAM_BITS - len(searches).bit_length(), _MIN_HISTOGRAM_BITS)
    is_single_group = F.shiftright(low, _ID_BITS) == F.shiftright(high, _ID_BITS)
    base_width = F.shiftright(high - low, bits)
    bin_width = (
        F.when(is_single_group, base_width).otherwise(
            base_width.bitwiseOR(2**_ID_BITS - 1)
        )
        + 1
    )
    key = F.get("keys", axis.cast("int"))
    # Out-of-range points go into a null bin. Filtering them out first would repeat the tree traversal for each row.
    return (
        points.withColumn("key", F.when(key.between(low, high), key))
        .groupBy("shard", F.call_function("div", F.col("key"), bin_width).alias("bin"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("weight"),
        )
        .where(F.col("low").isNotNull())
        .drop("bin")
    )


def _assign_slots(df: DataFrame, points: DataFrame, n_shards: int) -> DataFrame:
    """Number each shard's rows in hash order. Shards are split into buckets so no task has to hold a whole shard."""
    n_partitions = shuffle_partitions(df.sparkSession)
    buckets_per_shard = math.ceil(_BUCKETS_PER_PARTITION * n_partitions / n_shards)
    id_hash = F.col("keys")[0] % 2**_ID_BITS
    bucket = F.col("shard") * buckets_per_shard + F.shiftright(
        id_hash * buckets_per_shard, _ID_BITS
    ).cast("int")
    counts_df = points.groupBy("shard", bucket.alias("lane")).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    # One row per bucket: at most the number of shards plus a few per shuffle partition.
    offsets_df = F.broadcast(counts_df.select("lane", offset.alias("offset")))
    # Buckets are similar in size, so round-robin assignment balances the tasks where hash partitioning would not.
    bucketed_df = (
        df.withColumn("lane", bucket)
        .join(offsets_df, "lane", "left")
        .repartitionById(n_partitions, "lane")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy(id_hash, "row.doc_id", "keys")
    )
    return bucketed_df.withColumn("slot", F.col("offset") + row_number - 1)
