"""Tests for k-d tree sharding."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.operators.bounded import create_small_dataframe
from tests.helpers import assert_rows_equal, final_plan
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    with_clashing_columns,
)

POINTS_SCHEMA = "doc_id bigint, bytes bigint, x double, y double"


def _shards(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def _shard_points(spark, rows, partitions=3, **options):
    points_df = create_small_dataframe(spark, rows, POINTS_SCHEMA).repartition(
        partitions
    )
    return assign_shards(points_df, F.col("bytes"), [F.col("x"), F.col("y")], **options)


def test_splits_grid_into_quadrants_of_target_size(spark):
    sharded_df = _shard_points(
        spark, [(n, 10, n % 20, n // 20) for n in range(400)], target_bytes=1_000
    )
    assert_no_python_udfs(sharded_df)
    assert "hashpartitioning(lane" not in final_plan(sharded_df)
    quadrants = {
        shard: {(row.x >= 10, row.y >= 10) for row in rows}
        for shard, rows in _shards(sharded_df).items()
    }
    assert quadrants == {
        0: {(False, False)},
        1: {(False, True)},
        2: {(True, False)},
        3: {(True, True)},
    }


def test_balances_shards_with_ties_and_nulls_regardless_of_partitioning(spark):
    rng = random.Random(1)
    edge_values = [None, float("nan"), float("inf"), 0.5, 0.5, 0.5]
    rows = [
        (n, rng.randint(1, 100), rng.choice([*edge_values, rng.random()]), 1.0)
        for n in range(2_000)
    ]
    sharded_df = _shard_points(spark, rows, n_shards=7)
    mean = sum(row[1] for row in rows) / 7
    weights = [
        sum(row.bytes for row in shard_rows)
        for shard_rows in _shards(sharded_df).values()
    ]
    assert len(weights) == 7 and all(abs(weight - mean) <= 100 for weight in weights)
    assert_rows_equal(
        _shard_points(spark, rows[::-1], partitions=5, n_shards=7).drop("x"),
        sharded_df.drop("x"),
    )


def test_colocates_small_groups_and_splits_oversized_group(spark):
    rows = [(n, 1, 0.0, 0 if n < 1_500 else n // 7) for n in range(3_000)]
    shards = _shards(_shard_points(spark, rows, n_shards=5, group=F.col("y")))
    group_keys = [
        key for shard_rows in shards.values() for key in {row.y for row in shard_rows}
    ]
    assert group_keys.count(0) == 3 and len(group_keys) == len(set(group_keys)) + 2
    assert all(abs(len(shard_rows) - 600) <= 12 for shard_rows in shards.values())


def test_balances_rows_with_null_ids(spark):
    shards = _shards(
        _shard_points(
            spark, [(None, 1_000 + n, 0.0, 0.0) for n in range(600)], n_shards=4
        )
    )
    weights = [sum(row.bytes for row in shard_rows) for shard_rows in shards.values()]
    assert len(weights) == 4 and all(
        abs(weight - sum(weights) / 4) < 1_600 for weight in weights
    )


def test_written_shards_round_trip_in_slot_order(spark, tmp_path):
    sharded_df = _shard_points(
        spark, [(n, 10, n % 20, n // 20) for n in range(200)], n_shards=2
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


def test_deep_tree_produces_equal_sized_shards(spark):
    shards = _shards(
        _shard_points(
            spark, [(n, 1, n % 50, n // 50) for n in range(1_500)], target_bytes=3
        )
    )
    assert sorted(shards) == list(range(500)) and {
        len(rows) for rows in shards.values()
    } == {3}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a", "en"),
        (3, "a", "en"),
        (None, "b", None, "s"),
        (4, "long " * 400_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    shard_args = F.octet_length("text"), [
        F.col("lang"),
        F.col("source"),
        F.length("text"),
    ]
    sharded_df = assign_shards(docs, *shard_args, n_shards=8)
    assert sharded_df.columns == docs.columns and set(_shards(sharded_df)) <= set(
        range(8)
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert assign_shards(make_documents(spark, []), *shard_args).collect() == []
