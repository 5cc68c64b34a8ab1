"""Tests for physical query plans: scans, shuffles and data skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from riskloom.operators import groups, metrics, sizing, splits
from riskloom.operators.bounded import broadcast_if_small, create_small_dataframe
from riskloom.operators.groups import SkewAwareGroups, salted_join
from riskloom.operators.matrix import encode
from riskloom.operators.profiles import count_profiles, full_profiles
from riskloom.operators.running import (
    BLOCK,
    RunningAggregate,
    assign_range_blocks,
    row_number,
    running_totals_by_block,
    running_totals_by_window,
)
from riskloom.operators.scatter import pack_cells, vectorize_cells
from riskloom.operators.vocabulary import Vocabulary, learn_vocabulary
from riskloom.operators.weights import (
    group_histories,
    history_lengths,
    add_recency_weights,
)
from riskloom.queries.warehouse import Warehouse
from riskloom.sources.tables import increment_totals, read_table
from tests.helpers import LARGE_TABLE_SETTINGS, assert_rows_equal, final_plan, settings
from tests.tiny_history import SCHEMA, SPEC


@pytest.fixture
def skewed(spark):
    """Return 30,000 loans in ten partitions, a third of which belong to id 0."""
    return spark.range(0, 30_000, 1, 10).selectExpr(
        "if(id % 3 = 0, 0, id DIV 9) AS id",
        "int(id) AS rn",
        "int(id % 4) AS a",
        "int(id % 5) AS b",
    )


@pytest.mark.parametrize("profile", [count_profiles, full_profiles])
def test_profiles_shuffle_once_without_python_udfs(spark, sample_dir, profile):
    plan = final_plan(profile(Warehouse(spark, sample_dir).history()))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(id"]
    assert "Python" not in plan and "Arrow" not in plan


def test_label_join_does_not_shuffle_feature_vectors(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(
            encode(
                warehouse.history(),
                learn_vocabulary(warehouse.history()),
                warehouse.labels(),
            ).rows
        )
    after_encoding, _, before_encoding = plan.partition("MapInArrow")
    assert (after_encoding.count("Exchange"), before_encoding.count("Exchange")) == (
        0,
        2,
    )


def test_encode_prunes_unused_feature_columns(spark, sample_dir):
    vocabulary = Vocabulary.from_columns(["pre_util_3_x", "history_length"])
    plan = final_plan(encode(Warehouse(spark, sample_dir).history(), vocabulary).rows)
    assert "ReadSchema: struct<id:bigint,rn:int,pre_util:int>" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_recency_weights_keep_hot_key_spread_across_partitions(spark, skewed):
    with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: "1000"}):
        weighted_df = add_recency_weights(group_histories(skewed, SPEC), SPEC).union()
        rows = weighted_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 30_000
    assert len({row.task for row in rows if row.id == 0}) == 10


def test_encode_adds_one_scan_for_hot_keys(spark, sample_dir):
    history_df = Warehouse(spark, sample_dir).history()
    with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: "100"}):
        assert (
            final_plan(encode(history_df, learn_vocabulary(history_df)).rows).count(
                "FileScan"
            )
            == 2
        )


def test_profiles_are_exact_when_oversized_groups_exceed_broadcast_limit(
    spark, skewed, monkeypatch
):
    expected = full_profiles(skewed, SPEC).collect()
    monkeypatch.setattr(groups, "MAX_OVERSIZED_GROUPS", 3)
    with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: "2"}):
        oversized_ids = {
            row.id
            for row in SkewAwareGroups.of(skewed, ["id"])
            .oversized.select("id")
            .distinct()
            .collect()
        }
        assert len(oversized_ids) == 3 and 0 in oversized_ids
        assert_rows_equal(full_profiles(skewed, SPEC), expected)


def test_duplicate_rows_are_spread_across_blocks(spark, as_if_large):
    duplicates_df = spark.range(0, 900, 1, 9).select(
        F.expr("int(id DIV 1000)").alias("value")
    )
    assert (
        assign_range_blocks(duplicates_df, ["value"])
        .groupBy(BLOCK)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 400
    )


def test_running_totals_by_block_match_window_results(spark, as_if_large):
    rows = [
        (None if n % 7 == 0 else n % 3 // 2, n, None if n % 4 == 0 else n * 37 % 11)
        for n in range(120)
    ]
    df = create_small_dataframe(spark, rows, "team int, step int, value int")
    aggregates = {
        "rank": row_number(),
        "so_far": RunningAggregate(F.sum, F.col("value"), group_total="in_all"),
        "peak": RunningAggregate(F.max, F.struct("value", "step")),
    }
    order = [F.desc("step")]
    assert_rows_equal(
        running_totals_by_block(df, ["team"], order, **aggregates),
        running_totals_by_window(df, ["team"], order, **aggregates),
    )


def test_splits_and_metrics_avoid_single_partition_shuffle(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    labels_df = splits.filter_labelled(warehouse.labels())
    scored_df = warehouse.scored_predictions()
    for df in (
        splits.stratified_holdout(labels_df),
        splits.shuffled_folds(labels_df),
        splits.ordered_folds(labels_df),
    ):
        assert "SinglePartition" not in final_plan(df)
    for metric in (metrics.roc_auc, metrics.roc_curve):
        assert "SinglePartition" not in final_plan(metric(scored_df, ["candidate_id"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "1", "NULL"])
def test_salted_join_matches_regular_join_without_skew(spark, skewed, how, hot_key):
    df = skewed.withColumn("id", F.expr(f"if(id = 0, {hot_key}, id)"))
    lookup_df = spark.range(0, 4_000, 2).withColumn("half", F.col("id") / 2)
    with settings(spark, LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        joined_rows = (
            salted_join(df, lookup_df, ["id"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, df.join(lookup_df, "id", how).collect())
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 5_000


def test_only_small_tables_are_broadcast(spark, as_if_large):
    for n_rows, is_broadcast in ((3, True), (4, False)):
        joined_df = spark.range(10).join(
            broadcast_if_small(spark.range(n_rows), max_rows=3), "id"
        )
        assert ("BroadcastExchange" in final_plan(joined_df)) == is_broadcast


def _count_nonempty_partitions(df):
    return len(
        {row.task for row in df.withColumn("task", F.spark_partition_id()).collect()}
    )


@pytest.mark.parametrize("profile", [count_profiles, full_profiles])
def test_profile_partition_count_scales_with_input_size(spark, profile):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    loans_df = spark.range(100 * n_tasks).selectExpr(
        "id DIV 2 AS id", "int(id % 2 + 1) AS rn", "0 AS a", "1 AS b"
    )
    with settings(spark, {"spark.riskloom.cellsPerTask": "400"}):
        assert _count_nonempty_partitions(profile(loans_df, SPEC)) == n_tasks


def test_stored_totals_are_aggregated_in_bounded_partitions_after_shuffle(
    spark, tmp_path
):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    for batch_id in (1, 2):
        increment_totals(
            spark.range(100 * n_tasks).withColumn("cnt", F.col("id") * batch_id),
            str(tmp_path),
            ["id"],
            batch_id,
        )
    with settings(spark, {"spark.riskloom.cellsPerTask": "400"}):
        totals_df = read_table(spark, str(tmp_path))
    assert (
        _count_nonempty_partitions(totals_df) == n_tasks
        and "Aggregate" not in final_plan(totals_df).partition("Exchange")[2]
    )
    assert_rows_equal(totals_df, [(id_, 3 * id_) for id_ in range(100 * n_tasks)])


@pytest.fixture
def loans_and_feed(spark, as_if_large, monkeypatch):
    """Return loans (two each for 50 borrowers, 40 for a hot key) and a feed with too many keys to broadcast."""
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 5, raising=False)
    monkeypatch.setattr(sizing, "KEYS_PER_TASK", 1_000, raising=False)
    loans = [(n // 2, n % 2 + 1, n % 3, 0) for n in range(100)] + [
        (99, n + 1, 0, 0) for n in range(40)
    ]
    updates = [(id_, 2 + id_ % 2, 7, 7) for id_ in (*range(20), 99)]
    metadata_cols = {"update_id": F.col("id"), "reported_at": F.timestamp_seconds("id")}
    return create_small_dataframe(spark, loans, SCHEMA), create_small_dataframe(
        spark, updates, SCHEMA
    ).withColumns(metadata_cols)


def test_lookup_join_partition_count_scales_with_key_count(spark, loans_and_feed):
    for n_tasks in (5, 10):
        keys_df = spark.range(n_tasks * sizing.KEYS_PER_TASK)
        assert (
            _count_nonempty_partitions(
                sizing.join_by_lookup(spark.range(20_000), keys_df, ["id"], "left_anti")
            )
            == n_tasks
        )


def _capture_checkpointed_joins(module, monkeypatch):
    joins = []
    original_checkpointed = module.checkpointed
    monkeypatch.setattr(
        module,
        "checkpointed",
        lambda df: joins.extend(re.findall(r"\w+Join", final_plan(df)))
        or original_checkpointed(df),
    )
    return joins


def test_pack_cells_uses_two_bytes_for_counts_and_shares_and_preserves_other_values(
    spark,
):
    vectors = [
        [3.0, 32_767.0],
        [0.1234, 1.0001],
        [1.0, 32_768.0],
        [0.5, 1 / 3],
        [float("inf"), -2.0],
    ]
    cells = [
        (id_, index, value)
        for id_, vector in enumerate(vectors)
        for index, value in enumerate(vector)
    ]
    cells_df = create_small_dataframe(
        spark, cells, "id bigint, place smallint, value double"
    ).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        packed_df = pack_cells(cells_df, ["id"], SPEC.ticks)
        packed_rows = packed_df.collect()
    assert [row.id for row in packed_rows if row.value is None] == [0, 1]
    mixed_encoding_df = create_small_dataframe(
        spark, packed_rows, packed_df.schema
    ).coalesce(1)
    assert [
        row.features for row in vectorize_cells(mixed_encoding_df, ["id"], 2).collect()
    ] == vectors
