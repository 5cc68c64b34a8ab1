"""Tests for scan partition sizing, which limits the loans each task buffers before the shuffle."""

import pytest
from pyspark.sql import functions as F
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.insights import category_default_rates
from riskloom.operators.sizing import CELLS_PER_TASK_SETTING
from riskloom.sources.inputs import read_histories, read_labels
from riskloom.sources.parquet import FileRange
from tests.helpers import assert_rows_equal, final_plan, settings, write_parquet
from tests.tiny_history import LABEL_SCHEMA, SCHEMA, SPEC

N_FILES, LOANS_PER_FILE = 8, 40
LOANS = [(n // 2, n % 2 + 1, n % 3, n % 5) for n in range(N_FILES * LOANS_PER_FILE)]

# Sizing by bytes would put all files in one partition; sizing by cell count gives one partition per file.
SMALL_TASKS = {"spark.sql.files.minPartitionNum": "1", CELLS_PER_TASK_SETTING: "20"}


@pytest.fixture
def histories(tmp_path):
    for part in range(N_FILES):
        write_parquet(
            tmp_path / "histories" / f"train_{part}.parquet",
            LOANS[part::N_FILES],
            SCHEMA,
        )
    return str(tmp_path / "histories")


@pytest.fixture
def labels(tmp_path):
    label_rows = [(id_, int(id_ % 3 == 0)) for id_ in range(len(LOANS) // 2)]
    return write_parquet(tmp_path / "labels.parquet", label_rows, LABEL_SCHEMA)


@pytest.fixture
def assert_bounded_reads(spark, monkeypatch):
    """Return a helper that asserts a job reads one file per task before the shuffle, with unchanged results."""

    def check(job):
        expected = job("whole").collect()
        max_partition_sizes = set()
        original_colocate = SkewAwareGroups.colocate

        def colocate_spy(groups, n_cells):
            max_partition_sizes.add(max(_rows_per_task(groups.ordinary)))
            return original_colocate(groups)

        monkeypatch.setattr(SkewAwareGroups, "colocate", colocate_spy)
        with settings(spark, SMALL_TASKS):
            assert_rows_equal(job("cut"), expected)
        assert max_partition_sizes == {LOANS_PER_FILE}

    return check


def _rows_per_task(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("n_files", [4, 8])
def test_scan_partition_count_scales_with_input_size(spark, histories, n_files):
    with settings(spark, SMALL_TASKS):
        loans_df = read_histories(
            spark, histories, SPEC, FileRange(count=n_files), with_file_name=True
        )
        assert _rows_per_task(loans_df) == [LOANS_PER_FILE] * n_files
    assert_rows_equal(
        loans_df,
        [
            (f"train_{part}.parquet", *loan)
            for part in range(n_files)
            for loan in LOANS[part::N_FILES]
        ],
    )


def test_scan_with_small_partitions_preserves_session_pruning_and_pushdown(
    spark, histories
):
    with settings(
        spark, SMALL_TASKS | {"spark.sql.parquet.enableVectorizedReader": "false"}
    ):
        original_conf = spark.conf.getAll
        loans_df = read_histories(spark, histories, SPEC)
        assert loans_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert spark.getActiveSession().conf.getAll == original_conf
        plan = final_plan(loans_df.where("id = 3").select("a"))
    assert "ReadSchema: struct<id:bigint,a:bigint>" in plan and "EqualTo(id,3)" in plan
    assert plan.count("FileScan") == 1 and "Batched: false" in plan


def test_default_rates_read_loans_in_bounded_partitions(
    spark, histories, labels, assert_bounded_reads
):
    labels_df = read_labels(spark, labels, SPEC)
    assert_bounded_reads(
        lambda run_name: category_default_rates(
            read_histories(spark, histories, SPEC), labels_df, SPEC
        )
    )
