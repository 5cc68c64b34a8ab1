"""Tests for wide-format part files: schemas, file ranges and matrix assembly."""

from pathlib import Path

import pandas as pd
import pytest

from riskloom.plans import wide_parts
from riskloom.plans.wide_parts import COUNT_FILES, SHARE_FILES
from riskloom.sources.outputs import resolve_path
from riskloom.sources.parquet import FileRange
from tests.helpers import assert_rows_equal, count_jobs, final_plan, write_parquet
from tests.tiny_history import LABEL_SCHEMA, LOANS, SCHEMA, SPEC


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def raw(tmp_path):
    """Write the sample loans to two files, with borrower 1 in both, and return the directory."""
    write_parquet(tmp_path / "raw" / "train_0", LOANS[:2], SCHEMA)
    write_parquet(tmp_path / "raw" / "train_1", LOANS[2:], SCHEMA)
    return str(tmp_path / "raw")


def test_job_count_is_independent_of_schema_count(spark, tmp_path):
    def count_staging_jobs(n_schemas):
        rows = [(n, 1, n, 0, f"train_{n}") for n in range(n_schemas)]
        path = write_parquet(
            tmp_path / f"raw_{n_schemas}", rows, f"{SCHEMA}, file_name string"
        )
        return count_jobs(
            spark,
            lambda: wide_parts.stage_count_parts(spark, path, f"{path}-parts", SPEC),
        )

    assert count_staging_jobs(3) == count_staging_jobs(100)
    assert len(list((tmp_path / "raw_100-parts").rglob("*.parquet"))) == 100


def test_stack_count_parts_reads_requested_file_range(spark, raw, out):
    wide_parts.stage_count_parts(spark, raw, out, SPEC)
    report_df = wide_parts.stack_count_parts(
        spark, out, f"{out}-stack", SPEC, FileRange("train", 0, 1)
    )
    assert_rows_equal(
        report_df.select("column_name", "total"), [("a_0", 1), ("a_1", 1), ("b_1", 2)]
    )


def test_export_overwrites_all_previous_parts(spark, raw, out):
    wide_parts.export_parts(spark, raw, out, SPEC)
    wide_parts.export_parts(spark, raw, out, SPEC, FileRange("train", 0, 1))
    assert_rows_equal(
        wide_parts.read_exported_parts(spark, out, SPEC),
        [(1, "train_0", [1, 1, 2], [0.2748, 0.7252, 1.0], 2)],
    )
    wide_parts.export_parts(spark, raw, out, SPEC, FileRange("train", 5, 1))
    assert wide_parts.read_exported_parts(spark, out, SPEC).collect() == []


def test_exported_parts_are_read_without_broadcast(spark, raw, out):
    wide_parts.export_parts(spark, raw, out, SPEC)
    assert "Broadcast" not in final_plan(
        wide_parts.read_exported_parts(spark, out, SPEC)
    )


def test_parts_and_labels_are_assembled_without_broadcast(
    spark, raw, out, tmp_path, monkeypatch
):
    written_dfs = []
    original_write_csv = wide_parts.write_csv
    monkeypatch.setattr(
        wide_parts,
        "write_csv",
        lambda df, path: written_dfs.append(df) or original_write_csv(df, path),
    )
    wide_parts.export_parts(spark, raw, out, SPEC)
    labels_path = write_parquet(tmp_path / "labels", [(1, 0), (2, 1)], LABEL_SCHEMA)
    wide_parts.assemble_parts(
        spark, out, COUNT_FILES, SHARE_FILES, f"{out}.csv", labels_path, SPEC
    )
    assert "Broadcast" not in final_plan(*written_dfs)
