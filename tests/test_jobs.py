"""Tests for batch job outputs, reruns and failure recovery."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from riskloom.models.booster import Booster
from riskloom.plans import wide_parts
from riskloom.sources.inputs import read_histories
from riskloom.sources.outputs import resolve_path
from riskloom.sources.parquet import FileRange
from riskloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, write_parquet
from tests.tiny_history import LOANS, MATRIX, SCHEMA, SPEC

LABELLED_MATRIX = [(*MATRIX[0], 0), (*MATRIX[1], 1), (*MATRIX[2], None)]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def tiny(tmp_path):
    """Write the sample loans to two files, with borrower 1 spanning both, plus a label file."""
    write_parquet(tmp_path / "raw" / "train_0", LOANS[:2], SCHEMA)
    write_parquet(tmp_path / "raw" / "train_1", LOANS[2:], SCHEMA)
    (tmp_path / "labels.csv").write_text("id,flag\n1,0\n2,1\n3,\n9,1\n")
    return str(tmp_path / "raw"), str(tmp_path / "labels.csv")


@pytest.fixture
def fitted_ids(monkeypatch):
    """Record the ids passed to each ``Booster.fit`` call."""
    ids_per_fit, original_fit = [], Booster.fit

    def spy_fit(df, *args):
        ids_per_fit.append({row.id for row in df.select("id").collect()})
        return original_fit(df, *args)

    monkeypatch.setattr(Booster, "fit", spy_fit)
    return ids_per_fit


def _read_text_table(spark, path, separator=","):
    (file,) = Path(resolve_path(spark, path)).glob("*.csv")
    return pd.read_csv(file, sep=separator)


def test_count_parts_have_columns_only_for_observed_categories(spark, tiny, out):
    write_parquet(f"{tiny[0]}/train_2", [(5, 1, None, None)], SCHEMA)
    wide_parts.stage_count_parts(spark, tiny[0], f"{out}/parts", SPEC)
    files = Path(resolve_path(spark, f"{out}/parts")).rglob("*.parquet")
    assert sorted(list(pd.read_parquet(file, partitioning=None)) for file in files) == [
        ["id"],
        ["id", "a_0", "a_1", "a_2", "b_1", "b_2"],
        ["id", "a_0", "a_1", "b_1"],
    ]
    report = wide_parts.stack_count_parts(spark, f"{out}/parts", f"{out}/stack", SPEC)
    assert_rows_equal(report.where("column_name = 'a_2'"), [("a_2", 1, 2, 2, 2)])
    assert_rows_equal(
        read_table(spark, f"{out}/stack").where("id = 1").select("a_0", "b_2"),
        [(1, 0), (1, 1)],
    )


def test_assembles_externally_staged_wide_parts(spark, tiny, out, tmp_path):
    parts_dir = tmp_path / "parts"
    write_parquet(
        parts_dir / "count_0", [(1, 2, 1)], "id bigint, a_10 bigint, a_2 bigint"
    )
    write_parquet(parts_dir / "count_1", [(2, 4), (5, 1)], "id bigint, b_1 bigint")
    write_parquet(
        parts_dir / "share_0",
        [(1, 0.7, 0.3, 3)],
        "id bigint, a_10 double, a_2 double, history_lenght int",
    )
    write_parquet(
        parts_dir / "share_1",
        [(2, 1.0, 4), (3, 1.0, 1)],
        "id bigint, b_1 double, history_lenght int",
    )
    wide_parts.assemble_parts(
        spark,
        str(parts_dir),
        FileRange("count"),
        FileRange("share"),
        out,
        tiny[1],
        SPEC,
    )
    assert read_table(spark, out).columns[1:5] == ["a_2_x", "a_10_x", "b_1_x", "a_2_y"]
    assert_rows_equal(
        read_table(spark, out),
        [(1, 1, 2, 0, 0.3, 0.7, 0, 3, 0), (2, 0, 0, 4, 0, 0, 1, 4, 1)],
    )

    write_parquet(parts_dir / "count_2", [(2, 1)], "id bigint, b_1 bigint")
    with pytest.raises(ValueError, match="spans several parts"):
        wide_parts.assemble_parts(
            spark,
            str(parts_dir),
            FileRange("count"),
            FileRange("share"),
            out,
            spec=SPEC,
        )
