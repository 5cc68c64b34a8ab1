"""Tests for training data preparation: codegen for loan scans and columnar matrix reads and writes."""

import re
from dataclasses import replace

import pytest
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import encode
from riskloom.operators.profiles import count_profiles
from riskloom.operators.vocabulary import category_counts, learn_vocabulary
from riskloom.schema import CREDIT
from riskloom.sources import matrices
from riskloom.sources.inputs import history_schema, read_histories
from riskloom.sources.outputs import resolve_path
from tests.helpers import assert_rows_equal, settings, write_parquet
from tests.tiny_history import COLUMNS, LABEL_SCHEMA, LOANS, MATRIX, SCHEMA, SPEC

MAX_JIT_METHOD_BYTES = 8_000


def _make_encoded_matrix(spark, spec=SPEC):
    loans = create_small_dataframe(spark, LOANS, SCHEMA)
    labels = create_small_dataframe(spark, [(1, 1), (2, 0), (3, None)], LABEL_SCHEMA)
    return encode(loans, learn_vocabulary(loans, spec), labels)


@pytest.mark.parametrize("step", [category_counts, count_profiles])
def test_scan_codegen_stays_under_jit_method_size_limit(spark, tmp_path, step):
    for part in range(2):
        write_parquet(
            tmp_path / f"train_{part}.parquet",
            [[part] * len(CREDIT.columns)],
            history_schema().toDDL(),
        )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = step(read_histories(spark, str(tmp_path)))._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_columnar_writer_matches_row_writer(spark, either_route, tmp_path):
    matrix = _make_encoded_matrix(spark, replace(SPEC, label="late"))
    path = str(tmp_path / "by columns")
    written_df = matrices.write_encoded_matrix(matrix, path, ["flag"])
    expected = [
        (*row, flag) for row, flag in zip(MATRIX[:3], (1, 0, None), strict=True)
    ]
    assert_rows_equal(written_df, expected)
    assert (
        spark.read.parquet(resolve_path(spark, path)).dtypes
        == matrix.to_wide(["id"], ["flag"], True).dtypes
    )

    vectors = matrices.read_encoded_vectors(spark, path)
    assert vectors.most_rows() == 3
    assert_rows_equal(
        [(row.id, *row.features.toArray(), row.flag) for row in vectors.rows.collect()],
        expected,
    )


def test_empty_matrix_preserves_columns(spark, tmp_path):
    matrix = _make_encoded_matrix(spark)
    assert matrices.write_encoded_matrix(
        matrix.where(matrix.rows.id < 0), str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(resolve_path(spark, str(tmp_path))).columns == [
        "id",
        *COLUMNS,
    ]
    assert matrices.read_encoded_vectors(spark, str(tmp_path)).rows.isEmpty()


def test_matrix_round_trips_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.matrices.link./out", tmp_path.as_uri()
    )
    path = "viewfs://matrices/out/matrix"
    assert_rows_equal(
        matrices.write_encoded_matrix(_make_encoded_matrix(spark), path), MATRIX[:3]
    )
    rows = matrices.read_encoded_vectors(spark, path).rows.collect()
    assert_rows_equal([(row.id, *row.features.toArray()) for row in rows], MATRIX[:3])
