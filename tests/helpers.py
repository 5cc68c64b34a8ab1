import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.operators.groups import MAX_GROUP_ROWS_SETTING

# Simulate a large table with a few hundred rows: oversized groups, many partitions and no automatic
# broadcast joins. The time zone is far from UTC to expose results that depend on it.
LARGE_TABLE_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_parquet(path, rows, schema):
    """Write tuples to a single Parquet file, simulating input from an external system."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df, sql, data_dir):
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual, expected):
    """Assert that rows are equal, ignoring order. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(rows.collect() if hasattr(rows, "collect") else rows, key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(expected)


def pairwise_auc(labelled_scores):
    """Compute the AUC from (label, score) pairs by comparing every positive with every negative."""
    pairs = list(labelled_scores)
    positives, negatives = (
        [score for label, score in pairs if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_jobs(spark, action):
    """Count the Spark jobs triggered by ``action``. AQE is disabled because it makes the count timing-dependent."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _order(value):
    if isinstance(value, (list, tuple)):
        return (2, [_order(element) for element in value])
    if value is None or value != value:
        return (0 if value is None else 1, 0)
    if isinstance(value, datetime):
        return (2, value.timestamp())
    return (2, round(value, 8) if isinstance(value, float) else value)


def _is_close(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected
