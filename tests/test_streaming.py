"""Tests for streaming jobs: incremental results, restarts, and failures between table commit and checkpoint."""

from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.profiles import count_profiles, recency_profiles
from riskloom.operators.vocabulary import Vocabulary
from riskloom.sources import tables
from riskloom.sources.inputs import read_histories
from riskloom.sources.matrices import save_vocabulary
from riskloom.sources.outputs import current_version
from riskloom.sources.tables import read_table
from riskloom.streaming import histories, loan_store, predictions, updates
from riskloom.streaming.feeds import Feed, await_all
from tests.helpers import assert_rows_equal, settings, write_parquet
from tests.tiny_history import LABEL_SCHEMA, LOANS, SCHEMA, SPEC, UPDATE_SCHEMA

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
FRIDAY = datetime(2025, 3, 7, tzinfo=UTC)

_file_numbers = count()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "feed"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_with_a_failure(monkeypatch, out):
    """Return a helper that fails a job between its table commit and checkpoint, then restarts it."""
    original_write_table = tables.write_table

    def write_then_fail(df, path, **metadata):
        original_write_table(df, path, **metadata)
        if path == out:
            raise OSError("lost after publishing")

    def run(start_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after"
        ):
            patch.setattr(tables, "write_table", write_then_fail)
            await_all(start_stream())
        await_all(start_stream())

    return run


def _write_feed_file(feed, rows, schema=SCHEMA):
    write_parquet(f"{feed.path}/file_{next(_file_numbers)}.parquet", rows, schema)


@pytest.mark.parametrize(
    ("follow", "in_one_batch"),
    [
        (histories.follow_count_profiles, count_profiles),
        (histories.follow_recency_profiles, recency_profiles),
    ],
)
def test_streaming_profiles_match_batch_after_each_file(
    spark, feed, out, run_with_a_failure, follow, in_one_batch
):
    initial_rows = [*LOANS[::2], (None, 1, 0, 0)]
    late_rows = [*LOANS[1::2], LOANS[0], (2, None, 9, None)]
    _write_feed_file(feed, initial_rows)
    await_all(follow(spark, feed, out, SPEC))
    assert_rows_equal(
        read_table(spark, out),
        in_one_batch(create_small_dataframe(spark, initial_rows, SCHEMA), SPEC),
    )

    _write_feed_file(feed, late_rows)
    run_with_a_failure(lambda: follow(spark, feed, out, SPEC))
    assert_rows_equal(
        read_table(spark, out),
        in_one_batch(
            create_small_dataframe(spark, initial_rows + late_rows, SCHEMA), SPEC
        ),
    )


def test_backlog_with_mixed_integer_types_is_split_into_micro_batches(
    spark, tmp_path, out
):
    feed = Feed(str(tmp_path / "feed"), max_bytes_per_batch=1)
    for loan, int_type in zip(LOANS[:3], (" tinyint", " int", " bigint"), strict=True):
        _write_feed_file(feed, [loan], SCHEMA.replace(" int", int_type))
    await_all(histories.follow_count_profiles(spark, feed, out, SPEC))
    assert current_version(spark, out).facts["batch_id"] == 2
    assert_rows_equal(
        read_table(spark, out),
        count_profiles(create_small_dataframe(spark, LOANS[:3], SCHEMA), SPEC),
    )


@pytest.mark.parametrize(
    ("start", "schema", "missing"),
    [
        (
            lambda *args: histories.follow_count_profiles(*args, SPEC),
            "id bigint, rn int, a int",
            "b",
        ),
        (
            lambda *args: histories.follow_recency_profiles(*args, SPEC),
            "rn int, a int, b int",
            "id",
        ),
        (
            lambda *args: updates.stream_latest_loans(
                *args, f"{args[-1]}-rejected", SPEC
            ),
            f"update_id bigint, {SCHEMA}, received_at timestamp",
            "reported_at",
        ),
    ],
    ids=["feature", "key", "time"],
)
def test_missing_column_fails_batch(spark, feed, out, start, schema, missing):
    _write_feed_file(feed, [(1,) * len(schema.split(","))], schema)
    with pytest.raises(StreamingQueryException, match=f"lacks the column {missing}"):
        await_all(start(spark, feed, out))
    assert current_version(spark, out) is None


def test_missing_probability_column_fails_prediction_batch(spark, feed, out, lender):
    _write_feed_file(feed, [(1, 1, 1)], "id bigint, candidate_id bigint, fold int")
    with pytest.raises(StreamingQueryException, match="lacks the column proba"):
        await_all(
            predictions.follow_prediction_metrics(spark, feed, lender.labels, out)
        )


def test_add_batch_reads_and_compacts_only_affected_buckets(spark, out, monkeypatch):
    monkeypatch.setattr(loan_store, "MAX_PARTS_PER_BUCKET", 2)

    def add_batch(batch_id, rows):
        return loan_store.add_batch(
            create_small_dataframe(spark, rows, SCHEMA),
            out,
            ["id"],
            batch_id,
            n_buckets=8,
        )

    add_batch(0, [(id_, 1, 0, 0) for id_ in range(100)])
    for batch_id, n_parts in ((1, 2), (2, 1), (2, 1), (3, 2)):
        history_df = add_batch(batch_id, [(7, batch_id + 1, 0, 0)])
        assert_rows_equal(history_df, [(7, rn + 1, 0, 0) for rn in range(batch_id + 1)])
        bucket_dirs = {Path(file).parent for file in history_df.inputFiles()}
        assert (
            len(bucket_dirs) == n_parts
            and len({bucket_dir.name for bucket_dir in bucket_dirs}) == 1
        )
    assert (
        len(list(Path(out).glob("*/bucket=*"))) == 8 + 3
        and add_batch(4, []).collect() == []
    )


def test_upsert_handles_late_and_duplicate_updates(
    spark, feed, out, run_with_a_failure
):
    newer_update = (2, 1, 1, 5, 5, FRIDAY, FRIDAY)
    older_update = (3, 1, 1, 4, 4, MONDAY, FRIDAY)
    invalid_update = (4, 1, None, 0, 0, MONDAY, FRIDAY)

    def start_stream():
        return updates.stream_latest_loans(spark, feed, out, f"{out}-rejected", SPEC)

    _write_feed_file(feed, [newer_update], UPDATE_SCHEMA)
    await_all(start_stream())
    _write_feed_file(feed, [older_update, newer_update, invalid_update], UPDATE_SCHEMA)
    run_with_a_failure(start_stream)
    assert_rows_equal(read_table(spark, out).drop("reported_at"), [(1, 1, 2, 2, 5, 5)])
    assert_rows_equal(read_table(spark, f"{out}-rejected").select("update_id"), [(4,)])


def test_unseen_category_is_counted_once_per_update(
    spark, feed, out, run_with_a_failure
):
    save_vocabulary(spark, Vocabulary.from_terms([("a", 0)], SPEC), f"{out}-vocabulary")
    first_update = (1, 1, None, 0, 7, MONDAY, MONDAY)
    late_update = (2, 5, 1, None, 7, MONDAY, FRIDAY)

    def start_stream():
        return updates.follow_unseen_categories(spark, feed, f"{out}-vocabulary", out)

    _write_feed_file(feed, [first_update], UPDATE_SCHEMA)
    await_all(start_stream())
    _write_feed_file(feed, [first_update, late_update], UPDATE_SCHEMA)
    run_with_a_failure(start_stream)
    assert_rows_equal(
        read_table(spark, out).drop("first_received_at"), [(MONDAY.date(), "b", 7, 2)]
    )


def test_labels_and_histories_join_regardless_of_arrival_order(
    spark, feed, out, tmp_path, run_with_a_failure
):
    label_feed = Feed(str(tmp_path / "outcomes"))

    def start_stream():
        return histories.stream_trainable_borrowers(spark, feed, label_feed, out, SPEC)

    _write_feed_file(feed, [(1, 1, 0, 0), (3, 2, 0, 0), (4, 1, 0, 0)])
    _write_feed_file(label_feed, [(2, 1), (3, 0), (4, None)], LABEL_SCHEMA)
    await_all(start_stream())
    assert_rows_equal(read_table(spark, out), [(3, 0, 1, 2)])

    _write_feed_file(feed, [(2, None, 0, 0), (3, 5, 0, 0)])
    _write_feed_file(label_feed, [(1, 0)], LABEL_SCHEMA)
    run_with_a_failure(start_stream)
    assert_rows_equal(
        read_table(spark, out), [(1, 0, 1, 1), (2, 1, 1, 0), (3, 0, 2, 5)]
    )
