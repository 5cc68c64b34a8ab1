"""Tests for the corpus queries on the sample tables."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from riskloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_rows_equal, run_sql, to_tuples


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.jaccard_join, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["exact_dedup", "jaccard_join"],
)
def test_results_match_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


@pytest.mark.parametrize(
    ("query", "column", "truth"),
    [
        (queries.quality_classifier, "predicted", "quality FROM labels"),
        (queries.toxicity, "predicted", "toxic FROM labels"),
        (queries.language_id, "lang_pred", "lang FROM documents"),
    ],
)
def test_held_out_accuracy(spark, corpus_dir, query, column, truth):
    labels = dict(to_tuples(run_sql(f"SELECT doc_id, {truth}", corpus_dir)))
    rows = query(spark, corpus_dir).collect()
    assert len(rows) == 1_000 and all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(
            row[column] == labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in labels
        )
        > 0.95
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    sql = "SELECT doc_id, EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) FROM documents"
    result_df = queries.benchmark_decontamination(spark, corpus_dir).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(result_df, to_tuples(run_sql(sql, corpus_dir)))


def test_license_scan_counts_base_notices_and_preserves_labels(spark, corpus_dir):
    pattern = "|".join(queries.BASE_NOTICES).replace(" ", "[^a-z0-9]+")
    sql = f"SELECT doc_id, len(regexp_extract_all(lower(text), '{pattern}')) FROM documents"
    rows = queries.license_scan(spark, corpus_dir).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_base) for row in rows], to_tuples(run_sql(sql, corpus_dir))
    )
    for row in rows:
        assert (row.n_base == 0) == (row.first_word is None) == (row.base_labels == "")
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}


def test_source_mixing_meets_targets(spark, corpus_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mixing(spark, corpus_dir).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_shards_are_balanced_and_colocate_identical_texts(spark, corpus_dir):
    rows = queries.sharding(spark, corpus_dir).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.15 * min(shard_sizes.values())
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
