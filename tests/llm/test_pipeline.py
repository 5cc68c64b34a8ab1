"""Pipeline tests on a small synthetic corpus with low-quality documents, duplicates and a leaked benchmark item."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.session import checkpointed
from tests.helpers import write_parquet
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    SCHEMA,
    make_documents,
    replace_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [(n, generate_text(n, 150), "north", "ab"[n % 2]) for n in range(60)]
LOW_QUALITY_DOCS = [
    (100 + n, " | ".join(generate_text(100 + n).upper().split()), None, "a")
    for n in range(20)
]
DUPLICATE_AND_INVALID_DOCS = [
    (200, CLEAN_DOCS[1][1], None, "b"),
    (201, replace_words(CLEAN_DOCS[3][1], [70]), None, "b"),
    (None, generate_text(203), None, "b"),
]
DUPLICATE_AND_INVALID_DOCS += [
    (202, f"{generate_text(202)} {BENCHMARK_ITEM}", None, "b"),
    CLEAN_DOCS[5],
]
EDGE_CASE_DOCS = [
    (300, None, None, None),
    (301, "", None, "b"),
    (302, generate_text(302, 9_000), None, "a"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (*row, *["theirs"] * len(CLASHING_COLUMNS))
        for row in CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_AND_INVALID_DOCS
        + EDGE_CASE_DOCS
    ]
    write_parquet(
        corpus_dir / "documents.parquet",
        rows,
        ", ".join([SCHEMA, *(f"{name} string" for name in CLASHING_COLUMNS)]),
    )
    label_rows = [
        (row[0], int(row in CLEAN_DOCS), None)
        for row in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS[:12]
    ]
    write_parquet(
        corpus_dir / "labels.parquet",
        label_rows,
        "doc_id bigint, quality int, toxic int",
    )
    write_parquet(
        corpus_dir / "benchmark.parquet",
        [(1, BENCHMARK_ITEM)],
        "item_id bigint, text string",
    )
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_mixes_and_shards(spark, data_dir):
    rows = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    copies = Counter(row.doc_id for row in rows)
    assert copies.keys() <= {row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS}
    assert all(2 <= copies[n] <= 3 for n in range(1, 60, 2)) and all(
        copies[n] <= 1 for n in range(0, 60, 2)
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert all(
        0 <= row.shard < 24 and row.score == row.size == "theirs" for row in rows
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        result_df = checkpointed(stage(spark, empty_df, data_dir))
        assert result_df.collect() == [] and result_df.columns[:4] == empty_df.columns
