"""Pipeline from raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. Stages preserve all input columns, regardless of name, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_leaks
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.mixing import cycling_weights, plan_mixture
from riskloom.llm.quality import fit_quality_rules, filter_by_quality
from riskloom.llm.queries import N_SHARDS, read_labels, read_table, stored_size
from riskloom.llm.sharding import assign_shards
from riskloom.llm.shingles import Similarity
from riskloom.session import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit rules on the quality labels and drop documents scoring below 0.5. Null texts are treated as empty."""
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Texts without words are all kept, duplicate rows are kept once, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item, and rows with a null id. Null texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2, 3, repeating a row at most three times. A null source sorts last."""
    return plan_mixture(docs, cycling_weights).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, balancing shards by bytes and stratifying by language, source and length.

    Every row gets its own slot, including duplicates and rows with nulls.
    """
    dimensions = [F.col("lang"), F.col("source"), F.log(stored_size())]
    return assign_shards(docs, stored_size(), dimensions, n_shards=N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared folder and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
