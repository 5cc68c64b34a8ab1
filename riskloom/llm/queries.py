"""Run the corpus operators with production settings on a directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). Model-based operators use a holdout set so that their accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import find_leaks
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard import JaccardJoin
from riskloom.llm.language import fit_dictionaries, identify_languages
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import cycling_weights, plan_mixture
from riskloom.llm.quality import fit_quality_rules, score_quality
from riskloom.llm.sharding import assign_shards
from riskloom.llm.shingles import Similarity
from riskloom.llm.toxicity import fit_toxicity, score_toxicity

N_SHARDS = 24
# Notice phrases whose individual occurrences are counted in the licence report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` from the labels table, aliasing the latter as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus 8 for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, ignoring ASCII case, and the document to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_rules(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and evidence for the strongest match."""
    docs = read_table(spark, data_dir, "documents")
    evidence = F.struct("lcs_share", "cosine", "answer_found", "item_id", "first_word")
    leaks_df = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats_df = leaks_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max(evidence).alias("clearest")
    )
    result_df = (
        docs.select("doc_id")
        .join(leak_stats_df, "doc_id", "left")
        .fillna(0, ["n_items"])
    )
    return result_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "clearest.*"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    nearest_neighbour = F.get("neighbours", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(),
        F.array_join("terms", ",").alias("terms"),
        nearest_neighbour["doc_id"].alias("nearest_example"),
        nearest_neighbour["cosine"].alias("nearest_cosine"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 90%."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), Similarity(width=3, percent=90)
    ).components()


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    report_df = plan_mixture(
        read_table(spark, data_dir, "documents"), cycling_weights
    ).report()
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their restrictiveness (``score``) and the positions of the base notices."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    notices_df = scanned_df.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    )
    return notices_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training. ``rejected`` flags low-margin results."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    return identify_languages(docs, fit_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_guess").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") != F.col("best_guess")).alias("rejected"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, partitioned by length, line length and script.

    All three are derived from the text, so identical texts share a shard unless their combined size is too large.
    """
    text = F.coalesce("text", F.lit(""))
    features_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.regexp_count(text, F.lit("\n")) + 1).alias("lines"),
        F.try_divide(F.octet_length(text), F.length(text)).alias("bytes_per_character"),
    )
    dimensions = [
        F.log("size"),
        F.log(F.col("size") / F.col("lines")),
        F.col("bytes_per_character"),
    ]
    sharded_df = assign_shards(
        features_df,
        F.col("size"),
        dimensions,
        n_shards=N_SHARDS,
        group=F.col("text_crc32"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")
