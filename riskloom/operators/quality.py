"""Data quality checks to run on incoming data before it updates a matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null, array_literal, array_of
from riskloom.functions.labels import is_valid_label
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.packing import CODES, pack_features, unpack_features
from riskloom.operators.profiles import CELL_KEYS, aggregate_cells, count_profiles
from riskloom.operators.running import row_number
from riskloom.operators.updates import loan_key
from riskloom.operators.vocabulary import category_counts
from riskloom.schema import CREDIT, FILE_NAME, LABEL, HistorySpec

VERDICT = "verdict"
NULL_ID, BAD_POSITION, REPEATED, CONFLICTING, ACCEPTED = VERDICTS = (
    "null_id",
    "bad_rn",
    "repeated",
    "conflicting",
    "accepted",
)


def with_verdicts(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Validate each history row and add the first ``verdict`` that applies. Requires ``file_name``.

    ``null_id`` and ``bad_rn`` mark invalid keys. Exact duplicates are ``repeated``, except for the
    first occurrence by file name. Differing rows for the same loan are all ``conflicting``, since
    there is no way to tell which is correct. The remaining rows are ``accepted``, one per loan.
    """
    packed = pack_features(history, spec)
    has_entity_key = all_not_null(spec.keys)
    has_loan_key = has_entity_key & (F.col(spec.position) >= 1)
    invalid_key_df = packed.where(~F.coalesce(has_loan_key, F.lit(False))).withColumn(
        VERDICT, F.when(has_entity_key, BAD_POSITION).otherwise(NULL_ID)
    )

    is_duplicate = F.col("copy") > 1
    has_conflict = F.col("lowest") != F.col("highest")
    verdict = (
        F.when(is_duplicate, REPEATED)
        .when(has_conflict, CONFLICTING)
        .otherwise(ACCEPTED)
    )
    valid_key_df = (
        SkewAwareGroups.of(packed.where(has_loan_key), loan_key(spec))
        .with_aggregates(lowest=F.min(CODES), highest=F.max(CODES))
        .with_running([FILE_NAME], within=[CODES], copy=row_number())
        .union()
        .select(*packed.columns, verdict.alias(VERDICT))
    )
    return unpack_features(valid_key_df.unionByName(invalid_key_df), spec)


def count_verdicts_per_file(validated_df: DataFrame) -> DataFrame:
    counts = [
        F.count_if(F.col(VERDICT) == verdict).alias(f"n_{verdict}")
        for verdict in VERDICTS
    ]
    return validated_df.groupBy(FILE_NAME).agg(F.count("*").alias("n_rows"), *counts)


def file_feature_profile(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Profile each feature per file: null count, range, mode and number of values unique to the file."""
    packed = pack_features(history, spec)
    cells = aggregate_cells(
        packed, spec, [FILE_NAME], F.count("*").alias("n"), keep_nulls=True
    )
    # After aggregation, a value has one row per file that contains it, regardless of the number of loans.
    cells = cells.withColumn(
        "n_files", F.count("*").over(Window.partitionBy(*CELL_KEYS))
    )

    is_not_null = F.col("category").isNotNull()
    by_frequency = F.struct((-F.col("n")).alias("rarity"), "category")
    return cells.groupBy(FILE_NAME, "feature").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("n"))).alias("n_null"),
        F.count("category").alias("n_values"),
        F.count_if(is_not_null & (F.col("n_files") == 1)).alias("n_only_here"),
        F.min("category").alias("min_value"),
        F.max("category").alias("max_value"),
        F.min(F.when(is_not_null, by_frequency))["category"].alias("top_value"),
    )


def column_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column of count files unioned by name: file, null and nonzero counts, and the total."""
    cells = df.select(
        FILE_NAME,
        F.posexplode(array_of(columns).cast("array<bigint>")).alias("place", "n"),
    )
    per_file = cells.groupBy(FILE_NAME, "place").agg(
        F.count_if(F.col("n").isNull()).alias("n_missing"),
        F.count_if(F.col("n") > 0).alias("n_nonzero"),
        F.sum("n").alias("total"),
    )
    return per_file.groupBy(
        array_literal(columns, "string")[F.col("place")].alias("column_name")
    ).agg(
        F.count("total").alias("n_files"),
        *(F.sum(name).alias(name) for name in ("n_missing", "n_nonzero", "total")),
    )


def label_coverage(
    history: DataFrame, labels: DataFrame, spec: HistorySpec = CREDIT
) -> DataFrame:
    """For each id in either table, report its row count, file count and whether it is usable for training."""
    history_counts = (
        history.where(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg(F.count("*").alias("n_rows"), F.count_distinct(FILE_NAME).alias("n_files"))
    )
    status = (
        F.when(F.col("n_rows").isNull(), "no_history")
        .when(F.col("is_listed").isNull(), "no_label")
        .when(is_valid_label(F.col(LABEL)), "usable")
        .otherwise("bad_label")
    )
    return (
        history_counts.join(
            labels.withColumn("is_listed", F.lit(True)), list(spec.keys), "full"
        )
        .select(*spec.keys, "n_rows", "n_files", LABEL, status.alias("status"))
        .fillna(0, ["n_rows", "n_files"])
    )


def vocabulary_drift(
    train_df: DataFrame, scoring_df: DataFrame, spec: HistorySpec = CREDIT
) -> DataFrame:
    """Compare category frequencies between the training and scoring histories.

    Encoding will drop the ``unseen`` values and fill the columns of ``absent`` ones with zeros.
    """
    baseline = category_counts(train_df, spec).withColumnRenamed("n_rows", "train_rows")
    current = (
        count_profiles(scoring_df, spec)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("cnt").alias("scoring_rows"), F.count("*").alias("scoring_ids"))
    )
    joined = baseline.join(current, list(CELL_KEYS), "full").fillna(
        0, ["train_rows", "scoring_rows", "scoring_ids"]
    )

    feature_window = Window.partitionBy("feature")
    fractions = [
        F.try_divide(
            f"{dataset}_rows", F.sum(f"{dataset}_rows").over(feature_window)
        ).alias(f"{dataset}_fraction")
        for dataset in ("train", "scoring")
    ]
    status = F.when(F.col("train_rows") == 0, "unseen").when(
        F.col("scoring_rows") == 0, "absent"
    )
    return joined.select(
        *CELL_KEYS,
        "train_rows",
        "scoring_rows",
        *fractions,
        "scoring_ids",
        status.otherwise("shared").alias("status"),
    )
