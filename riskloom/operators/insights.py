"""Model-free exploratory analysis of encoded features: their distributions and association with defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import Matrix
from riskloom.operators.metrics import (
    CANDIDATE,
    auc_from_counts,
    roc_auc,
    score_counts,
    with_outcomes,
)
from riskloom.operators.packing import pack_features
from riskloom.operators.profiles import CELL_KEYS, aggregate_cells, full_profiles
from riskloom.operators.scatter import VECTOR_INDEX
from riskloom.operators.splits import ClassSizes, filter_labelled, trainable_labels
from riskloom.operators.vocabulary import COUNT, SHARE
from riskloom.operators.weights import (
    group_histories,
    history_lengths,
    normalized_weight_column,
    add_recency_weights,
)
from riskloom.schema import CREDIT, HISTORY_LENGTH, LABEL, HistorySpec
from riskloom.session import checkpointed


def category_default_rates(
    history: DataFrame, labels: DataFrame, spec: HistorySpec = CREDIT
) -> DataFrame:
    """Compute the default rate of borrowers with each feature value, unweighted and weighted by recency share."""
    scaled_share = F.rint(F.col("share") * spec.ticks).cast("bigint")
    return (
        full_profiles(history, spec, filter_labelled(labels))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("n_ids"),
            F.sum(LABEL).alias("n_defaults"),
            (F.sum(LABEL) / F.count("*")).alias("default_rate"),
            F.try_divide(F.sum(scaled_share * F.col(LABEL)), F.sum(scaled_share)).alias(
                "recency_default_rate"
            ),
        )
    )


def exponent_sweep(
    history: DataFrame,
    labels: DataFrame,
    exponents: Sequence[float],
    spec: HistorySpec = CREDIT,
) -> DataFrame:
    """Compute each value's mean share among defaulters and non-defaulters for several exponents in one pass.

    The mean share is the sum of normalized row weights divided by the class size, so no profiles need to be built.
    """
    class_sizes = ClassSizes.of(trainable_labels(history, labels, spec.keys))
    weight_cols = [normalized_weight_column(index) for index in range(len(exponents))]
    weighted = add_recency_weights(
        group_histories(history, spec, filter_labelled(labels)), spec, exponents
    ).union()
    per_class = aggregate_cells(
        weighted, spec, [LABEL], *(F.sum(name).alias(name) for name in weight_cols)
    )

    def mean_share(weight_col: str, label: int, class_size: int) -> Column:
        scaled_total = F.sum(
            F.when(F.col(LABEL) == label, F.col(weight_col)).otherwise(0)
        )
        return F.try_divide(scaled_total, F.lit(class_size * spec.ticks))

    results = [
        F.struct(
            F.lit(float(exponent)).alias("exponent"),
            *CELL_KEYS,
            mean_share(weight_col, 1, class_sizes.positives).alias(
                "mean_share_default"
            ),
            mean_share(weight_col, 0, class_sizes.negatives).alias("mean_share_other"),
        )
        for exponent, weight_col in zip(exponents, weight_cols, strict=True)
    ]
    return (
        per_class.groupBy(*CELL_KEYS)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def single_feature_auc(matrix: Matrix) -> DataFrame:
    """Compute the univariate AUC of each column in a labelled matrix, excluding categories that never occur."""
    counts = checkpointed(score_counts(matrix.cells(LABEL), [VECTOR_INDEX], "value"))
    observed = {
        row[VECTOR_INDEX]
        for row in counts.where(F.col("score") != 0)
        .select(VECTOR_INDEX)
        .distinct()
        .collect()
    }
    index_pairs = zip(
        matrix.vocabulary.places(COUNT), matrix.vocabulary.places(SHARE), strict=True
    )
    unobserved = [
        index
        for pair in index_pairs
        if observed.isdisjoint(pair)
        for index in pair
        if index is not None
    ]
    aucs = auc_from_counts(
        counts.where(~F.col(VECTOR_INDEX).isin(unobserved)), [VECTOR_INDEX]
    )
    expected_keys = (
        (index,)
        for index in sorted(set(range(len(matrix.columns))).difference(unobserved))
    )
    report = create_small_dataframe(
        counts.sparkSession, expected_keys, f"{VECTOR_INDEX} int"
    ).join(aucs, VECTOR_INDEX, "left")
    return matrix.name_places(report.select(VECTOR_INDEX, "auc"))


def auc_by_history_length(
    predictions: DataFrame,
    labels: DataFrame,
    history: DataFrame,
    band_starts: Sequence[int] = (1, 2, 5, 10),
    spec: HistorySpec = CREDIT,
) -> DataFrame:
    """Compute each candidate's AUC per history length ``band``. Borrowers below all bands are assigned ``none``."""
    band = F.lit("none")
    for start, next_start in zip(band_starts, [*band_starts[1:], None], strict=True):
        suffix = (
            "+"
            if next_start is None
            else "" if next_start == start + 1 else f"-{next_start - 1}"
        )
        band = F.when(F.col(HISTORY_LENGTH) >= start, f"{start}{suffix}").otherwise(
            band
        )
    borrowers = labels.join(history_lengths(history, spec), list(spec.keys), "left")
    scored = with_outcomes(predictions, borrowers)
    return roc_auc(scored.withColumn("band", band), [CANDIDATE, "band"])


def approx_category_counts(
    history: DataFrame, spec: HistorySpec = CREDIT, precision: int = 14
) -> DataFrame:
    """Compute the exact row count (``n_rows``) and approximate distinct key count (``approx_ids``) per feature value.

    Only HyperLogLog sketches of ``2 ** precision`` registers are shuffled; the default has a standard error of 0.8%.
    """
    packed = pack_features(history.where(all_not_null(spec.keys)), spec).withColumn(
        "owner", F.xxhash64(*spec.keys)
    )
    approx_ids = F.hll_sketch_estimate(F.hll_sketch_agg("owner", precision))
    return aggregate_cells(
        packed, spec, [], F.count("*").alias("n_rows"), approx_ids.alias("approx_ids")
    )


def approx_quantiles(
    matrix: Matrix,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return an observed value within ``rank_error`` of each percentile per column, ignoring missing values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        matrix.cells()
        .dropna()
        .groupBy(VECTOR_INDEX)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
    )
    expected_keys = (
        (index, *level)
        for index in range(len(matrix.columns))
        for level in enumerate(percentiles)
    )
    report = (
        create_small_dataframe(
            matrix.rows.sparkSession,
            expected_keys,
            f"{VECTOR_INDEX} int, level int, pct int",
        )
        .join(sketches, VECTOR_INDEX, "left")
        .select(
            VECTOR_INDEX, "pct", "n_values", F.get("quantiles", "level").alias("value")
        )
        .fillna({"n_values": 0})
    )
    return matrix.name_places(report)
