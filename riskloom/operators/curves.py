"""Analysis of logged learning curves: early stopping, tree counts for refitting, and mean curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import finite_or_null
from riskloom.functions.recency import round_half_even
from riskloom.operators.bounded import broadcast_if_small
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.metrics import CANDIDATE
from riskloom.operators.running import RunningAggregate
from riskloom.operators.selection import best_per_group
from riskloom.operators.splits import FOLD
from riskloom.session import checkpointed

RUN_KEYS = ("run_id", CANDIDATE)
CURVE_KEYS = (*RUN_KEYS, FOLD)
CURVE_METRICS = ("train_logloss", "valid_logloss", "valid_auc")


def find_early_stopping_points(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the early stopping point of each logged curve using its candidate's ``patience``.

    The best iteration is updated only on a strictly higher AUC. A curve stops at the first non-improving
    point at least ``patience`` iterations after the best, and later points are ignored. Duplicate
    iterations use their highest AUC.
    """
    valid_points = points.where(F.col("valid_auc").between(0.0, 1.0)).select(
        *CURVE_KEYS, "iter", "valid_auc"
    )
    ranking_key = F.struct(
        F.col("valid_auc").alias("auc"),
        (-F.col("iter").cast("bigint")).alias("earliness"),
    )
    with_running_best = (
        SkewAwareGroups.of(valid_points, CURVE_KEYS)
        .with_running(
            ["iter", F.desc("valid_auc")], best=RunningAggregate(F.max, ranking_key)
        )
        .union()
        .join(broadcast_if_small(candidates.select(CANDIDATE, "patience")), CANDIDATE)
    )

    iters_since_best = F.col("iter") + F.col("best.earliness")
    first_stop = F.min(
        F.when(
            iters_since_best >= F.greatest("patience", F.lit(1)),
            F.struct("iter", "best"),
        )
    )
    per_curve = with_running_best.groupBy(*CURVE_KEYS).agg(
        first_stop.alias("stop"), F.max("best").alias("overall")
    )
    best = F.coalesce("stop.best", "overall")
    return per_curve.select(
        *CURVE_KEYS,
        (-best["earliness"]).cast("int").alias("best_iteration"),
        best["auc"].alias("best_auc"),
        F.col("stop.iter").alias("stop_iteration"),
        (1 - best["earliness"]).alias("n_trees"),
    )


def summarise_runs(stopping_points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each cross-validation run's mean best AUC and refit tree count, and flag the best run per family.

    Iterations are zero-based, so the refit tree count is the mean best iteration plus one.
    """
    means = stopping_points.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("n_folds"),
        F.avg("best_auc").alias("mean_auc"),
        round_half_even(F.avg("best_iteration")).alias("iteration"),
    )
    runs = checkpointed(
        means.join(
            broadcast_if_small(candidates.select(CANDIDATE, "family")), CANDIDATE
        )
    )
    best_runs = best_per_group(runs, ["family"], "mean_auc", RUN_KEYS).select(
        *RUN_KEYS, F.lit(True).alias("is_best")
    )
    return runs.join(best_runs, list(RUN_KEYS), "left").select(
        *RUN_KEYS,
        "family",
        "n_folds",
        "mean_auc",
        F.col("iteration").cast("int").alias("mean_best_iteration"),
        (F.col("iteration") + 1).alias("n_trees"),
        F.col("is_best").isNotNull().alias("is_best"),
    )


def mean_curves(points: DataFrame) -> DataFrame:
    """Average each candidate's curves per iteration. Duplicate points are averaged first so each curve counts once."""
    per_curve = points.groupBy(*CURVE_KEYS, "iter").agg(
        *(
            F.avg(finite_or_null(F.col(metric))).alias(metric)
            for metric in CURVE_METRICS
        )
    )
    return per_curve.groupBy(CANDIDATE, "iter").agg(
        F.count("*").alias("n_curves"),
        *(F.avg(metric).alias(metric) for metric in CURVE_METRICS),
    )
