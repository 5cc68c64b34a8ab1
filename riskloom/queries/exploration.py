"""Exploratory analysis of feature distributions and their association with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import insights
from riskloom.operators.matrix import encode
from riskloom.operators.splits import filter_labelled
from riskloom.operators.vocabulary import learn_vocabulary
from riskloom.queries.warehouse import Warehouse


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and recency-weighted default rates for the borrowers with each feature value."""
    warehouse = Warehouse(spark, data_dir)
    return insights.category_default_rates(warehouse.history(), warehouse.labels())


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each matrix column to compare counts with recency shares."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.history()
    return insights.single_feature_auc(
        encode(history, learn_vocabulary(history), filter_labelled(warehouse.labels()))
    )


def recency_exponent_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean shares for defaulters and non-defaulters at 0.5x, 1x and 2x the standard recency exponent."""
    warehouse = Warehouse(spark, data_dir)
    return insights.exponent_sweep(
        warehouse.history(), warehouse.labels(), exponents=(0.7, 1.4, 2.8)
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct borrower count per feature value, which indicates matrix density."""
    return insights.approx_category_counts(Warehouse(spark, data_dir).history())


def approx_matrix_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each saved matrix column to check ranges and skew before training."""
    return insights.approx_quantiles(Warehouse(spark, data_dir).saved_matrix())
