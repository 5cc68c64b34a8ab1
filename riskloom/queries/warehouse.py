"""Access to the lender's tables by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.matrix import Matrix
from riskloom.operators.metrics import with_outcomes
from riskloom.session import scratch_folder
from riskloom.sources import inputs
from riskloom.sources.delimited import write_csv
from riskloom.sources.matrices import read_matrix, write_matrix_csv
from riskloom.sources.parquet import read_with_schema


class Warehouse:
    """Provides paths and readers for the tables in ``data_dir``, and a scratch directory for one query's outputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def output(self, name: str) -> str:
        return f"{self._scratch}/{name}"

    def history(self, with_file_name: bool = False) -> DataFrame:
        return inputs.read_histories(
            self.spark, self.path("credit_history"), with_file_name=with_file_name
        )

    def scoring_history(self, with_file_name: bool = False) -> DataFrame:
        return inputs.read_histories(
            self.spark, self.path("scoring_history"), with_file_name=with_file_name
        )

    def updates(self) -> DataFrame:
        return inputs.read_updates(self.spark, self.path("history_updates"))

    def labels(self) -> DataFrame:
        return inputs.read_labels(self.spark, self.path("credit_target"))

    def saved_matrix(self) -> Matrix:
        return read_matrix(self.spark, self.path("saved_matrix"))

    def candidates(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.path("model_candidates"), inputs.CANDIDATES_SCHEMA
        )

    def curve_points(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.path("curve_points"), inputs.CURVE_POINTS_SCHEMA
        )

    def predictions(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.path("fold_predictions"), inputs.FOLD_PREDICTIONS_SCHEMA
        )

    def scored_predictions(self) -> DataFrame:
        return with_outcomes(self.predictions(), self.labels())

    def export_labels_csv(self) -> str:
        """Export the labels in the CSV format exchanged between teams, and return the path."""
        path = self.output("labels.csv")
        write_csv(self.labels(), path)
        return path

    def export_saved_matrix_csv(self) -> str:
        """Export the saved matrix in the CSV format exchanged between teams, and return the path."""
        path = self.output("saved_matrix.csv")
        write_matrix_csv(self.spark.read.parquet(self.path("saved_matrix")), path)
        return path

    @cached_property
    def _scratch(self) -> str:
        return scratch_folder(self.spark)
