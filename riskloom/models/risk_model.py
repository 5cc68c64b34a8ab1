"""A deployable model: trees, settings, fill values and vocabulary, saved and loaded together."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import (
    DEFAULT_CUTOFF,
    PREDICTION,
    PROBABILITY,
    hard_label,
)
from riskloom.models.booster import Booster
from riskloom.models.settings import Settings
from riskloom.operators.imputation import compute_column_modes
from riskloom.operators.matrix import Matrix, encode
from riskloom.operators.splits import filter_labelled
from riskloom.operators.vocabulary import Vocabulary
from riskloom.schema import HISTORY_LENGTH
from riskloom.sources import filesystem
from riskloom.sources.matrices import VOCABULARY_FILE, read_vocabulary_file
from riskloom.sources.outputs import new_version, require_version

_TREES_FOLDER = "trees"
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class RiskModel:
    booster: Booster
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, matrix: Matrix, settings: Settings, impute: bool = False) -> RiskModel:
        """Fit on the labelled rows. Set ``impute`` if the matrix can have missing values."""
        labelled = matrix.with_rows(filter_labelled(matrix.rows))
        fill_values = compute_column_modes(labelled) if impute else None
        return cls(Booster.fit(labelled.rows, settings, fill_values), matrix.vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        folder = require_version(spark, path).folder
        config = json.loads(filesystem.read_text(spark, f"{folder}/{_MODEL_FILE}"))
        trees = (
            GBTClassificationModel.read()
            .session(spark)
            .load(f"{folder}/{_TREES_FOLDER}")
        )
        fill_values = (
            None if config["fill_values"] is None else tuple(config["fill_values"])
        )
        return cls(
            Booster(trees, Settings(**config["settings"]), fill_values),
            read_vocabulary_file(spark, folder),
        )

    def save(self, spark: SparkSession, path: str, **metadata: Any) -> None:
        """Replace the model at ``path``. The previous version stays loadable until the write succeeds."""
        config = {
            "settings": asdict(self.booster.settings),
            "fill_values": self.booster.fill_values,
        }
        with new_version(spark, path, **metadata) as folder:
            self.booster.trees.write().session(spark).save(f"{folder}/{_TREES_FOLDER}")
            filesystem.write_text(spark, f"{folder}/{_MODEL_FILE}", json.dumps(config))
            filesystem.write_text(
                spark, f"{folder}/{VOCABULARY_FILE}", self.vocabulary.to_json()
            )

    def score(self, matrix: Matrix, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
        """Return the matrix rows with their ``probability`` of default and predicted label ``target_pred``."""
        if matrix.columns != self.vocabulary.columns:
            raise ValueError(
                "the matrix has other columns than the model; see Matrix.aligned"
            )
        return self.booster.predict(matrix.rows).withColumn(
            PREDICTION, hard_label(F.col(PROBABILITY), cutoff)
        )

    def score_histories(
        self,
        history: DataFrame,
        entities: DataFrame | None = None,
        cutoff: float = DEFAULT_CUTOFF,
    ) -> DataFrame:
        """Encode raw histories with the training vocabulary and return each one's size, probability and prediction."""
        scored = self.score(encode(history, self.vocabulary, entities), cutoff)
        return scored.select(
            *self.vocabulary.spec.keys,
            "n_rows",
            HISTORY_LENGTH,
            PROBABILITY,
            PREDICTION,
        )
