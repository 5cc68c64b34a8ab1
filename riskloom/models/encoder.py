"""The history encoder as a ``pyspark.ml.Pipeline`` stage, for use with any MLlib estimator."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.matrix import encode
from riskloom.operators.vocabulary import Vocabulary, learn_vocabulary
from riskloom.schema import CREDIT, FEATURES, LABEL, HistorySpec


class _EncoderParams(HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    vocabularyJson = Param(
        Params._dummy(),
        "vocabularyJson",
        "the history spec and any learned values",
        TypeConverters.toString,
    )

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_json(self.getOrDefault(self.vocabularyJson))


class HistoryEncoder(Estimator, _EncoderParams):
    """Learns the vocabulary of history rows.

    The fitted stage aggregates each history into one row, so assign folds by key and never by row.
    """

    def __init__(self, spec: HistorySpec = CREDIT, labelCol: str = LABEL) -> None:
        super().__init__()
        self._set(
            vocabularyJson=Vocabulary.from_terms([], spec).to_json(), labelCol=labelCol
        )

    def _fit(self, dataset: DataFrame) -> HistoryEncoderModel:
        return HistoryEncoderModel(
            learn_vocabulary(dataset, self.vocabulary.spec), self.getLabelCol()
        )


class HistoryEncoderModel(Model, _EncoderParams):
    """Outputs one row per history with a ``features`` vector and, if the input is labelled, its maximum label."""

    def __init__(
        self, vocabulary: Vocabulary | None = None, labelCol: str = LABEL
    ) -> None:
        super().__init__()
        self._set(
            vocabularyJson=(vocabulary or Vocabulary.from_terms([])).to_json(),
            labelCol=labelCol,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocabulary = self.vocabulary
        label_col = self.getLabelCol()
        labels = None
        if label_col in dataset.columns:
            labels = dataset.groupBy(*vocabulary.spec.keys).agg(
                F.max(label_col).alias(label_col)
            )
        return encode(dataset, vocabulary, labels).rows.withColumn(
            FEATURES, array_to_vector(F.col(FEATURES))
        )
