"""Tests for booster training, imputation at scoring time and MLlib pipeline integration."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from riskloom.models.booster import Booster, cached_for_fitting
from riskloom.models.encoder import HistoryEncoder
from riskloom.models.risk_model import RiskModel
from riskloom.models.settings import FAMILIES, FAST_BALANCED
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import Matrix
from riskloom.operators.metrics import log_loss
from riskloom.operators.selection import NEG_LOG_LOSS
from riskloom.operators.splits import filter_labelled
from riskloom.operators.vocabulary import Vocabulary
from tests.helpers import settings
from tests.planted_signal import RISKY, SAFE
from tests.tiny_history import SPEC


@pytest.mark.parametrize("family", FAMILIES)
def test_booster_learns_rare_category(spark, family):
    df = spark.range(40_000).selectExpr(
        "id",
        "array(double(id % 200 = 0), id % 7) AS features",
        "int(id % 200 = 0 OR hash(id) % 12 = 0) AS flag",
    )
    params = FAMILIES[family].within_budget(3)
    with cached_for_fitting(
        Matrix(df, Vocabulary.from_columns(["rare", "noise"])), [params]
    ) as cached_matrix:
        scored_df = Booster.fit(cached_matrix.rows, params).predict(df)
        means = dict(
            scored_df.groupBy(F.col("features")[0]).avg("probability").collect()
        )
    assert means[1] > 0.8 and means[0] < 0.55


def test_model_imputes_with_training_fill_values(spark, tmp_path):
    rows = [(n, 5.0, None, 1) for n in range(6)] + [
        (6, 0.0, None, 0),
        (7, float("-inf"), None, 0),
    ]
    rows += [(8, None, 3.0, None), (9, float("nan"), None, None)]
    matrix = Matrix.from_wide(
        create_small_dataframe(
            spark, rows, "id bigint, x double, empty double, flag int"
        )
    )
    RiskModel.fit(
        matrix, replace(FAST_BALANCED, max_trees=1, penalty=0), impute=True
    ).save(spark, str(tmp_path))

    model = RiskModel.load(spark, str(tmp_path))
    assert model.booster.fill_values == (5.0, None)
    assert [row.target_pred for row in sorted(model.score(matrix).collect())] == [
        1
    ] * 6 + [0, 0, 1, 1]
    with pytest.raises(ValueError, match="other columns"):
        model.score(Matrix.from_wide(matrix.to_wide(["id"]).drop("empty")))


def test_encoder_supports_mllib_pipeline_fit_save_and_load(spark, lender, tmp_path):
    loans_df = spark.read.parquet(lender.histories).join(
        filter_labelled(spark.read.parquet(lender.labels)), "id"
    )
    stages = [HistoryEncoder(SPEC), LogisticRegression(labelCol="flag", maxIter=10)]
    Pipeline(stages=stages).fit(loans_df).save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        spark.read.parquet(lender.applicants)
    )
    risk_by_id = {row.id: row.probability[1] for row in scored_df.collect()}
    assert len(risk_by_id) == 3 and risk_by_id[RISKY] > risk_by_id[SAFE]
