"""Training and persistence of ML pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.workspace import materialize_with_metrics, allocate_work_dir

LABEL, PREDICTION = "label", "prediction"


def train(
    train_df: DataFrame,
    stages: Sequence[Estimator | Transformer],
    model_dir: str | None,
) -> PipelineModel:
    """Fit a pipeline to ``LABEL``, save it to a new directory and return the reloaded model.

    Scoring with the reloaded model verifies that the saved artifact is complete. If all labels are
    equal, fall back to a constant model that predicts that label, or 0 for an empty training set.
    """
    train_df, label_range = materialize_with_metrics(
        train_df, least=F.min(LABEL), greatest=F.max(LABEL)
    )
    if label_range["least"] == label_range["greatest"]:
        constant_sql = f"SELECT *, CAST({label_range['least'] or 0} AS DOUBLE) AS {PREDICTION} FROM __THIS__"
        stages = [SQLTransformer(statement=constant_sql)]
    model_path = model_dir or allocate_work_dir(
        train_df.sparkSession, "model", announce=True
    )
    Pipeline(stages=list(stages)).fit(train_df).save(model_path)
    return PipelineModel.load(model_path)
