"""Jobs that export models as a saved ``pyspark.ml.PipelineModel`` for use by other Spark applications."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lossframe import ml, runtime
from lossframe.plans import inputs
from lossframe.sources import artifacts
from lossframe.sources.tables import read_table
from lossframe.sources.versions import publish


def export_scoring_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save the deployed encoder and tree model as one pipeline, then reload it and score all open claims."""
    with publish(spark, output_dir, "scoring_pipeline") as version_dir:
        ml.load_deployed_pipeline(spark, model_dir or data_dir).save(
            f"{version_dir}/pipeline"
        )
        return _score_open_claims(spark, data_dir, version_dir, "pred_log", "pred")


def train_linear_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an encoder, least squares and calibration pipeline on all settled claims, then score open claims."""
    pipeline = Pipeline(
        stages=[ml.ClaimEncoder(), ml.LinearSeverity(), ml.SeverityCalibrator()]
    )
    with publish(spark, output_dir, "linear_pipeline") as version_dir:
        pipeline.fit(runtime.spread(read_table(spark, data_dir, "claims"), "id")).save(
            f"{version_dir}/pipeline"
        )
        return _score_open_claims(
            spark, data_dir, version_dir, "pred_log", "pred", "expected_loss"
        )


def _score_open_claims(
    spark: SparkSession, data_dir: str, folder: str, *columns: str
) -> DataFrame:
    claims = runtime.spread(read_table(spark, data_dir, "open_claims"))
    scored = (
        PipelineModel.load(f"{folder}/pipeline")
        .transform(claims)
        .select("id", *columns)
    )
    return artifacts.write_table(
        inputs.deduplicate_claims(scored), f"{folder}/predictions"
    )
