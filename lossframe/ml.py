"""``pyspark.ml`` pipeline stages for claim encoding, severity models and calibration.

    fitted = Pipeline(stages=[ClaimEncoder(), BoostedSeverity(max_depth=6), SeverityCalibrator()]).fit(claims)
    fitted.save(path)
    PipelineModel.load(path).transform(open_claims)  # adds pred_log, pred and expected_loss

The stages work with MLlib's tuning and evaluation classes, and fitted stages also support streaming DataFrames. A fitted
stage is saved as its params plus the same tables that :mod:`lossframe.sources.artifacts` writes, so nothing is pickled.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount, log_target
from lossframe.models.boosting import SETTING_PURPOSES, BoostingSettings, fit_boosted
from lossframe.models.calibration import Calibration, fit_calibration
from lossframe.models.linear import LinearModel, fit_linear
from lossframe.models.scoring import predict
from lossframe.models.trees import TreeModel
from lossframe.operators.encoding import Encoder, fit_label_encoder
from lossframe.schema import FeatureSpec, validate_claims
from lossframe.sources import artifacts
from lossframe.sources.tables import read_table, table_path

_CONVERTERS = {
    str: TypeConverters.toString,
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    list: TypeConverters.toListString,
}
_KEY_PARAM = {"key": ("id", "the column that names a claim")}
_TARGET_PARAM = {
    "target": (
        "loss",
        "the column of losses in dollars; claims without a usable one are not learned from",
    )
}


class _BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage with a ``Param`` for each ``name: (default, doc)`` entry in ``DECLARED``, set by keyword argument."""

    DECLARED: dict[str, tuple[object, str]] = {}

    def __init__(self, **values: object):
        super().__init__()
        for name, (default, doc) in self.DECLARED.items():
            setattr(self, name, Param(self, name, doc, _CONVERTERS[type(default)]))
            self._setDefault(**{name: default})
        self._set(**values)


class _FittedStage(_BaseStage, Model):
    """Base class for fitted stages, which persist their model data as tables alongside their params."""

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        raise NotImplementedError

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_tables(self.sparkSession, path)
        super().saveImpl(path)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, path)
        return stage


class ClaimEncoder(_BaseStage, Estimator):
    """Fits a label encoder to all columns except the key, target and ``ignored``. String columns are categorical."""

    DECLARED = {
        **_KEY_PARAM,
        **_TARGET_PARAM,
        "ignored": ([], "further columns that are no features"),
    }

    def _fit(self, dataset: DataFrame) -> ClaimEncoderModel:
        key, target, ignored = map(self.getOrDefault, self.DECLARED)
        spec = validate_claims(dataset.drop(*ignored), target, key)
        return ClaimEncoderModel(
            fit_label_encoder(dataset.filter(is_valid_amount(target)), spec)
        )


class ClaimEncoderModel(_FittedStage):
    """Replaces the feature columns with the arrays ``cats`` and ``conts``, with feature names in the column metadata."""

    def __init__(self, encoder: Encoder | None = None):
        super().__init__()
        self.encoder = encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = self.encoder.encode(
            dataset,
            [name for name in dataset.columns if name not in self.encoder.features],
        )
        with_metadata = encoded.withMetadata(
            "cats", {"features": self.encoder.categorical}
        )
        return with_metadata.withMetadata("conts", {"features": self.encoder.numeric})

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        artifacts.save_models(folder, self.encoder)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.encoder = artifacts.load_encoder(spark, folder)


class LinearSeverity(_BaseStage, Estimator):
    """Fits a least-squares regression to the log-transformed loss of encoded claims."""

    DECLARED = _TARGET_PARAM

    def _fit(self, dataset: DataFrame) -> LinearSeverityModel:
        train = _select_labeled_rows(dataset, self.getOrDefault("target"))
        return LinearSeverityModel(fit_linear(train, _get_feature_spec(dataset)))


class LinearSeverityModel(_FittedStage):
    """Replaces ``cats`` and ``conts`` with ``pred_log`` and ``pred``."""

    def __init__(self, model: LinearModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, _get_feature_spec(dataset), self.model)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        self.model.to_table(spark).coalesce(1).write.parquet(
            table_path(folder, "model_weights")
        )

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.model = artifacts.load_linear(spark, folder)


class BoostedSeverity(_BaseStage, Estimator):
    """Fits boosted trees to the log-transformed loss of encoded claims. Params mirror :class:`BoostingSettings`."""

    DECLARED = {
        **_KEY_PARAM,
        **_TARGET_PARAM,
        **{
            name: (default, SETTING_PURPOSES[name])
            for name, default in asdict(BoostingSettings()).items()
        },
    }

    def _fit(self, dataset: DataFrame) -> BoostedSeverityModel:
        key = self.getOrDefault("key")
        target = self.getOrDefault("target")
        settings = BoostingSettings(
            **{name: self.getOrDefault(name) for name in SETTING_PURPOSES}
        )
        train = runtime.checkpoint(_select_labeled_rows(dataset, target, key))
        return BoostedSeverityModel(
            fit_boosted(train, _get_feature_spec(dataset), settings, key)
        )


class BoostedSeverityModel(_FittedStage):
    """Replaces ``cats`` and ``conts`` with ``pred_log`` and ``pred``. ``nodes`` is the table of tree nodes."""

    def __init__(self, nodes: DataFrame | None = None):
        super().__init__()
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(
            dataset, _get_feature_spec(dataset), TreeModel.from_table(self.nodes)
        )

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        self.nodes.coalesce(1).write.parquet(table_path(folder, "model_trees"))

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.nodes = read_table(spark, folder, "model_trees")


class SeverityCalibrator(_BaseStage, Estimator):
    """Fits an isotonic regression from ``pred`` to expected loss. Best fitted on held-out claims."""

    DECLARED = _TARGET_PARAM

    def _fit(self, dataset: DataFrame) -> SeverityCalibratorModel:
        return SeverityCalibratorModel(
            fit_calibration(dataset, target=self.getOrDefault("target"))
        )


class SeverityCalibratorModel(_FittedStage):
    """Adds the calibrated ``expected_loss`` column."""

    def __init__(self, calibration: Calibration | None = None):
        super().__init__()
        self.calibration = calibration

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.calibration.apply(dataset)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        artifacts.save_calibration(folder, self.calibration)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.calibration = artifacts.load_calibration(spark, folder)


def load_deployed_pipeline(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the encoder and boosted trees from the model tables in ``model_dir`` as a fitted pipeline."""
    stages = [ClaimEncoderModel(), BoostedSeverityModel()]
    for stage in stages:
        stage.load_tables(spark, model_dir)
    return PipelineModel(stages)


def _get_feature_spec(encoded: DataFrame) -> FeatureSpec:
    feature_names = {
        field.name: field.metadata.get("features") for field in encoded.schema
    }
    if feature_names.get("cats") is None or feature_names.get("conts") is None:
        raise ValueError("A severity model needs the output of a ClaimEncoder.")
    return FeatureSpec(tuple(feature_names["cats"]), tuple(feature_names["conts"]))


def _select_labeled_rows(encoded: DataFrame, target: str, *keep_cols: str) -> DataFrame:
    return encoded.filter(is_valid_amount(target)).select(
        *keep_cols, "cats", "conts", log_target(target).alias("log_loss")
    )
