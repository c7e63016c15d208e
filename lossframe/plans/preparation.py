"""Preprocessing jobs that transform raw claims into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.operators import encoding, one_hot, reports, sampling, scaling
from lossframe.operators.sampling import PORTFOLIO_SIZE, TEST_SIZE
from lossframe.plans import inputs
from lossframe.plans.model_run import ModelRun
from lossframe.plans.stages import label_and_split
from lossframe.schema import CLAIM_LAYOUT, infer_feature_spec
from lossframe.sources import artifacts
from lossframe.sources.tables import read_losses, read_table
from lossframe.sources.versions import publish

_PREPARED_COLUMNS = ("id", "split", "cats", "conts", "log_loss")


def prepare_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save label-encoded train and test sets with a log target, their encoders and a report, replacing older ones."""
    run = ModelRun(spark, output_dir)
    run.prepare(data_dir, test_size, seed, refresh=True)
    return run.splits().select(*_PREPARED_COLUMNS)


def prepare_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare claims like :func:`prepare_claims`, reading from a CSV file or directory (with headers)."""
    run = ModelRun(spark, output_dir)
    run.prepare_csv(csv_path, test_size, seed)
    return run.splits().select(*_PREPARED_COLUMNS)


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the id and features of settled claims, for use by an external model without leaking the target."""
    claims = read_table(spark, data_dir, "claims")
    return encoding.select_features(claims, infer_feature_spec(claims), keep=["id"])


def export_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the train and test sets as CSV with a header and one column per feature, and read them back."""
    run = ModelRun(spark, output_dir)
    encoder = artifacts.load_encoder(spark, run.prepare(data_dir).path)
    with publish(spark, output_dir, "csv_splits") as version_dir:
        artifacts.write_splits(
            encoding.unpack_features(run.splits().drop("loss"), encoder),
            f"{version_dir}/splits",
            format="csv",
        )
    return artifacts.read_splits(spark, f"{version_dir}/splits", format="csv")


def preprocessing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON report of feature counts, split sizes and target statistics, and read it back."""
    spec = infer_feature_spec(read_table(spark, data_dir, "claims"))
    report = reports.build_preprocessing_report(
        label_and_split(read_losses(spark, data_dir)), spec
    )
    with publish(spark, output_dir, "preprocessing_report") as version_dir:
        return artifacts.write_report(report, f"{version_dir}/report.json")


def label_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a label encoder for all categorical features, and return its vocabulary."""
    claims = read_table(spark, data_dir, "claims")
    encoder = encoding.fit_label_encoder(claims, infer_feature_spec(claims))
    with publish(spark, output_dir, "encoders") as version_dir:
        artifacts.save_models(version_dir, encoder)
    return encoder.vocabulary


def encode_open_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode open claims with the saved encoders, aligned to the feature layout of the settled claims."""
    encoder = artifacts.load_encoder(spark, model_dir or data_dir).arranged(
        CLAIM_LAYOUT
    )
    return encoder.encode(_read_open_claims(spark, data_dir)).dropDuplicates(["id"])


def align_open_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the scoring inputs for open claims, with one column per model feature in training order."""
    encoder = artifacts.load_encoder(spark, model_dir or data_dir)
    encoded = encoding.apply_label_encoder(_read_open_claims(spark, data_dir), encoder)
    aligned = encoding.align_features(encoded, encoder.features)
    return encoding.fill_numeric_columns(aligned, encoder.numeric).dropDuplicates(
        ["id"]
    )


def encoding_fallback_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the open claims that silently fall back to the default value during scoring, by feature and cause."""
    encoder = artifacts.load_encoder(spark, model_dir or data_dir)
    return encoding.count_encoding_fallbacks(
        _read_open_claims(spark, data_dir), encoder
    )


def one_hot_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode every claim's categories as sparse indicators, and save the indicator-to-category mapping."""
    claims = read_table(spark, data_dir, "claims")
    encoder = one_hot.fit_one_hot_encoding(claims, infer_feature_spec(claims))
    with publish(spark, output_dir, "one_hot") as version_dir:
        artifacts.write_table(encoder.table(), f"{version_dir}/indicators")
    return one_hot.one_hot_encode(runtime.spread(claims, "id"), encoder)


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize numeric features using training set statistics, and save their ranges before and after scaling."""
    claims = read_table(spark, data_dir, "claims")
    numeric_columns = infer_feature_spec(claims).numeric
    train_ids = (
        read_table(spark, data_dir, "claim_estimates")
        .filter("split = 'train'")
        .select("id")
        .distinct()
    )
    flagged_claims = runtime.checkpoint(
        claims.select("id", *numeric_columns)
        .join(train_ids.withColumn("is_train", lit(True)), "id", "left")
        .select("id", isnotnull("is_train").alias("is_train"), *numeric_columns)
    )
    with publish(spark, output_dir, "scaling") as version_dir:
        scaler = artifacts.write_table(
            scaling.fit_scaler(flagged_claims.filter("is_train"), numeric_columns),
            f"{version_dir}/ranges",
        )
    return scaling.standardize(flagged_claims, scaler)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split all claims into reproducible random train and test sets of exact sizes (80/20 by default)."""
    return sampling.train_test_split(
        read_losses(spark, data_dir).select("id"), test_size=test_size, seed=seed
    )


def sample_portfolio(
    spark: SparkSession,
    data_dir: str,
    portfolio_size: int = PORTFOLIO_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a reproducible portfolio from the candidate model's held-out claims, without replacement."""
    portfolio = sampling.sample_claims(
        inputs.read_candidate_test_claims(spark, data_dir), portfolio_size, seed=seed
    )
    return portfolio.select("id", "estimate", "loss")


def _read_open_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime.spread(read_table(spark, data_dir, "open_claims"))
