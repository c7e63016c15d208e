"""Jobs that profile the settled claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime, schema
from lossframe.functions.amounts import is_finite
from lossframe.operators import drift, profiling
from lossframe.operators.encoding import select_features
from lossframe.operators.joins import with_scalar_columns
from lossframe.operators.quantiles import describe
from lossframe.sources.artifacts import write_table
from lossframe.sources.tables import read_losses, read_table
from lossframe.sources.versions import publish


def explore_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row profile of the claims.

    Also writes a preview, missing value counts, cardinalities, histograms and box plot statistics.
    """
    claims, spec = _load_claims_and_spec(spark, data_dir)
    losses = read_losses(spark, data_dir).filter(is_finite("loss"))

    with publish(spark, output_dir, "profile") as profile_dir:

        def write_loss_stats() -> DataFrame:
            summary = write_table(describe(losses, "loss"), f"{profile_dir}/loss")
            write_table(
                profiling.box_stats(losses, "loss", described=summary),
                f"{profile_dir}/box_stats",
            )
            return summary

        loss_stats, skewness, missing, cardinality, *_ = runtime.run_concurrently(
            spark,
            write_loss_stats,
            lambda: write_table(
                profiling.summarize_skewness(losses, ["loss"]),
                f"{profile_dir}/skewness",
            ),
            lambda: write_table(
                profiling.summarize_missing_values(claims), f"{profile_dir}/missing"
            ),
            lambda: write_table(
                profiling.compute_cardinality(claims, spec.categorical),
                f"{profile_dir}/cardinality",
            ),
            lambda: write_table(profiling.preview(claims), f"{profile_dir}/preview"),
            lambda: write_table(
                profiling.compute_target_histograms(losses), f"{profile_dir}/histograms"
            ),
        )

    stat_aliases = {
        "minimum": "min",
        "maximum": "max",
        "mean": "mean",
        "p50": "median",
        "std_sample": "std",
    }
    return with_scalar_columns(
        profiling.summarize_table(claims, spec),
        missing.selectExpr("int(count(*)) AS columns_with_missing"),
        cardinality.selectExpr(
            "int(count_if(high_cardinality)) AS high_cardinality_columns"
        ),
        loss_stats.selectExpr(
            *[f"{stat} AS loss_{alias}" for stat, alias in stat_aliases.items()]
        ),
        skewness.selectExpr("raw_skewness AS loss_skewness", "raw_shape AS shape"),
    )


def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five claims ordered by id."""
    return profiling.preview(read_table(spark, data_dir, "claims"))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, modelling role and non-missing value count."""
    return profiling.describe_column_roles(*_load_claims_and_spec(spark, data_dir))


def describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the loss in dollars and on the log scale, including exact quartiles."""
    return profiling.describe_target(read_losses(spark, data_dir))


def loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loss for each level of each categorical feature, to show which claim types cost the most."""
    return profiling.describe_target_by_category(
        *_load_claims_and_spec(spark, data_dir)
    )


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of the loss and each numeric feature, before and after the log transform."""
    claims, spec = _load_claims_and_spec(spark, data_dir)
    return profiling.summarize_skewness(claims, [spec.target, *spec.numeric])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by descending missing count."""
    return profiling.summarize_missing_values(read_table(spark, data_dir, "claims"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each categorical feature and flag high-cardinality features."""
    claims, spec = _load_claims_and_spec(spark, data_dir)
    return profiling.compute_cardinality(claims, spec.categorical)


def encoding_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature columns required by label encoding and by one-hot encoding."""
    return profiling.compute_encoding_width(*_load_claims_and_spec(spark, data_dir))


def loss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the loss before and after the log transform."""
    return profiling.compute_target_histograms(read_losses(spark, data_dir))


def loss_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the loss: quartiles, whiskers and outlier counts."""
    return profiling.box_stats(read_losses(spark, data_dir), "loss")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of the loss and numeric features in a single scan."""
    claims, spec = _load_claims_and_spec(spark, data_dir)
    return profiling.approx_quantiles(claims, [spec.target, *spec.numeric])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every column in a single scan."""
    return profiling.approx_cardinality(read_table(spark, data_dir, "claims"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between settled and open claims.

    Drift matters because reserves for open claims are based on the errors observed on settled claims.
    """
    claims, spec = _load_claims_and_spec(spark, data_dir)
    open_claims = select_features(
        read_table(spark, data_dir, "open_claims"), spec, keep=["id"]
    )
    return drift.compute_feature_drift(
        claims, runtime.checkpoint(open_claims.distinct()), spec
    )


def _load_claims_and_spec(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, schema.FeatureSpec]:
    claims = read_table(spark, data_dir, "claims")
    return claims, schema.infer_feature_spec(claims)
