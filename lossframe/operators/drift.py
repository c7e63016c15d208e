"""Measure feature drift between settled and open claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.operators import wide
from lossframe.operators.joins import with_group_stats
from lossframe.operators.ranking import with_row_numbers
from lossframe.schema import FeatureSpec


def compute_feature_drift(
    settled_claims: DataFrame, open_claims: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return each feature's non-missing counts (n_settled, n_open) and the exact distance between its distributions.

    Categorical features use total variation distance and numeric features use Kolmogorov-Smirnov distance. Both range
    from 0 to 1 and are null if either dataset has no values. Nulls, non-finite numbers and absent columns count as
    missing.
    """
    spark = settled_claims.sparkSession
    datasets = (settled_claims, open_claims)

    def compute_categorical_drift() -> DataFrame:
        columns = spec.categorical
        melted_dfs = [
            wide.melt_categories(_add_missing_columns(df, columns), columns).toDF(
                "column_no", "value"
            )
            for df in datasets
        ]
        return _aggregate_distances(
            _count_values(*melted_dfs),
            F.sum(_abs_proportion_diff("settled", "open")) / 2,
            columns,
        )

    def compute_numeric_drift() -> DataFrame:
        melt_sql = f"posexplode({sql.array_literal(map(sql.finite, spec.numeric), 'DOUBLE')}) AS (column_no, value)"
        counts = _count_values(
            *[
                _add_missing_columns(df, spec.numeric).selectExpr(melt_sql)
                for df in datasets
            ]
        )
        running_totals = {"settled_so_far": col("settled"), "open_so_far": col("open")}
        return _aggregate_distances(
            with_row_numbers(counts, ["column_no"], ["value"], running_totals),
            F.max(_abs_proportion_diff(*running_totals)),
            spec.numeric,
        )

    categorical_drift, numeric_drift = runtime.run_concurrently(
        spark, compute_categorical_drift, compute_numeric_drift
    )
    features = runtime.create_local_df(spark, zip(spec.features), "feature string")
    return features.join(
        categorical_drift.union(numeric_drift), "feature", "left"
    ).fillna(0, ["n_settled", "n_open"])


def _add_missing_columns(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    return claims.withColumns(
        dict.fromkeys(set(columns) - set(claims.columns), lit(None).cast("string"))
    )


def _count_values(settled_df: DataFrame, open_df: DataFrame) -> DataFrame:
    combined_df = settled_df.withColumn("is_open", lit(False)).union(
        open_df.withColumn("is_open", lit(True))
    )
    counts = count_if(~col("is_open")).alias("settled"), count_if("is_open").alias(
        "open"
    )
    return runtime.checkpoint(
        combined_df.filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(*counts)
    )


def _abs_proportion_diff(settled_col: str, open_col: str) -> Column:
    return F.abs(try_divide(settled_col, "n_settled") - try_divide(open_col, "n_open"))


def _aggregate_distances(
    counts: DataFrame, distance: Column, columns: Sequence[str]
) -> DataFrame:
    counts_with_totals = with_group_stats(
        counts, ["column_no"], n_settled=F.sum("settled"), n_open=F.sum("open")
    )
    capped_distance = when(distance > 1, 1.0).otherwise(distance).alias("distance")
    distances_df = counts_with_totals.groupBy("column_no", "n_settled", "n_open").agg(
        capped_distance
    )
    return wide.resolve_column_names(distances_df, columns).withColumnRenamed(
        "column_name", "feature"
    )
