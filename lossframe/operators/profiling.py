"""Data profiling for claims tables: schema, missing values and loss distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.functions.amounts import finite_or_null, is_finite, log_target
from lossframe.functions.statistics import adjusted_skewness, classify_skewness
from lossframe.operators import wide
from lossframe.operators.histograms import histogram
from lossframe.operators.joins import with_scalar_columns
from lossframe.operators.quantiles import (
    BUCKET_COLUMN,
    describe,
    describe_large_groups,
    with_value_buckets,
)
from lossframe.schema import FeatureSpec

HIGH_CARDINALITY = 100
TAIL_PERCENTILES = (25, 50, 75, 90, 95, 99)


def preview(df: DataFrame, key: str = "id", n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys.

    Only the key column is scanned to find the cutoff; the other columns are read for the matching rows.
    """
    max_key = df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    return df.filter(col(key) <= max_key).orderBy(key).limit(n)


def summarize_table(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(len(spec.categorical)).alias("n_categorical"),
        lit(len(spec.numeric)).alias("n_numeric"),
    )


def describe_column_roles(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per column with its 1-based position, data type, role and non-missing count."""
    columns = [
        (position, name, dtype, spec.role(name))
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    schema = "column_no int, column_name string, data_type string, column_role string"
    roles = runtime.create_local_df(df.sparkSession, columns, schema)
    return roles.join(_count_present_values(df), "column_name").select(
        *roles.columns, "n_present"
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return n_missing, missing_pct (two decimals) and place for each column that contains nulls or NaN.

    ``place`` ranks by descending n_missing. The unpartitioned window processes only one row per column.
    """
    n_missing = col("n_rows") - col("n_present")
    # Decimal arithmetic represents ties exactly, so half-even rounding is applied correctly.
    exact_pct = (100 * n_missing).cast("decimal(20, 0)") / col("n_rows").cast(
        "decimal(18, 0)"
    )
    return (
        _count_present_values(df)
        .filter(n_missing > 0)
        .select(
            "column_name",
            n_missing.alias("n_missing"),
            bround(exact_pct, 2).cast("double").alias("missing_pct"),
        )
        .withColumn(
            "place", row_number().over(Window.orderBy(desc("n_missing"), "column_name"))
        )
    )


def compute_cardinality(
    df: DataFrame, columns: Sequence[str], high: int = HIGH_CARDINALITY
) -> DataFrame:
    """Compute the exact distinct count of each string column, excluding nulls, and flag counts above ``high``."""
    categories = wide.melt_categories(df, columns).distinct()
    placeholder_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)"
    )
    counts = (
        categories.union(placeholder_rows)
        .groupBy("column_no")
        .agg(count("category").alias("n_levels"))
    )
    return wide.resolve_column_names(counts, columns).withColumn(
        "high_cardinality", col("n_levels") > high
    )


def approx_cardinality(df: DataFrame, precision: int = 14) -> DataFrame:
    """Compute n_present and a HyperLogLog distinct count per column. Standard error is 1.04 / sqrt(2 ** precision)."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, str]:
        is_present = _is_present_sql(name, dtypes[name])
        sketch = f"hll_sketch_agg(IF({is_present}, xxhash64({sql.identifier(name)}), NULL), {precision})"
        return {"n": f"count_if({is_present})", "sketch": sketch}

    return wide.sketch_columns(df, df.columns, build_aggregates).agg(
        expr("coalesce(sum(n), 0) AS n_present"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
    )


def compute_encoding_width(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compare the number of columns produced by label encoding and by drop-first one-hot encoding."""
    n_indicators = coalesce(F.sum(greatest(col("n_levels") - 1, lit(0))), lit(0))
    widths = compute_cardinality(df, spec.categorical).agg(
        lit(len(spec.categorical)).alias("n_categorical"),
        lit(len(spec.numeric)).alias("n_numeric"),
        lit(len(spec.features)).cast("long").alias("label_width"),
        (n_indicators + len(spec.numeric)).alias("one_hot_width"),
    )
    return widths.withColumn("width_ratio", try_divide("one_hot_width", "label_width"))


def describe_target(df: DataFrame, target: str = "loss") -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of the raw and log target."""
    stats = describe(_stack_raw_and_log_target(df, target), "value", ["measure"])
    measures = runtime.create_local_df(
        df.sparkSession, [(target,), (f"log_{target}",)], "measure string"
    )
    return measures.join(stats, "measure", "left").selectExpr(
        "measure",
        "coalesce(n, 0) AS n",
        "mean",
        "std_sample AS std",
        "minimum",
        "p25",
        "p50",
        "p75",
        "maximum",
    )


def compute_target_histograms(
    df: DataFrame, target: str = "loss", bins: int = 50
) -> DataFrame:
    return histogram(_stack_raw_and_log_target(df, target), "value", bins, ["measure"])


def describe_target_by_category(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Summarize the finite target values for every category, including null, of every categorical feature."""
    claims = with_value_buckets(df.filter(is_finite(spec.target)), spec.target)
    melted = wide.melt_categories(
        claims, spec.categorical, [spec.target, BUCKET_COLUMN]
    )
    stats = describe_large_groups(melted, spec.target, ["column_no", "category"], [50])
    return wide.resolve_column_names(stats, spec.categorical).selectExpr(
        "column_name",
        "category",
        "n",
        "mean",
        "std_sample AS std",
        "minimum",
        "p50",
        "maximum",
    )


def box_stats(
    df: DataFrame, value: str, whisker: float = 1.5, described: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics of the finite values. Pass ``described`` to reuse their ``describe`` result.

    Whiskers extend to the furthest values within ``whisker`` interquartile ranges of the box; the rest are outliers.
    """
    values = df.select(value).filter(is_finite(value))
    if described is None:
        described = describe(values, value)
    x = col(value)
    p25 = col("p25")
    p75 = col("p75")
    low_fence = p25 - whisker * (p75 - p25)
    high_fence = p75 + whisker * (p75 - p25)
    inlier = when(x.between(low_fence, high_fence), x)
    return with_scalar_columns(values, described.select("p25", "p50", "p75")).agg(
        count("*").alias("n"),
        *[F.max(quartile).alias(quartile) for quartile in ("p25", "p50", "p75")],
        F.min(least(inlier, p25)).alias("whisker_low"),
        F.max(greatest(inlier, p75)).alias("whisker_high"),
        count_if(x < low_fence).alias("n_low_outliers"),
        count_if(x > high_fence).alias("n_high_outliers"),
    )


def summarize_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and classify the skewness of each column's finite values, both raw and as ln(1 + x)."""
    skewness_stats = (
        _melt_finite_values(df, columns)
        .groupBy("column_no")
        .agg(
            count("value").alias("n"),
            adjusted_skewness("value").alias("raw_skewness"),
            adjusted_skewness("log_value").alias("log_skewness"),
        )
    )
    shapes = {
        f"{scale}_shape": classify_skewness(col(f"{scale}_skewness"))
        for scale in ("raw", "log")
    }
    return wide.resolve_column_names(skewness_stats, columns).withColumns(shapes)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = TAIL_PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate percentiles of each column's finite values using KLL sketches.

    The rank error is below 3 * n / ``sketch_size`` with high probability.
    """
    probabilities = sql.array_literal(
        (sql.double(pct / 100) for pct in percentiles), "DOUBLE"
    )

    def build_aggregates(name: str) -> dict[str, str]:
        value = sql.finite(name)
        return {
            "n": f"count({value})",
            "sketch": f"kll_sketch_agg_double({value}, {sketch_size})",
        }

    return (
        wide.sketch_columns(df, columns, build_aggregates)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
        )
        .withColumn(
            "estimates",
            expr(
                f"IF(n > 0, kll_sketch_get_quantile_double(sketch, {probabilities}), NULL)"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(
            "column_name",
            "pct",
            "n",
            get("estimates", "position").alias("approx_value"),
        )
    )


def _stack_raw_and_log_target(df: DataFrame, target: str) -> DataFrame:
    return wide.stack_measures(
        df,
        **{
            target: finite_or_null(target).cast("double"),
            f"log_{target}": log_target(target),
        },
    )


def _melt_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to column_no, value and log_value. A null placeholder row keeps each column even if ``df`` is empty."""
    values = df.selectExpr(
        f"posexplode({sql.array_literal(map(sql.finite, columns), 'DOUBLE')}) AS (column_no, value)"
    )
    placeholder_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    return values.union(placeholder_rows).withColumn("log_value", log_target("value"))


def _is_present_sql(name: str, dtype: str) -> str:
    quoted = sql.identifier(name)
    return f"({quoted} IS NOT NULL" + (
        f" AND NOT isnan({quoted}))" if dtype in ("float", "double") else ")"
    )


def _count_present_values(df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    return wide.summarize_columns(
        df,
        df.columns,
        lambda name: {
            "n_rows": "count(*)",
            "n_present": f"count_if({_is_present_sql(name, dtypes[name])})",
        },
    )
