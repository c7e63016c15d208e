"""Read and write the artifacts passed between pipeline stages.

Encoders and models are saved in the same table format as deployed models, so the output directory of a training run
can be used directly for scoring.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.models.calibration import Calibration
from lossframe.models.linear import LinearModel
from lossframe.models.trees import TreeModel
from lossframe.operators.encoding import Encoder
from lossframe.sources import files
from lossframe.sources.tables import read_table, table_path

_SCHEMA_FILE = "_schema.ddl"

# Let each task keep one writer open per split instead of buffering and sorting its rows by the partition column.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def save_models(
    folder: str,
    encoder: Encoder,
    linear: LinearModel | None = None,
    tree_nodes: DataFrame | None = None,
) -> None:
    """Save the encoders, the feature order and any models provided."""
    features_df = encoder.feature_table()
    tables = {"model_features": features_df.coalesce(1)}
    if encoder.joined_features:
        tables["model_vocabulary"] = encoder.long_vocabulary()
    if linear is not None:
        tables["model_weights"] = linear.to_table(features_df.sparkSession).coalesce(1)
    if tree_nodes is not None:
        tables["model_trees"] = tree_nodes.coalesce(1)
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))


def load_encoder(spark: SparkSession, folder: str) -> Encoder:
    has_vocabulary = files.exists(spark, table_path(folder, "model_vocabulary"))
    vocabulary_df = (
        read_table(spark, folder, "model_vocabulary") if has_vocabulary else None
    )
    return Encoder.from_table(
        read_table(spark, folder, "model_features"), vocabulary_df
    )


def load_linear(spark: SparkSession, folder: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, folder, "model_weights"))


def load_trees(spark: SparkSession, folder: str) -> TreeModel:
    return TreeModel.from_table(read_table(spark, folder, "model_trees"))


def save_calibration(folder: str, calibration: Calibration) -> None:
    calibration.steps.write.parquet(table_path(folder, "model_calibration"))


def load_calibration(spark: SparkSession, folder: str) -> Calibration:
    return Calibration(read_table(spark, folder, "model_calibration"))


def load_scorer(spark: SparkSession, folder: str) -> tuple[Encoder, TreeModel]:
    """Load the encoder and tree model needed to score raw claims."""
    encoder, trees = runtime.run_concurrently(
        spark, lambda: load_encoder(spark, folder), lambda: load_trees(spark, folder)
    )
    return encoder, trees


def scorer_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when any file read by :func:`load_scorer` changes."""
    paths = [
        table_path(folder, name)
        for name in ("model_features", "model_vocabulary", "model_trees")
    ]
    return " ".join(
        files.fingerprint(spark, path) for path in paths if files.exists(spark, path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so downstream stages do not recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Run :func:`write_table` concurrently, writing each table to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, runtime.run_concurrently(spark, *write_jobs)))


def write_splits(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write ``df`` partitioned by ``split``. CSV does not support arrays, so call ``Encoder.unpack`` first for CSV."""
    spark = df.sparkSession
    view_name = f"lossframe_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        view_df = runtime.clone_session(spark, _CONCURRENT_WRITER_CONF).table(
            f"{database}.{view_name}"
        )
        view_df.write.format(format).option("header", True).partitionBy("split").save(
            path
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    files.write_text(spark, f"{path}/{_SCHEMA_FILE}", df.schema.toNullable().toDDL())


def read_splits(
    spark: SparkSession, path: str, split: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Read both splits with their saved schema, or only ``split`` using partition pruning."""
    schema = StructType.fromDDL(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    df = (
        spark.read.format(format)
        .option("header", True)
        .schema(schema)
        .load(path)
        .select(*schema.names)
    )
    return df if split is None else df.filter(col("split") == split)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a single-row DataFrame as a pretty-printed JSON file and read it back."""
    json_col = to_json(struct("*"), {"pretty": "true", "ignoreNullFields": "false"})
    (row,) = runtime.collect_bounded(report_df.select(json_col), 1, "rows in a report")
    files.write_text(report_df.sparkSession, path, row[0] + "\n")
    return read_report(report_df.sparkSession, path, report_df.schema)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def write_importance(importance_df: DataFrame, path: str) -> None:
    """Write feature importances in descending order to a single CSV file with a header."""
    sorted_df = importance_df.coalesce(1).sortWithinPartitions(
        desc("importance"), "feature"
    )
    sorted_df.select("feature", "importance").write.csv(path, header=True)
