"""Read the input tables, each stored in a data directory as a Parquet file or directory named ``<name>.parquet``.

Settled and open claims can instead be CSV with a header, named ``<name>.csv``. Timestamps are read as ``timestamp_ntz``
and represent UTC, regardless of the session time zone. Bucketed tables are read with their bucketing metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossframe.functions.sql_text import identifier
from lossframe.models.calibration import STEP_SCHEMA
from lossframe.models.trees import NODE_SCHEMA
from lossframe.operators.encoding import FEATURE_SCHEMA
from lossframe.schema import CLAIM_LAYOUT
from lossframe.sources import buckets, csv_files, files
from lossframe.sources.versions import Version

# Tables with a fixed schema. The two feature tables, claims and open_claims, take their schema from the data.
SCHEMAS = {
    "claim_file_lines": "file_id bigint, line_no bigint, delivered_at timestamp_ntz, raw_line string",
    "score_requests": (
        "request_id bigint, id bigint, portfolio_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
        "payload string"
    ),
    "claim_estimates": (
        "id bigint, model_name string, split string, portfolio_id bigint, estimate double, booked_at timestamp_ntz"
    ),
    "scenario_draws": "portfolio_id bigint, id bigint, trial bigint, amount bigint",
    "model_features": FEATURE_SCHEMA,
    "model_vocabulary": "column_name string, category string, code int",
    "model_weights": "term string, weight double",
    "model_trees": NODE_SCHEMA,
    "model_calibration": STEP_SCHEMA,
}

LOSSES_SCHEMA = "id bigint, loss double"

# Pin the types of the standard claim columns in CSV, even if a category looks numeric or a column is empty.
_CSV_TYPES = {
    **dict.fromkeys(("id", "portfolio_id"), "bigint"),
    **dict.fromkeys((*CLAIM_LAYOUT.categorical, "note"), "string"),
    **dict.fromkeys((*CLAIM_LAYOUT.numeric, "loss", "fraud_probability"), "double"),
    "reported_at": "timestamp_ntz",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def resolve_claims_path(spark: SparkSession, folder: str, name: str = "claims") -> str:
    """Return the Parquet path of a claims table, or the CSV path if only CSV exists."""
    parquet_path = table_path(folder, name)
    csv_path = f"{folder}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def parse_csv_claims(
    spark: SparkSession, path: str, store: str | None = None, set_aside: bool = False
) -> Version:
    """Parse a claims CSV file or directory into a cached table, creating a new version only when the files change."""
    return csv_files.parse_claims(
        spark, path, known_types=_CSV_TYPES, store=store, set_aside=set_aside
    )


def read_csv_claims(spark: SparkSession, path: str) -> DataFrame:
    return csv_files.read_parsed(spark, parse_csv_claims(spark, path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if buckets.is_bucketed(spark, table_path(folder, name)):
        return buckets.read_bucketed(spark, table_path(folder, name))
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    path = resolve_claims_path(spark, folder, name)
    if path.endswith(".csv"):
        return read_csv_claims(spark, path)
    df = spark.read.parquet(path)
    if "timestamp" not in dict(df.dtypes).values():
        return df
    ntz_dtypes = [
        (column, "timestamp_ntz" if dtype == "timestamp" else dtype)
        for column, dtype in df.dtypes
    ]
    return spark.read.schema(
        ", ".join(f"{identifier(column)} {dtype}" for column, dtype in ntz_dtypes)
    ).parquet(path)


def read_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the id and loss of settled claims, avoiding the query planning overhead of the feature columns."""
    path = resolve_claims_path(spark, folder)
    if path.endswith(".csv") or buckets.is_bucketed(spark, path):
        # Spark estimates two of 130 columns at about 1% of the file size and would broadcast millions of claims.
        return read_table(spark, folder, "claims").select("id", "loss").hint("merge")
    return spark.read.schema(LOSSES_SCHEMA).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the table as a stream that picks up newly added files."""
    # A streaming source needs a directory or a glob; the braces create a glob that also matches a single file.
    pattern = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
