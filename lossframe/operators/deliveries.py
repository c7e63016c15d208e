"""Parse delivered CSV files of settled claims, given as one row per line: file_id, line_no, delivered_at, raw_line.

Line 1 of each file is its header. Headers are joined to the data lines, so files of any size can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lossframe.functions import csv_text
from lossframe.functions import sql_text as sql
from lossframe.operators.joins import lookup_join
from lossframe.schema import CLAIM_LAYOUT, FeatureSpec

# Sort order for deduplication: when a claim has multiple lines, the last one takes precedence.
PRECEDENCE_COLUMNS = ("delivered_at", "file_id", "line_no")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the file_id and column names of each file with a parseable header."""
    header_lines = lines.filter("line_no = 1 AND raw_line != ''")
    return header_lines.select(
        "file_id", csv_text.split_fields(col("raw_line")).alias("names")
    ).dropna()


def filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1 AND raw_line != ''")


def parse_claims(
    data_lines: DataFrame, headers: DataFrame, layout: FeatureSpec = CLAIM_LAYOUT
) -> DataFrame:
    """Parse and validate the data lines, returning one row per line with its status.

    'accepted' rows have id, cats, conts and loss; 'rejected' rows have a reason and the raw_line instead.
    Columns missing from the header are null. Unknown columns and repeats of a column name are dropped.
    """
    expected_columns = sql.array_literal(
        map(
            sql.text, (layout.key, layout.target, *layout.numeric, *layout.categorical)
        ),
        "STRING",
    )
    file_layouts = headers.selectExpr(
        "file_id",
        "size(names) AS width",
        f"transform({expected_columns}, name -> int(array_position(names, name)) - 1) AS at",
    )
    lines = lookup_join(data_lines, file_layouts, ["file_id"], "left")
    parsed_df = lines.withColumn(
        "fields", csv_text.split_fields(col("raw_line"))
    ).withColumns(
        {
            "n_fields": array_size("fields"),
            "values": transform(
                transform("at", lambda index: get("fields", index)), csv_text.present
            ),
        }
    )

    # Values are now ordered like ``expected_columns``: key, target, numeric features, categorical features.
    values = col("values")
    n_numeric = len(layout.numeric)
    rejection_reason = (
        when(isnull("width"), "no_header")
        .when(isnull("n_fields"), "open_quote")
        .when(col("n_fields") != col("width"), "field_count")
        .when(csv_text.parse_integer(values[0]).isNull(), "bad_id")
        .when(
            exists(
                F.slice(values, 2, 1 + n_numeric),
                lambda value: ~csv_text.is_decimal(value),
            ),
            "bad_number",
        )
    )
    claim_cols = {
        "id": csv_text.parse_integer(values[0]),
        "cats": F.slice(values, 3 + n_numeric, len(layout.categorical)),
        "conts": F.slice(values, 3, n_numeric).try_cast("array<double>"),
        "loss": values[1].try_cast("double"),
    }
    is_accepted = isnull("reason")
    return parsed_df.withColumn("reason", rejection_reason).select(
        *PRECEDENCE_COLUMNS,
        *[when(is_accepted, value).alias(name) for name, value in claim_cols.items()],
        "reason",
        when(~is_accepted, col("raw_line")).alias("raw_line"),
        when(is_accepted, "accepted").otherwise("rejected").alias("status"),
    )


def infer_schemas(
    data_lines: DataFrame, headers: DataFrame, layout: FeatureSpec = CLAIM_LAYOUT
) -> DataFrame:
    """Return the non-missing and missing counts, inferred type and role of each column in each file."""
    header_widths = headers.select("file_id", size("names").alias("width"))
    value = col("value")
    n_missing = count_if(value.isNull())
    profiles = (
        lookup_join(data_lines, header_widths, ["file_id"])
        .withColumn("fields", csv_text.split_fields(col("raw_line")))
        .select(
            "file_id",
            posexplode(when(array_size("fields") == col("width"), col("fields"))),
        )
        .select("file_id", "pos", csv_text.present(col("col")).alias("value"))
        .groupBy("file_id", "pos")
        .agg(
            count(value).alias("n_values"),
            n_missing.alias("n_missing"),
            csv_text.infer_column_type(value, n_missing).alias("inferred_type"),
        )
    )
    role = (
        when(col("column_name") == layout.key, "key")
        .when(col("column_name") == layout.target, "target")
        .when(col("inferred_type") == "string", "categorical")
        .otherwise("numeric")
    )
    return (
        headers.select("file_id", posexplode("names").alias("pos", "column_name"))
        .join(profiles, ["file_id", "pos"], "left")
        .fillna({"n_values": 0, "n_missing": 0, "inferred_type": "double"})
        .withColumns({"pos": col("pos") + 1, "column_role": role})
        .withColumnRenamed("pos", "column_no")
    )


def to_merge_target(claims: DataFrame, layout: FeatureSpec = CLAIM_LAYOUT) -> DataFrame:
    """Convert settled claims to the schema of the merge target for deliveries, replacing NaN with null."""

    def to_double_sql(name: str) -> str:
        return f"nanvl(double({sql.identifier(name)}), NULL)"

    return claims.selectExpr(
        f"{sql.identifier(layout.key)} AS id",
        f"{sql.array_literal(map(sql.identifier, layout.categorical), 'STRING')} AS cats",
        f"{sql.array_literal(map(to_double_sql, layout.numeric), 'DOUBLE')} AS conts",
        f"{to_double_sql(layout.target)} AS loss",
        "'kept' AS outcome",
        "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
        "bigint(NULL) AS file_id",
        "bigint(NULL) AS line_no",
    )


def book_changes(book: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the rows to upsert: each claim's latest accepted line, unless ``book`` already has it or a newer one.

    This makes the merge idempotent and independent of the order in which files are applied.
    """
    version = struct(*PRECEDENCE_COLUMNS)
    latest_df = accepted.groupBy("id").agg(
        max_by(struct("cats", "conts", "loss", *PRECEDENCE_COLUMNS), version).alias(
            "row"
        )
    )
    existing_df = book.select(
        "id", "outcome", when(isnotnull("file_id"), version).alias("stored_line")
    )
    return (
        latest_df.select("id", "row.*")
        .join(existing_df, "id", "left")
        .filter(isnull("stored_line") | (version > col("stored_line")))
        .withColumn("outcome", _upsert_outcome(col("outcome")))
        .select(*book.columns)
    )


def _upsert_outcome(previous_outcome: Column) -> Column:
    return when(previous_outcome.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
