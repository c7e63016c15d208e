"""Encode raw features as model inputs.

Encoded claims have two array columns instead of 130 scalar columns: ``cats`` holds the label codes and ``conts`` the
numeric values, both in the encoder's feature order. This keeps downstream query plans and shuffled rows small.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.functions.amounts import percent
from lossframe.operators import wide
from lossframe.operators.joins import lookup_join
from lossframe.operators.ranking import with_row_numbers
from lossframe.schema import FeatureSpec

# Placeholder category for missing values.
MISSING_CATEGORY = "nan"

FEATURE_SCHEMA = "feature string, feature_no bigint, levels array<string>"
MAX_FEATURES = 4_096
_MAX_INLINE_BYTES = 32 << 10

# Up to this many levels, a linear scan is faster than a hash lookup.
_MAX_SCANNED_LEVELS = 16


@dataclass(frozen=True)
class Encoder:
    """A model's features and the label codes of their categories.

    ``vocabulary`` has one row per column_name and category, with its code. Features whose levels fit the size
    limits also appear in ``inline_levels`` and are encoded with an expression, which avoids a shuffle. All
    other categorical features are encoded with a join, so their cardinality is unlimited.
    """

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    vocabulary: DataFrame
    inline_levels: Mapping[str, Sequence[str]]
    missing: str | None = MISSING_CATEGORY

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    @property
    def joined_features(self) -> list[str]:
        return [name for name in self.categorical if name not in self.inline_levels]

    @classmethod
    def from_table(
        cls, features: DataFrame, long_vocabulary: DataFrame | None = None
    ) -> Encoder:
        """Load an encoder from a table of feature, feature_no and levels. Null levels mark a numeric feature.

        ``long_vocabulary`` provides the codes for features whose levels array is empty.
        """
        levels = col("levels")
        is_inline = _fits_inline(
            features, size(levels), octet_length(concat_ws("", levels))
        )
        vocabulary = (
            features.select(
                col("feature").alias("column_name"),
                posexplode(levels).alias("code", "category"),
            )
            .filter("category IS NOT NULL")
            .groupBy("column_name", "category")
            .agg(F.min("code").alias("code"))
        )
        if long_vocabulary is not None:
            is_inline &= size(levels) > 0
            vocabulary = vocabulary.unionByName(long_vocabulary)
        layout_df = features.select(
            "feature_no",
            "feature",
            levels.isNull().alias("numeric"),
            when(is_inline, levels),
        )
        rows = sorted(runtime.collect_bounded(layout_df, MAX_FEATURES, "features"))
        return cls(
            categorical=tuple(row.feature for row in rows if not row.numeric),
            numeric=tuple(row.feature for row in rows if row.numeric),
            vocabulary=vocabulary,
            inline_levels={
                feature: feature_levels
                for _, feature, _, feature_levels in rows
                if feature_levels is not None
            },
        )

    def feature_table(self) -> DataFrame:
        """Return a table of feature, feature_no and levels. Levels are empty for join-encoded features."""
        levels = {name: self.inline_levels.get(name, []) for name in self.categorical}
        rows = [
            (name, feature_no, levels.get(name))
            for feature_no, name in enumerate(self.features, 1)
        ]
        return runtime.create_local_df(
            self.vocabulary.sparkSession, rows, FEATURE_SCHEMA
        )

    def long_vocabulary(self) -> DataFrame:
        """Return the vocabulary of the join-encoded features."""
        is_joined = col("column_name").isin(self.joined_features)
        return self.vocabulary.filter(is_joined).select(
            "column_name", "category", "code"
        )

    def arranged(self, layout: FeatureSpec) -> Encoder:
        """Return an encoder with the same codes in another layout. Unknown categorical features always encode to 0."""
        unknown_features = {
            name: [] for name in layout.categorical if name not in self.categorical
        }
        levels = {**self.inline_levels, **unknown_features}
        return replace(
            self,
            categorical=layout.categorical,
            numeric=layout.numeric,
            inline_levels=levels,
        )

    def encode(
        self,
        df: DataFrame,
        keep: Sequence[str] = ("id",),
        keep_missing_numbers: bool = False,
    ) -> DataFrame:
        """Return the ``keep`` columns, cats and conts. Columns are matched by name, and extra columns are ignored.

        Unseen categories, absent columns and non-finite numbers all encode to 0. With
        ``keep_missing_numbers``, numeric values pass through unchanged, except that NaN becomes null.
        """
        joined_df, code_exprs = self.look_up(df)
        quoted_columns = {name: sql.identifier(name) for name in df.columns}
        numeric_sql = sql.array_literal(
            (
                f"TRY_CAST({quoted_columns.get(name, 'NULL')} AS DOUBLE)"
                for name in self.numeric
            ),
            "DOUBLE",
        )
        clean_value_sql = (
            "nanvl(x, NULL)"
            if keep_missing_numbers
            else sql.finite("x", otherwise="0D")
        )
        # The lambda also excludes this projection from whole-stage codegen, where it would be too large to compile.
        return joined_df.selectExpr(
            *map(sql.identifier, keep),
            sql.array_literal(
                (
                    f"greatest({code_exprs.get(name, 0)}, 0)"
                    for name in self.categorical
                ),
                "INT",
            )
            + " AS cats",
            f"transform({numeric_sql}, x -> {clean_value_sql}) AS conts",
        )

    def look_up(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any required joins, and SQL for each of its categorical features' codes (-1 if unseen)."""
        code_exprs, input_columns = {}, set(df.columns)
        for index, name in enumerate(
            name for name in self.categorical if name in input_columns
        ):
            category_sql = f"string({sql.identifier(name)})"
            levels = self.inline_levels.get(name)
            if levels is None:
                category_sql = f"coalesce({category_sql}, {sql.text(self.missing)})"
                lookup_df = self.vocabulary.filter(col("column_name") == name)
                lookup_df = lookup_df.selectExpr(
                    "category AS _category", f"code AS _code_{index}"
                )
                df = _join_codes(
                    df.withColumn("_category", expr(category_sql)), lookup_df
                ).drop("_category")
                code_exprs[name] = f"coalesce(_code_{index}, -1)"
            else:
                missing_code = (
                    levels.index(self.missing)
                    if self.missing is not None and self.missing in levels
                    else -1
                )
                code_exprs[name] = _inline_code_sql(category_sql, levels, missing_code)
        return df, code_exprs


# Both types define which features ``cats`` and ``conts`` contain.
Layout = Encoder | FeatureSpec


def unpack_features(packed_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace cats and conts with one column per feature."""
    features_by_array = {"cats": layout.categorical, "conts": layout.numeric}
    feature_exprs = [
        f"{array_col}[{i}] AS {sql.identifier(name)}"
        for array_col in features_by_array
        for i, name in enumerate(features_by_array[array_col])
    ]
    return packed_df.selectExpr("* EXCEPT (cats, conts)", *feature_exprs)


def select_features(
    df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the feature columns in their input order."""
    return df.selectExpr(
        *map(
            sql.identifier,
            [*keep, *[name for name in df.columns if name in spec.features]],
        )
    )


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Select the ``keep`` columns and exactly ``features``, in that order. Absent features are filled with 0."""
    filled_df = df.withColumns(dict.fromkeys(set(features) - set(df.columns), lit(0)))
    return filled_df.selectExpr(*map(sql.identifier, (*keep, *features)))


def fill_numeric_columns(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double and replace missing or non-finite values with 0, consistent with scoring."""
    return df.withColumns(
        {name: expr(sql.finite(name, otherwise="0D")) for name in numeric_columns}
    )


def fit_label_encoder(
    df: DataFrame, spec: FeatureSpec, missing: str | None = MISSING_CATEGORY
) -> Encoder:
    """Assign each feature's categories zero-based codes in code point order, and record n_claims in the vocabulary.

    Nulls are treated as the category ``missing``, or get no code if ``missing`` is None.
    """
    counts = (
        wide.melt_categories(df, spec.categorical)
        .groupBy("column_no", coalesce("category", lit(missing)).alias("category"))
        .agg(count("*").alias("n_claims"))
        .filter("category IS NOT NULL")
    )
    vocabulary = with_row_numbers(
        wide.resolve_column_names(counts, spec.categorical),
        ["column_name"],
        ["category"],
    ).selectExpr(
        "column_name",
        "category",
        "int(place - 1) AS code",
        "n_claims",
        "group_size AS n_levels",
    )
    # Collect levels only for low-cardinality features. The others keep one row so their names appear in the result.
    is_low_cardinality = col("n_levels") <= runtime.MAX_INLINE_LEVELS.of(
        df.sparkSession
    )
    levels = sort_array(collect_list(struct("code", "category")))["category"]
    levels_df = (
        vocabulary.filter(is_low_cardinality | (col("code") == 0))
        .groupBy("column_name")
        .agg(
            when(
                _fits_inline(df, F.max("n_levels"), F.sum(octet_length("category"))),
                levels,
            )
        )
    )
    levels_by_feature = dict.fromkeys(spec.categorical, ()) | dict(
        runtime.collect_bounded(levels_df, MAX_FEATURES, "features")
    )
    inline_levels = {
        name: levels for name, levels in levels_by_feature.items() if levels is not None
    }
    return Encoder(
        spec.categorical,
        spec.numeric,
        vocabulary.drop("n_levels"),
        inline_levels,
        missing,
    )


def apply_label_encoder(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace each categorical column with its label codes, using 0 for unseen values. Absent features are skipped."""
    joined_df, code_exprs = encoder.look_up(df)
    encoded_df = joined_df.withColumns(
        {
            name: expr(f"greatest({code_sql}, 0)")
            for name, code_sql in code_exprs.items()
        }
    )
    return encoded_df.selectExpr(*map(sql.identifier, df.columns))


def count_encoding_fallbacks(
    df: DataFrame, encoder: Encoder, key: str = "id"
) -> DataFrame:
    """Count the claims per feature that fall back to 0 because the column is absent or the value is unseen or missing.

    Duplicate rows count once. Each row is reduced to its key and fallbacks before deduplication to minimize the shuffle.
    """
    joined_df, code_exprs = encoder.look_up(df)
    present_features = [name for name in encoder.features if name in set(df.columns)]

    def fallback_sql(name: str) -> str:
        if name in code_exprs:
            condition = f"{code_exprs[name]} < 0"
            value = f"string({sql.identifier(name)})"
        else:
            condition = f"{sql.finite(name)} IS NULL"
            value = "string(NULL)"
        return f"IF({condition}, struct({sql.text(name)} AS feature, {value} AS unseen), NULL)"

    fallback_array_sql = sql.array_literal(
        map(fallback_sql, present_features), "STRUCT<feature: STRING, unseen: STRING>"
    )
    claims = runtime.checkpoint(
        joined_df.selectExpr(
            sql.identifier(key), f"array_compact({fallback_array_sql}) AS found"
        ).distinct()
    )
    n_claims = lit(runtime.get_checkpoint_size(claims).rows).cast("long")
    counts = (
        claims.select(inline("found"))
        .groupBy("feature")
        .agg(
            count("unseen").alias("n_unseen"),
            count_distinct("unseen").alias("unseen_levels"),
            count_if(isnull("unseen")).alias("n_missing"),
        )
    )
    feature_rows = [(name, name not in present_features) for name in encoder.features]
    report = (
        runtime.create_local_df(
            df.sparkSession, feature_rows, "feature string, absent boolean"
        )
        .select(
            "feature",
            n_claims.alias("n_claims"),
            (n_claims * col("absent").cast("int")).alias("n_absent"),
        )
        .join(counts, "feature", "left")
        .fillna(0)
    )
    return report.withColumn(
        "fallback_pct", percent(expr("n_absent + n_unseen + n_missing"), "n_claims")
    )


def _fits_inline(df: DataFrame, n_levels: Column, n_bytes: Column) -> Column:
    return (n_levels <= runtime.MAX_INLINE_LEVELS.of(df.sparkSession)) & (
        n_bytes <= _MAX_INLINE_BYTES
    )


def _inline_code_sql(
    category_sql: str, levels: Sequence[str], missing_code: int
) -> str:
    """Build SQL for a category's first index in ``levels``, or -1 if unseen. Long lists use a constant hash table."""
    if len(levels) <= _MAX_SCANNED_LEVELS:
        position_sql = f"array_position({sql.array_literal(map(sql.text, levels), 'STRING')}, {category_sql})"
        return f"coalesce(int({position_sql}) - 1, {missing_code})"
    buckets = [{} for _ in levels]
    for code, level in enumerate(levels):
        if level is not None:
            buckets[zlib.crc32(level.encode()) % len(buckets)].setdefault(level, code)
    hash_table_sql = f"from_json({sql.text(json.dumps(buckets))}, 'ARRAY<MAP<STRING, INT>>', map('mode', 'FAILFAST'))"
    lookup_sql = f"{hash_table_sql}[int(crc32(binary({category_sql})) % {len(buckets)})][{category_sql}]"
    return f"coalesce({lookup_sql}, IF({category_sql} IS NULL, {missing_code}, -1))"


def _join_codes(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df.join(lookup_df, "_category", "left")
    return lookup_join(df, lookup_df, ["_category"], "left")
