"""Sparse one-hot encoding that drops each feature's first category."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, lit

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.operators.encoding import MAX_FEATURES, Encoder, fit_label_encoder
from lossframe.schema import FeatureSpec


@dataclass(frozen=True)
class OneHotEncoding:
    """Zero-based indicator indices, ordered by feature and then category. Nulls and first categories have none."""

    encoder: Encoder
    starts: tuple[int, ...]
    count: int

    def hot(self) -> Column:
        """Return the active indicator indices, in ascending order, for a claim encoded by ``encoder``."""
        indices = (
            f"IF(cats[{i}] > 0, cats[{i}] + {offset - 1}, NULL)"
            for i, offset in enumerate(self.starts)
        )
        return array_compact(expr(sql.array_literal(indices, "INT")))

    def table(self) -> DataFrame:
        """Return the mapping from indicator_no to column_name and category."""
        names = sql.array_literal(map(sql.text, self.encoder.categorical), "STRING")
        offset = f"map_from_arrays({names}, {sql.array_literal(map(str, self.starts), 'INT')})[column_name]"
        retained_categories = self.encoder.vocabulary.filter("code > 0")
        return retained_categories.selectExpr(
            f"{offset} + code - 1 AS indicator_no", "column_name", "category"
        )


def fit_one_hot_encoding(df: DataFrame, spec: FeatureSpec) -> OneHotEncoding:
    encoder = fit_label_encoder(df, spec, missing=None)
    max_codes = encoder.vocabulary.groupBy("column_name").max("code")
    widths = dict(runtime.collect_bounded(max_codes, MAX_FEATURES, "features"))
    *offsets, count = accumulate(
        (widths.get(name, 0) for name in spec.categorical), initial=0
    )
    return OneHotEncoding(encoder, tuple(offsets), count)


def one_hot_encode(
    df: DataFrame, encoding: OneHotEncoding, key: str = "id"
) -> DataFrame:
    """Return the key, n_indicators, hot (the active indices) and the numeric features, with NaN converted to null."""
    numeric_cols = [
        col("conts")[i].alias(name) for i, name in enumerate(encoding.encoder.numeric)
    ]
    encoded = encoding.encoder.encode(df, [key], keep_missing_numbers=True)
    return encoded.select(
        key,
        lit(encoding.count).alias("n_indicators"),
        encoding.hot().alias("hot"),
        *numeric_cols,
    )
