"""Strict parsing of JSON scoring requests.

``from_json`` accepts trailing text after the object and coerces between strings and numbers, so it is used only for
payloads that match a regex for a single flat object and whose values have unambiguous JSON types. The few remaining
payloads fall back to a strict Python parser.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    forall,
    from_json,
    isnull,
    lit,
    struct,
    when,
)

from lossframe.functions import sql_text as sql
from lossframe.functions.amounts import is_finite
from lossframe.kernels.payloads import parse_features

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MEMBER = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBER}(?:,{_WHITESPACE}{_MEMBER})*+)?\}}{_WHITESPACE}\z"

# In a string of comma-prefixed categorical values, matches one that may have been a JSON number or boolean.
_UNQUOTED_VALUE = r",(?:[-0-9]|true|false)"


def with_features(
    requests: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Add a ``features`` struct of ``cats`` and ``conts`` arrays, which is null for an invalid payload.

    An array element is null if its field is missing or has the wrong JSON type.
    """

    @arrow_udf("struct<cats: array<string>, conts: array<double>>")
    def parse_strictly(payloads: pa.Array) -> pa.Array:
        return parse_features(payloads, categorical, numeric)

    unparsed = when(isnull("features"), col("payload"))
    fast_path_df = with_features_fast_path(requests, categorical, numeric)
    # The explode blocks predicate pushdown: Spark would otherwise push a downstream filter below these steps and
    # inline the parser into it once per feature. It cannot push a filter below a generator.
    return fast_path_df.withColumn(
        "features", explode(array(coalesce("features", parse_strictly(unparsed))))
    )


def with_features_fast_path(
    requests: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Like :func:`with_features`, but without a Python UDF; ``features`` is null for any ambiguous payload."""
    field_types = {
        **dict.fromkeys(categorical, "string"),
        **dict.fromkeys(numeric, "double"),
        "_unread": "string",
    }
    schema = ", ".join(
        f"{sql.identifier(name)} {data_type}" for name, data_type in field_types.items()
    )
    flat_json = when(col("payload").rlike(_FLAT_OBJECT), col("payload"))
    cats, conts = (
        expr(
            sql.array_literal(
                (f"features.{sql.identifier(name)}" for name in names), data_type
            )
        )
        for names, data_type in ((categorical, "STRING"), (numeric, "DOUBLE"))
    )
    is_unambiguous = (
        expr("features IS NOT NULL AND features._unread IS NULL")
        & ~concat_ws(",", lit(""), cats).rlike(_UNQUOTED_VALUE)
        & forall(conts, lambda x: x.isNull() | is_finite(x))
    )
    parsed = requests.withColumn(
        "features",
        from_json(flat_json, schema, {"columnNameOfCorruptRecord": "_unread"}),
    )
    return parsed.withColumn(
        "features",
        when(is_unambiguous, struct(cats.alias("cats"), conts.alias("conts"))),
    )
