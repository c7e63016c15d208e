"""Column expressions for splitting CSV lines, parsing fields and inferring their types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"([^,]*+)'
_FIELD_PATTERN = rf'({_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if it has an unclosed quote.

    ``from_csv`` is unsuitable because it needs the schema up front and silently closes unclosed quotes.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(
            field.startswith('"'),
            concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
        ).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        ~has_unclosed_quote(line), unquoted_fields
    )


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~concat(line, lit(",")).rlike(
        rf"\A(?:{_FIELD_PATTERN})++\z"
    )


def present(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def parse_integer(field: Column) -> Column:
    """Parse the field as a 64-bit integer. Return null unless the entire field is a valid one."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def is_decimal(field: Column) -> Column:
    return field.rlike(_DECIMAL_PATTERN)


def infer_column_type(value: Column, n_missing: Column) -> Column:
    """Infer the narrowest type that fits all values (aggregate). Integer columns with missing values become double."""
    all_integers = (
        (count(value) > 0)
        & (count(parse_integer(value)) == count(value))
        & (n_missing == 0)
    )
    return (
        when(all_integers, "bigint")
        .when(count_if(~is_decimal(value)) == 0, "double")
        .otherwise("string")
    )
