"""Vectorised type inference for CSV columns."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

TYPE_WIDENING_ORDER = ("bigint", "double", "string")
TYPE_RANKS_SCHEMA = "column_no bigint, width bigint"

_INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
_NUMBER_PATTERN = r"(?i)\A[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)[ \t]*\z"


def widths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per batch and column, the ``TYPE_WIDENING_ORDER`` index of the narrowest type for its values and nulls."""
    for batch in filter(len, batches):
        type_ranks = [
            TYPE_WIDENING_ORDER.index(_infer_narrowest_type(fields))
            for fields in batch.columns
        ]
        yield pa.record_batch(
            {"column_no": list(range(len(type_ranks))), "width": type_ranks}
        )


def _infer_narrowest_type(fields: pa.Array) -> str:
    def all_match(pattern: str) -> bool:
        return not pc.match_substring_regex(
            fields.cast(pa.large_binary()), pattern
        ).false_count

    if fields.null_count or not all_match(_INTEGER_PATTERN):
        return "double" if all_match(_NUMBER_PATTERN) else "string"
    try:
        pc.ascii_trim(fields, " \t+").cast(pa.int64())
    except pa.ArrowInvalid:
        return "double"
    return "bigint"
