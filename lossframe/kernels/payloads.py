"""A strict parser for JSON scoring requests that Spark's built-in parser does not handle reliably."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa

_FEATURES_STRUCT = pa.struct(
    {"cats": pa.list_(pa.string()), "conts": pa.list_(pa.float64())}
)

# Matches a string (possibly unterminated), a run without strings or brackets, or a single bracket.
_JSON_CHUNK_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"\[\]{}]+|.'


def parse_features(
    payloads: pa.Array, categorical: Sequence[str], numeric: Sequence[str]
) -> pa.StructArray:
    """Extract features from JSON payloads. Missing or wrongly typed fields are null, as are invalid payloads."""

    def parse_payload(payload: str | None) -> tuple[list, list] | None:
        try:
            fields = payload and _parse_top_level(payload)
        except ValueError:
            return None
        if not isinstance(fields, dict):
            return None
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        cats = [
            v.encode(errors="backslashreplace") if type(v) is str else None
            for v in map(fields.get, categorical)
        ]
        return cats, [
            value if type(value) is float else None
            for value in map(fields.get, numeric)
        ]

    return pa.array(map(parse_payload, payloads.to_pylist()), _FEATURES_STRUCT)


def _parse_top_level(payload: str) -> object:
    """Parse the top-level value. Nested arrays and objects are validated, then nulled, so depth is unlimited."""
    stack = [[]]
    for chunk in re.findall(_JSON_CHUNK_PATTERN, payload, re.DOTALL):
        if chunk in ("[", "{"):
            stack.append([])
        stack[-1].append(chunk)
        if chunk in ("]", "}") and len(stack) > 2:
            _decode_json(stack.pop())
            stack[-1].append(" null ")
    if len(stack) != 2:
        raise ValueError("The brackets do not match.")
    return _decode_json(stack[0] + stack[1])


def _decode_json(chunks: list[str]) -> object:
    return json.loads("".join(chunks), parse_int=float, parse_constant=_reject_constant)


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
