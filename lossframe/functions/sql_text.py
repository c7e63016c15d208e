"""Helpers for quoting identifiers and literals in SQL expression strings.

Projections over a hundred or more features are passed to Spark as SQL strings, because building them from
``Column`` objects takes thousands of JVM calls.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Return a SQL string literal. Values with special characters are hex-encoded so no parser config affects them."""
    if value is None:
        return "string(NULL)"
    if value.isascii() and value.replace("_", "").isalnum():
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def double(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_literal(items: Iterable[str], element_type: str) -> str:
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})"
        if items_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def finite(name: str, otherwise: str = "NULL") -> str:
    """Return SQL that casts the column to double, falling back to ``otherwise`` unless the result is finite."""
    cast_sql = f"TRY_CAST({identifier(name)} AS DOUBLE)"
    return f"IF(abs({cast_sql}) < {double(math.inf)}, {cast_sql}, {otherwise})"
