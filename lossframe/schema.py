"""Column role inference and schema validation for claims tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


@dataclass(frozen=True)
class FeatureSpec:
    """The names of the feature, unique key and target columns."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    key: str = "id"
    target: str = "loss"

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def role(self, column: str) -> str:
        if column == self.key:
            return "key"
        if column == self.target:
            return "target"
        if column in self.categorical:
            return "categorical"
        return "numeric" if column in self.numeric else "unused"


# The schema of a settled claim. Incoming deliveries and scoring inputs are aligned to it.
CLAIM_LAYOUT = FeatureSpec(
    categorical=tuple(f"cat{number}" for number in range(1, 117)),
    numeric=tuple(f"cont{number}" for number in range(1, 15)),
)


def infer_feature_spec(
    df: DataFrame, target: str = "loss", key: str = "id"
) -> FeatureSpec:
    """Infer categorical features from string columns and numeric ones from numeric columns, excluding key and target.

    Features are listed in natural sort order (cat2 before cat10), so the input column order does not matter.
    """
    fields = sorted(
        (f for f in df.schema if f.name not in (key, target)),
        key=lambda f: _natural_sort_key(f.name),
    )
    return FeatureSpec(
        categorical=tuple(f.name for f in fields if isinstance(f.dataType, StringType)),
        numeric=tuple(f.name for f in fields if isinstance(f.dataType, NumericType)),
        key=key,
        target=target,
    )


def validate_claims(
    df: DataFrame, target: str = "loss", key: str = "id"
) -> FeatureSpec:
    """Validate a training table's schema and return its feature spec. Raises ValueError listing every failed check."""
    column_types = {field.name: field.dataType for field in df.schema}
    spec = infer_feature_spec(df, target, key)
    errors = []
    if len(column_types) < len(df.columns):
        errors.append("column names repeat")
    if key not in column_types:
        errors.append(f"the key column {key!r} is missing")
    if not isinstance(column_types.get(target), NumericType):
        errors.append(f"the target column {target!r} is missing or not numeric")
    if not spec.features:
        errors.append("there is no text or number column to use as a feature")
    if errors:
        raise ValueError("Unusable claims table: " + "; ".join(errors) + ".")
    return spec


def _natural_sort_key(name: str) -> list:
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split(r"([0-9]+)", name))
    ]
