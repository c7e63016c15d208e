"""Deterministic random numbers hashed from a row's key, stable across repartitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def keyed_hash(salt: str, seed: int, *key: Column | str) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def keyed_uniform(salt: str, seed: int, *key: Column | str) -> Column:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(keyed_hash(salt, seed, *key), 11) / float(1 << 53)
