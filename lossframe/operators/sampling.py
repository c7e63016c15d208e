"""Exact-size random splits and samples that depend only on the seed and the set of keys.

Each row's key, which must be unique and non-null, is hashed, and the rows with the lowest hashes are selected. The
cutoff is found by counting hashes by their leading bits (radix select), so the table is never sorted or shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
)

from lossframe import runtime
from lossframe.functions.amounts import finite_or_null
from lossframe.functions.keyed import DEFAULT_SEED, keyed_hash
from lossframe.operators.ranking import with_row_numbers

TEST_SIZE = 0.2
PORTFOLIO_SIZE = 1_000
FOLDS = 5

_MAX_FOLDS = 100
_BITS_PER_PASS = 10


def train_test_split(
    df: DataFrame,
    key: str = "id",
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
    exact: bool = True,
) -> DataFrame:
    """Add ``split``: 'test' for ceil(test_size * n) rows sampled without stratification, otherwise 'train'.

    With ``exact=False``, each row is sampled independently with probability ``test_size``. This avoids scanning
    the table, and each row stays in the same split as the table grows.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not at {test_size}.")
    test_fraction = Fraction(str(test_size))
    key_hash = keyed_hash("split", seed, key)
    if exact:
        is_test = _build_sample_predicate(
            df, key, key_hash, lambda n_rows: math.ceil(test_fraction * n_rows)
        )
    else:
        is_test = key_hash < math.floor(test_fraction * 2**64) - 2**63
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def sample_claims(
    df: DataFrame, n: int = PORTFOLIO_SIZE, key: str = "id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    key_hash = keyed_hash("sample", seed, key)
    if runtime.is_known_small(df):
        return df.orderBy(key_hash, key).limit(n)
    return df.filter(
        _build_sample_predicate(df, key, key_hash, lambda n_rows: min(n, n_rows))
    )


def assign_folds(
    df: DataFrame, folds: int = FOLDS, key: str = "id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random 1-based ``fold``, or null if there are fewer rows than folds. Fold sizes differ by at most one."""
    if not 2 <= folds <= _MAX_FOLDS:
        raise ValueError(f"folds must lie between 2 and {_MAX_FOLDS}, not at {folds}.")

    def get_fold_boundaries(n_rows: int) -> list[int]:
        return (
            [n_rows * fold // folds for fold in range(1, folds + 1)]
            if n_rows >= folds
            else []
        )

    predicates = _build_rank_predicates(
        df, key, keyed_hash("fold", seed, key), get_fold_boundaries
    )
    fold_cases = [when(predicate, fold) for fold, predicate in enumerate(predicates, 1)]
    return df.withColumn("fold", coalesce(*fold_cases, lit(None).cast("int")))


def priority_sample(
    df: DataFrame,
    size_col: str,
    n: int = PORTFOLIO_SIZE,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n`` rows with a finite, positive ``size_col``, favoring large ones; add ``threshold`` and ``weight``.

    A row's priority is its size divided by a uniform random value. The highest priorities are selected, with ties
    broken by the lower key (Duffield, Lund and Thorup, "Priority sampling for estimation of arbitrary subset sums",
    2007). The threshold is the highest priority not selected, or 0 if all rows are selected. The weighted sum of any
    value is an unbiased estimate of its total over all eligible rows.
    """
    if n < 2:
        raise ValueError(
            f"A priority sample needs at least 2 rows for its errors to be finite, not {n}."
        )
    uniform = (
        shiftrightunsigned(keyed_hash("priority", seed, key), 12) + 0.5
    ) / 2.0**52
    eligible = runtime.checkpoint(
        df.filter(finite_or_null(size_col) > 0).withColumn(
            "_priority", col(size_col) / uniform
        )
    )

    # Prune rows before ranking using a log-scale histogram. With four buckets per power of two, at most a few
    # thousand counts are collected to the driver.
    bucket = floor(4 * log2("_priority"))
    counts = sorted(eligible.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in counts)
    min_bucket = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(counts, cumulative_counts)
            if total > n
        ),
        -math.inf,
    )
    ranked = runtime.checkpoint(
        with_row_numbers(
            eligible.filter(bucket >= min_bucket), [], [desc("_priority"), key]
        )
    )

    threshold = (
        ranked.filter(col("place") > n).agg(F.max("_priority")).first()[0] or 0.0
    )
    sample = ranked.filter(col("place") <= n).drop("_priority", "place", "group_size")
    return sample.withColumns(
        {
            "threshold": lit(threshold),
            "weight": greatest(lit(1.0), threshold / col(size_col)),
        }
    )


def estimate_totals(
    sample: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the population total of each of ``values`` from a priority sample.

    Also returns the sample size as n_drawn and each total's standard error as ``<name>_error``.
    """
    weight, estimates = col("weight"), []
    for name, value in values.items():
        variance = F.sum(weight * (weight - 1) * value * value)
        estimates += [
            F.sum(weight * value).alias(name),
            sqrt(variance).alias(f"{name}_error"),
        ]
    return sample.groupBy(*by).agg(F.count("*").alias("n_drawn"), *estimates)


def _build_sample_predicate(
    df: DataFrame, key: str, key_hash: Column, get_sample_size: Callable[[int], int]
) -> Column:
    """Build a predicate that matches exactly ``get_sample_size(n_rows)`` rows."""
    predicates = _build_rank_predicates(
        df,
        key,
        key_hash,
        lambda n_rows: [get_sample_size(n_rows)] if get_sample_size(n_rows) else [],
    )
    return predicates[0] if predicates else lit(False)


def _build_rank_predicates(
    df: DataFrame, key: str, key_hash: Column, get_ranks: Callable[[int], list[int]]
) -> list[Column]:
    """For each rank k in ``get_ranks(n_rows)``, build a predicate that matches the k rows with the lowest hashes."""
    candidates, ranks = df.select(key_hash.alias("ticket"), col(key).alias("key")), None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = shiftright("ticket", shift)
        # Collects at most 2 ** _BITS_PER_PASS counts per rank, regardless of table size.
        counts = sorted(candidates.groupBy(leading_bits).count().collect())
        bucket_sizes = [size for _, size in counts]
        if not (ranks := ranks or get_ranks(sum(bucket_sizes))):
            return []
        bucket_ends = list(accumulate(bucket_sizes))
        target_buckets = [bisect_left(bucket_ends, rank) for rank in ranks]
        dropped = list(
            accumulate(
                0 if bucket in target_buckets else size
                for bucket, size in enumerate(bucket_sizes)
            )
        )
        ranks = [rank - dropped[bucket] for rank, bucket in zip(ranks, target_buckets)]
        candidates = candidates.filter(
            leading_bits.isin([counts[bucket][0] for bucket in target_buckets])
        )
        if bucket_ends[-1] - dropped[-1] <= max(
            runtime.MAX_GROUP_ROWS.of(df.sparkSession), len(ranks)
        ):
            break
    sorted_candidates = candidates.agg(
        sort_array(collect_list(struct("ticket", "key"))).alias("rows")
    )
    cutoffs = sorted_candidates.select(
        *[col("rows")[rank - 1] for rank in ranks]
    ).first()
    return [
        (key_hash < cutoff.ticket)
        | ((key_hash == cutoff.ticket) & (col(key) <= cutoff.key))
        for cutoff in cutoffs
    ]
