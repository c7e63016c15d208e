"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from lossframe import runtime
from lossframe.functions.sql_text import identifier

# Maximum number of hot keys to salt. Any key beyond this limit holds less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words, and the keys per word above which the filter is ineffective.
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_MAX_KEYS_PER_WORD = 32


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has one row per key, using null-safe equality.

    The lookup is checkpointed to measure its size. It is broadcast if small, and otherwise shuffled with the
    hot keys salted; an inner join first drops most unmatched fact rows with a Bloom filter. Duplicate lookup keys
    fan out their fact rows. Without keys, the lookup must have at most one row, which is added to every fact row.
    """
    if not keys:
        return with_scalar_columns(facts, lookup)
    lookup = runtime.checkpoint(lookup)
    if _can_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    if how == "inner":
        facts = _apply_bloom_filter(facts, lookup, keys)
    salted_facts, salted_lookup = _salt_skewed_keys(facts, lookup, keys)
    return null_safe_join(
        salted_facts, salted_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def sparse_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` optimized for wide fact tables with a low match rate.

    If the lookup is too large to broadcast, fact rows rejected by its Bloom filter bypass the
    shuffle. ``facts`` is then scanned more than once.
    """
    lookup = runtime.checkpoint(lookup)
    if _can_broadcast(lookup):
        return lookup_join(facts, lookup, keys, "left")
    candidate_df, unmatched_df = (
        _apply_bloom_filter(facts, lookup, keys, how) for how in ("semi", "anti")
    )
    return lookup_join(candidate_df, lookup, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does.

    Without keys, ``right`` must have at most one row.
    """
    if not keys:
        return with_scalar_columns(left, right)
    aliases = {key: f"_right_{key}" for key in keys}
    operators = {key: "<=>" if left.schema[key].nullable else "=" for key in keys}
    conditions = [
        expr(f"{identifier(key)} {operators[key]} {identifier(alias)}")
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_scalar_subquery(single_row_df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery."""
    return single_row_df.select(struct("*")).scalar()


def with_scalar_columns(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Add the columns of DataFrames with at most one row to every row of ``df``, using scalar subqueries."""
    for single_row_df in single_row_dfs:
        df = (
            df.withColumn("_row", as_scalar_subquery(single_row_df))
            .select("*", "_row.*")
            .drop("_row")
        )
    return df


def with_group_stats(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a large group into a single partition."""
    if by and runtime.is_known_small(df):
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    stats = df.groupBy(*by).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return lookup_join(df, stats, by)


def _can_broadcast(checkpointed: DataFrame) -> bool:
    return runtime.get_checkpoint_size(
        checkpointed
    ).bytes <= runtime.MAX_BROADCAST_BYTES.of(checkpointed.sparkSession)


def _apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep the fact rows whose key is in the checkpointed ``lookup``, plus some false positives.

    With 'anti', return the remaining rows instead. Each key sets three bits in a single word.
    """
    n_keys = runtime.get_checkpoint_size(lookup).rows
    if n_keys > _MAX_BLOOM_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return facts.filter(lit(how == "semi"))
    hash_sql = _key_hash_sql(lookup, keys)
    word_idx = expr(
        f"shiftrightunsigned({hash_sql}, 18) % {min(n_keys // 4 + 1, _MAX_BLOOM_FILTER_WORDS)}"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = lookup.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return facts.join(
        broadcast(bloom_df),
        (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _key_hash_sql(lookup: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes join keys consistently on both sides, even if one side has narrower numeric types."""
    cast_keys = [
        f"TRY_CAST({identifier(key)} AS {lookup.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(cast_keys)})"


def _salt_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's fact rows across several salts, and replicate its lookup row for each salt."""
    spark = facts.sparkSession
    max_group_rows = runtime.MAX_GROUP_ROWS.of(spark)
    key_hash = expr(_key_hash_sql(lookup, keys))
    salts_needed = least(
        ceil(col("count") / max_group_rows), lit(runtime.choose_task_count(spark))
    )
    hot_keys = runtime.checkpoint(
        facts.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > max_group_rows)
        .orderBy(desc("count"), "_key")
        .limit(_MAX_SALTED_KEYS)
        .select("_key", salts_needed.cast("int").alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), key_hash == col("_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Salting by source partition ID also spreads out exact duplicate rows.
    return add_salt(facts, spark_partition_id() % n_salts), add_salt(
        lookup, explode(sequence(lit(0), n_salts - 1))
    )
