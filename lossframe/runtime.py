"""Session utilities for the operators: size thresholds, shared storage and checkpoints with size statistics."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lossframe.functions.sql_text import identifier


class SizeThreshold(NamedTuple):
    """The maximum size at which a cheaper plan is safe. Exceeding it changes an operator's plan, never its result."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_GROUP_ROWS = SizeThreshold("spark.lossframe.maxGroupRows", 100_000)
MAX_BROADCAST_BYTES = SizeThreshold("spark.lossframe.maxBroadcastBytes", 32 << 20)
MAX_INLINE_LEVELS = SizeThreshold("spark.lossframe.maxInlineLevels", 1_000)

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class DataFrameSize(NamedTuple):
    rows: int
    bytes: int


_checkpoint_sizes: WeakKeyDictionary[DataFrame, DataFrameSize] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with config ``overrides``, without affecting concurrent jobs in the original session."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    # A builder that reuses a running session also sets core configs on it, which would otherwise be rejected here.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    # With artifact isolation, the session would start its own Python workers, which outlive it.
    for name, value in {
        **dict(inherited_conf),
        "spark.sql.artifact.isolation.enabled": False,
        **overrides,
    }.items():
        session.conf.set(name, value)
    return session


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a size config such as ``128m`` and return its value in bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which lasts until Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="lossframe-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/lossframe/{prefix}-{uuid.uuid4().hex}"


def get_cache_path(spark: SparkSession, prefix: str, cache_key: object) -> str:
    """Return a shared path that is stable across applications for the same ``prefix`` and ``repr(cache_key)``."""
    return f"{get_shared_dir(spark)}/lossframe/{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, repr(cache_key)).hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once to shared storage so it survives executor loss, recording its size in the same pass."""
    if df in _checkpoint_sizes:
        return df
    get_shared_dir(df.sparkSession)
    observation = Observation()
    size_metrics = count("*").alias("rows"), coalesce(
        F.sum(_estimate_row_bytes(df)), lit(0)
    ).alias("bytes")
    checkpointed = df.observe(observation, *size_metrics).checkpoint()
    _checkpoint_sizes[checkpointed] = DataFrameSize(**observation.get)
    return checkpointed


def get_checkpoint_size(df: DataFrame) -> DataFrameSize | None:
    """Return the recorded size of a DataFrame returned by :func:`checkpoint`, or None for any other DataFrame."""
    return _checkpoint_sizes.get(df)


def is_known_small(df: DataFrame) -> bool:
    """Return whether ``df`` has a recorded size and fits in a single task."""
    size = get_checkpoint_size(df)
    return size is not None and size.rows <= MAX_GROUP_ROWS.of(df.sparkSession)


def choose_task_count(spark: SparkSession, useful: float = math.inf) -> int:
    """Return the task count for a shuffle that adaptive query execution must not coalesce, capped at ``useful``."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(min(parallelism, useful)), 1)


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has too few row groups to use every core.

    Large tables and tables with many files are returned unchanged. Without a key, rows are hash-partitioned by their
    values and input partition id. Deterministic round-robin partitioning would make each task buffer and sort all
    its rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    num_partitions = min(cores, estimated_bytes // _MIN_TASK_BYTES)
    if (
        estimated_bytes < cores * _ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < num_partitions
    ):
        hash_cols = [
            identifier(f.name)
            for f in df.schema
            if isinstance(f.dataType, (StringType, *_FIXED_WIDTH_TYPES))
        ]
        return df.repartition(
            num_partitions,
            *(
                unique_key
                or [expr(f"hash({', '.join(['spark_partition_id()', *hash_cols])})")]
            ),
        )
    return df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model parameter table. Above ``max_rows``, raise ValueError rather than load or truncate it."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants or parameters that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_most: int | None = None
) -> list:
    """Run independent steps in threads so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(at_most or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as 8 bytes per row, column and fixed-width array element, plus other values' string length."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        name = identifier(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, _FIXED_WIDTH_TYPES
        ):
            size_exprs.append(f"8 * coalesce(array_size({name}), 0)")
        elif not isinstance(data_type, _FIXED_WIDTH_TYPES):
            size_exprs.append(f"coalesce(octet_length(string({name})), 0)")
    return expr(" + ".join(size_exprs))
