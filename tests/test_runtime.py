from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, rand, spark_partition_id

from lossframe import runtime
from lossframe.functions import sql_text as sql
from tests.support import get_executed_plan, table


def test_checkpoint_is_reliable_idempotent_and_tracks_size(spark):
    checkpointed = runtime.checkpoint(table(spark, "text string", ["abc", None]))
    assert (
        checkpointed._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .isDefined()
    )
    assert runtime.get_checkpoint_size(checkpointed) == (2, 35)
    assert runtime.checkpoint(checkpointed) is checkpointed
    assert runtime.get_checkpoint_size(
        runtime.checkpoint(checkpointed.filter("false"))
    ) == (0, 0)


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert runtime.new_temp_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_spread_repartitions_only_large_scans_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism

    def make_parquet_scan(n_rows, n_files):
        path = f"{tmp_path}/{n_rows}-in-{n_files}"
        spark.range(n_rows, numPartitions=n_files).withColumn(
            "noise", rand(1)
        ).write.parquet(path)
        return spark.read.parquet(path)

    for df in (make_parquet_scan(10, 1), make_parquet_scan(20_000 * cores, cores + 1)):
        assert runtime.spread(df, "id") is df
    assert (
        runtime.spread(
            make_parquet_scan(20_000 * cores, 1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 3 weights"):
        runtime.collect_bounded(spark.range(4), 3, "weights")


def test_sql_string_literals_round_trip(spark):
    texts = ["A", "", "it's", "back\\slash", "${env:HOME}", "two\nlines", "𝐀", None]
    assert (
        spark.range(1)
        .select(expr(sql.array_literal(map(sql.text, texts), "STRING")))
        .first()[0]
        == texts
    )


def test_cloned_session_inherits_core_config_set_by_builder(spark, tmp_path):
    parent_session = spark.newSession()
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    assert runtime.clone_session(parent_session, {}).conf.get(
        "spark.checkpoint.dir"
    ) == str(tmp_path)


def test_spread_without_key_balances_partitions_without_sorting(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(20_000 * cores, numPartitions=1).selectExpr(
        "int(NULL) AS id", "rand(1) `a.b`", "map(1, 2) m"
    )
    df.write.parquet(f"{tmp_path}/rows")
    repartitioned = runtime.spread(spark.read.parquet(f"{tmp_path}/rows"))
    assert "RoundRobin" not in get_executed_plan(repartitioned)
    sizes = [
        n for _, n in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sizes == pytest.approx([20_000] * cores, rel=0.05)
        and sum(sizes) == 20_000 * cores
    )
