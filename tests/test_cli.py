import pytest

from lossframe import cli


def test_job_writes_outputs_and_result(spark, small_tables, tmp_path):
    options = ["--output-dir", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    cli.main(["deployed_feature_ranking", small_tables, *options])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 130
    assert len(list(tmp_path.glob("out/feature_ranking/*/importance/*.csv"))) == 1
