"""End-to-end tests for the training jobs. Only a few trees are trained here; test_models covers fit quality."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from lossframe.operators.encoding import unpack_features
from lossframe.plans import preparation
from lossframe.plans.model_run import ModelRun
from tests.support import collect_sorted_rows


def test_csv_and_parquet_produce_same_prepared_claims(spark, tmp_path):
    levels = ["10", "9", None, 'a,"b"\nc', " é "]
    features = {"cat1": levels * 4, "cat2": "7", "cont1": [0.1, np.inf] * 10}
    claims = pd.DataFrame({"id": range(20), **features, "loss": range(-1, 19)})
    claims.astype({"loss": float}).to_parquet(tmp_path / "claims.parquet")
    expected = collect_sorted_rows(
        preparation.prepare_claims(spark, str(tmp_path), test_size=0.3, seed=5)
    )

    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    claims.head(9).to_csv(csv_dir / "claims.csv", index=False)
    assert (
        preparation.prepare_claims(spark, str(csv_dir), f"{csv_dir}/out").count() == 8
    )
    claims.to_csv(csv_dir / "claims.csv", index=False)
    assert (
        collect_sorted_rows(
            preparation.prepare_from_csv(
                spark, f"{csv_dir}/claims.csv", f"{csv_dir}/out", 0.3, 5
            )
        )
        == expected
    )


def test_missing_upstream_output_raises_with_stage_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'prepare' has no finished output"):
        ModelRun(spark, str(tmp_path)).boosted()
