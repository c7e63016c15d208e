"""Tests for Spark's generated code (codegen) when scoring a linear model."""

import re

from lossframe.models.linear import LinearModel
from lossframe.models.scoring import predict
from lossframe.schema import CLAIM_LAYOUT
from lossframe.sources import artifacts
from tests.support import collect_sorted_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size; they stay interpreted.
MAX_JIT_METHOD_BYTES = 8_000


def test_codegen_with_all_features_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    encoded = spark.range(1).selectExpr(
        "array_repeat(2, 116) AS cats", "array_repeat(0.5D, 14) AS conts"
    )
    model = LinearModel(
        {"intercept": 3.0, **dict.fromkeys(CLAIM_LAYOUT.features, 1 / 64)}
    )
    predicted = predict(
        artifacts.write_table(encoded, f"{tmp_path}/rows"), CLAIM_LAYOUT, model
    )
    predicted.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
    assert collect_sorted_rows(predicted, "pred_log") == [(3 + 239 / 64,)]
