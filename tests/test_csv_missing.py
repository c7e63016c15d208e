"""Tests for converting missing-value tokens to null during CSV parsing."""

from lossframe.sources import csv_files
from tests.support import collect_sorted_rows


def test_null_tokens_are_converted_in_parser_not_query_plan(
    spark, tmp_path, executed_plans
):
    null_tokens, non_null_tokens = csv_files.MISSING_TOKENS, (
        " NA",
        "na",
        "None",
        "#N/A",
        " ",
    )
    lines = [
        f'{i},{text},"{text}"'
        for i, text in enumerate((*null_tokens, *non_null_tokens))
    ]
    (tmp_path / "claims.csv").write_text("\n".join(["id,bare,quoted", *lines]))
    expected = [
        (i, text, text)
        for i, text in enumerate((*[None] * len(null_tokens), *non_null_tokens))
    ]
    assert collect_sorted_rows(csv_files.read_claims(spark, str(tmp_path))) == expected
    assert not any("N/A" in plan for plan in executed_plans)
