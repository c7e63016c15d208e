"""Tests for CSV column type inference."""

from lossframe.sources import csv_files

TYPES_BY_LAST_VALUE = {
    **dict.fromkeys(
        ["+7", " -007\t", str(2**63 - 1), str(-(2**63)), "0" * 30], "bigint"
    ),
    **dict.fromkeys(
        [str(2**63), "NA", "1.", ".5", "-1E+5", " -Inf", "INFINITY"], "double"
    ),
    **dict.fromkeys(
        ["0x1F", "1_0", "+-1", "1 2", ".", " ", "1e", "infinit", "1\n", "٣"], "string"
    ),
}


def test_infers_types_from_all_values_without_explode(spark, tmp_path, executed_plans):
    column_names = [f"c{i}" for i in range(len(TYPES_BY_LAST_VALUE))]
    records = [
        column_names,
        *[["1"] * len(column_names)] * 150,
        [f'"{value}"' for value in TYPES_BY_LAST_VALUE],
    ]
    (tmp_path / "claims.csv").write_text(
        "\n".join(map(",".join, records)), encoding="utf-8"
    )
    assert csv_files.read_claims(spark, str(tmp_path)).dtypes == list(
        zip(column_names, TYPES_BY_LAST_VALUE.values())
    )
    assert not any("Generate" in plan for plan in executed_plans)
