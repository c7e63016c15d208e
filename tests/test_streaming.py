"""Tests for the streaming jobs. All requests, including the malformed ones, are synthetic."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pytest import approx

from lossframe.models.trees import NODE_SCHEMA
from lossframe.plans import streams
from lossframe.schema import CLAIM_LAYOUT
from lossframe.sources import artifacts
from lossframe.sources.tables import SCHEMAS, read_table
from lossframe.sources.upserts import KeyedTable
from lossframe.streaming import monitoring
from lossframe.streaming.payloads import with_features_fast_path
from lossframe.streaming.requests import score_requests
from tests.support import get_executed_plan, collect_sorted_rows, settings, table

LOW, HIGH = "{}", '{"c": "B", "x": 1}'
LOW_PRED = math.expm1(7)
HIGH_PRED = math.expm1(10)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Data directory with a model that predicts 7 on the log scale, +1 if c has a nonzero code and +2 if x >= 0.5."""
    features = [("c", 1, ["A", "B", "1", "nan", "Ä"]), ("x", 2, None)]
    nodes = [
        (0, 1, None, 7.0),
        (1, 1, "c", 1.0),
        (1, 3, None, 1.0),
        (2, 1, "x", 0.5),
        (2, 3, None, 2.0),
    ]
    table(spark, SCHEMAS["model_features"], features).write.parquet(
        f"{tmp_path}/model_features.parquet"
    )
    table(spark, NODE_SCHEMA, [(*node, None) for node in nodes]).write.parquet(
        f"{tmp_path}/model_trees.parquet"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield str(tmp_path)


def request(request_id, claim_id, day, payload, portfolio=None):
    return (
        request_id,
        claim_id,
        portfolio,
        datetime(2024, 8, day),
        datetime(2024, 9, 1),
        payload,
    )


def append_input_rows(spark, data_dir, table_name, rows):
    table(spark, SCHEMAS[table_name], rows).coalesce(1).write.mode("append").parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def test_payloads_are_parsed_as_strict_json(spark, data_dir):
    expected = {
        " {} ": 7,
        '{"x": 5e-1, "c": "\\u00c4"}': 10,
        '{"c": "1"}': 8,
        '{"c": 1, "x": "0.9"}': 7,
        '{"c": null, "x": true}': 7,
        '{"c": "B", "c": "A", "x": 0, "x": 3}': 9,
        '{"C": "B", "previous": {"c": "B", "c": "B"}}': 7,
        '{"c": "\\ud835", "x": 1}': 9,
        '{"x": "Infinity", "c": "B"}': 8,
        '{"x": 0.6' + "0" * 2_000 + "}": 9,
        '{"c": "B", "deep": ' + '[{"]": ' * 25_000 + "1" + "}]" * 25_000 + "}": 8,
        '{"c": "B", "deep": ' + "[" * 50_000 + "1," + "]" * 50_000 + "}": None,
        '{"c": "B", "other": [1}}': None,
        '{"c": "B"}{}': None,
        '{"c": "B\n"}': None,
        '{"x": 01}': None,
        '{"c": "B"} and more': None,
        '{"c": "B",}': None,
        "{'c': 'B'}": None,
        '{"x": NaN}': None,
        '{"c": "B': None,
        "[{}]": None,
        "null": None,
        "": None,
        None: None,
    }
    requests = table(
        spark,
        SCHEMAS["score_requests"],
        [request(i, 1, 1, payload) for i, payload in enumerate(expected)] * 2,
    )
    scored = score_requests(requests, *artifacts.load_scorer(spark, data_dir))
    assert collect_sorted_rows(scored, "request_id", "pred_log") == list(
        enumerate(expected.values())
    )


def test_fast_path_parses_typical_payloads_without_python_udf(spark, tables):
    requests = read_table(spark, tables, "score_requests")
    parsed = with_features_fast_path(
        requests, CLAIM_LAYOUT.categorical, CLAIM_LAYOUT.numeric
    )
    assert (
        "Python" not in get_executed_plan(parsed)
        and get_executed_plan(parsed).count("from_json") == 1
    )
    assert parsed.filter("features IS NOT NULL").count() > 0.9 * requests.count()


def test_requests_are_scored_exactly_once_across_restarts(spark, data_dir):
    output_dir = f"{data_dir}/out"
    append_input_rows(
        spark,
        data_dir,
        "score_requests",
        [request(1, 5, 1, LOW)] * 3 + [request(2, 5, 1, "oops")],
    )
    assert collect_sorted_rows(
        streams.stream_score_requests(spark, data_dir, output_dir), "request_id"
    ) == [(1,)]

    append_input_rows(
        spark,
        data_dir,
        "score_requests",
        [request(1, 5, 1, LOW), request(2, 5, 1, "oops"), request(3, 6, 1, HIGH)],
    )
    scored = streams.stream_score_requests(spark, data_dir, output_dir)
    assert collect_sorted_rows(scored, "request_id", "pred_log") == [(1, 7), (3, 10)]
    assert collect_sorted_rows(
        streams.stream_invalid_requests(spark, data_dir, output_dir)
    ) == [(2, 5, "oops")]


def test_out_of_order_request_does_not_overwrite_newer_request(spark, data_dir):
    output_dir = f"{data_dir}/out"
    first_batch = [
        request(1, 5, 20, HIGH, portfolio=3),
        request(2, 6, 9, HIGH, portfolio=3),
    ]
    append_input_rows(spark, data_dir, "score_requests", first_batch)
    streams.stream_reserve_ledger(spark, data_dir, output_dir)

    late = request(3, 5, 2, LOW)
    tie = request(4, 6, 9, LOW)
    duplicate = first_batch[0]
    invalid = request(5, 5, 30, "")
    append_input_rows(
        spark, data_dir, "score_requests", [late, tie, duplicate, invalid]
    )
    assert collect_sorted_rows(
        streams.stream_reserve_ledger(spark, data_dir, output_dir)
    ) == [
        (5, 1, 3, approx(HIGH_PRED), 2),
        (6, 4, None, approx(LOW_PRED), 2),
    ]


def test_batch_replayed_after_crash_is_not_double_counted(spark, data_dir, monkeypatch):
    output_dir = f"{data_dir}/out"
    original_upsert = KeyedTable.upsert
    append_input_rows(
        spark,
        data_dir,
        "score_requests",
        [request(1, 5, 1, LOW), request(2, 6, 30, HIGH)],
    )
    streams.stream_daily_routing(spark, data_dir, output_dir)

    def upsert_and_crash(self, df):
        original_upsert(self, df)
        raise InterruptedError("crashed after writing")

    append_input_rows(spark, data_dir, "score_requests", [request(3, 5, 1, LOW)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed after writing"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        streams.stream_daily_routing(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        streams.stream_daily_routing(spark, data_dir, output_dir)
    ) == [
        (date(2024, 8, 1), "low", 2, approx(2 * LOW_PRED)),
        (date(2024, 8, 30), "high", 1, approx(HIGH_PRED)),
    ]


def test_running_query_processes_new_files(spark, data_dir):
    append_input_rows(spark, data_dir, "score_requests", [request(1, 5, 1, LOW)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_reserve_ledger,
            spark,
            data_dir,
            f"{data_dir}/out",
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_input_rows(
                    spark, data_dir, "score_requests", [request(2, 5, 2, HIGH)]
                )
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(5, 2, None, approx(HIGH_PRED), 2)]


def test_monitor_deduplicates_estimates_and_groups_late_data_by_event_month(
    spark, data_dir
):
    output_dir = f"{data_dir}/out"
    january = datetime(2024, 1, 31, 23, 59)
    june = datetime(2024, 6, 1)
    claims = table(
        spark, "id bigint, loss double", [(1, 100.0), (2, 20_000.0), (3, 50.0)]
    )
    claims.write.parquet(f"{data_dir}/claims.parquet")
    first_batch = [
        (1, "m", "test", None, 130.0, january),
        (3, "m", "test", None, 50.0, june),
        (3, "n", "train", None, 1.0, june),
    ]
    append_input_rows(spark, data_dir, "claim_estimates", first_batch)
    streams.stream_model_monitor(spark, data_dir, output_dir)

    append_input_rows(
        spark,
        data_dir,
        "claim_estimates",
        [first_batch[0], (2, "m", "test", None, 9_970.0, january)],
    )
    assert collect_sorted_rows(
        streams.stream_model_monitor(spark, data_dir, output_dir).drop("rmse")
    ) == [
        ("m", date(2024, 1, 1), 2, 5_030.0, 5_000.0, 1),
        ("m", date(2024, 6, 1), 1, 0.0, 0.0, 0),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_accumulate_batch_errors_is_idempotent(spark, tmp_path):
    error_sums = KeyedTable(
        spark, str(tmp_path), monitoring.ERROR_SUMS_SCHEMA, monitoring.KEY_COLUMNS
    )
    scored = table(
        spark,
        "model_name string, month_start date, loss double, estimate double",
        [("m", date.max, 5, 2)],
    )
    for batch_id in (0, 0, 1, 1):
        monitoring.accumulate_batch_errors(error_sums, scored, batch_id)
    assert collect_sorted_rows(monitoring.monthly_accuracy(error_sums.read())) == [
        ("m", date.max, 2, 3.0, 3.0, 3.0, 0)
    ]
