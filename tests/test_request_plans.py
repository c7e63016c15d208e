"""Tests that scoring request jobs parse each JSON payload only once."""

import pytest

from lossframe.models.linear import LinearModel
from lossframe.operators.encoding import Encoder
from lossframe.sources.tables import SCHEMAS
from lossframe.streaming import requests
from tests.support import get_executed_plan, table


@pytest.fixture(scope="module")
def scored(spark):
    encoder = Encoder.from_table(
        table(spark, SCHEMAS["model_features"], [("c", 1, ["A", "B"]), ("x", 2, None)])
    )
    requests_df = table(
        spark, SCHEMAS["score_requests"], [(1, 1, 1, None, None, '{"c": "B", "x": 2}')]
    )
    return requests.score_requests(
        requests_df,
        encoder,
        LinearModel({"x": 1.0}),
        ["id", "portfolio_id", "submitted_at"],
    )


def test_daily_routing_parses_each_payload_once(scored):
    assert get_executed_plan(requests.daily_routing(scored)).count("from_json(") == 1


def test_reserve_ledger_parses_each_payload_once(scored):
    assert get_executed_plan(requests.current_reserves(scored)).count("from_json(") == 1
