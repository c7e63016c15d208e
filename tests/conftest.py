import os

import pytest

from lossframe import runtime
from lossframe.session import build_session
from tests.support import get_executed_plan, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "4g",
            "spark.sql.leafNodeDefaultParallelism": 3,
            "spark.sql.artifact.isolation.enabled": False,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return data_folder("sf0.01")


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so that small tables use the query plans meant for very large ones."""
    limits = {
        runtime.MAX_GROUP_ROWS: 3,
        runtime.MAX_BROADCAST_BYTES: 0,
        runtime.MAX_INLINE_LEVELS: 2,
    }
    with settings(spark, {limit.setting: value for limit, value in limits.items()}):
        yield


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Record the plan of every DataFrame that is checkpointed, written or collected, including intermediate ones."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_executed_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, record_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    return plans


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
