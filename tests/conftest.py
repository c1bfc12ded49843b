import os
from pathlib import Path

import pytest

from tallyframe.plans.sizing import MAX_GROUP_ROWS_SETTING
from tallyframe.session import build_session
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(params=["whole", "sliced"])
def any_group_size(request, spark):
    """Run a test twice: with defaults, and with all but the smallest groups treated as skewed."""
    overrides = {MAX_GROUP_ROWS_SETTING: "8"} if request.param == "sliced" else {}
    with settings(spark, overrides):
        yield request.param


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and treat keys with more than 8 rows as skewed."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MAX_GROUP_ROWS_SETTING: "8",
    }
    with settings(spark, overrides):
        yield
