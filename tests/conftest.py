import os

import pytest

from txnrisk import build_session
from txnrisk.operators.sizing import GROUP_ROWS_SETTING
from txnrisk.sources.scratch import CHECKPOINT_SETTING

from .awkward_bank import write_edge_case_dataset, write_empty_dataset
from .helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "txnrisk-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST and a half-hour offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_bank(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_bank(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_bank(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["whole", "sliced"])
def group_limit(request, spark):
    """Run a test twice: with the default group row limit, and with one low enough to split hot keys into slices."""
    with settings(spark, {GROUP_ROWS_SETTING: 25} if request.param == "sliced" else {}):
        yield request.param
