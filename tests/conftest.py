import os
from pathlib import Path

import pytest

from quoteloom.operators.sizing import DEFAULT_MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING
from quoteloom.session import build_session
from tests.support import awkward
from tests.support.tables import INPUT_TABLES, write_table

# A tiny slice size makes even small inputs exercise the hot-key splitting code paths.
TINY_SLICE_ROWS = 40


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset and a March DST transition expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            MIN_SLICE_ROWS_SETTING: str(TINY_SLICE_ROWS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(directory, table, [])
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def default_slices_for_the_sample(request, spark):
    """Use the default slice size for the sample data, so ``data_dir`` tests run with and without hot-key splitting."""
    parameters = (
        request.node.callspec.params if hasattr(request.node, "callspec") else {}
    )
    if parameters.get("data_dir") == "sample_dir":
        spark.conf.set(MIN_SLICE_ROWS_SETTING, DEFAULT_MIN_SLICE_ROWS)
    yield
    spark.conf.set(MIN_SLICE_ROWS_SETTING, TINY_SLICE_ROWS)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which would hide small shuffles."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
