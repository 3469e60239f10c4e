import os
from pathlib import Path

import pytest

from plantshift.plans import training
from plantshift.session import session_builder, session_settings
from tests.tables import (
    LARGE_TABLE_CONF,
    SMALL_MODEL_SETTINGS,
    make_edge_case_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("plantshift tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # The remaining settings reduce Spark's fixed overhead, which dominates jobs this small.
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest provided dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with many nulls, duplicates, ties and unusual names."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{table: [] for table in make_edge_case_tables()}
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def trained(spark, sample, tmp_path_factory) -> str:
    """Path to a warehouse with training sets and three small models built from the sample dataset."""
    warehouse_dir = str(tmp_path_factory.mktemp("trained"))
    training.train_lead_time_models(spark, sample, warehouse_dir, SMALL_MODEL_SETTINGS)
    return warehouse_dir


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield
