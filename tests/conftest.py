import os
import uuid

import pytest

from starmart.plans.jobs import run_jobs
from starmart.plans.outputs import Outputs
from starmart.session import build_session
from starmart.sources.extract import parquet_source
from starmart.storage.files import Location

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def finished_run(spark, small_dir, tmp_path_factory) -> Outputs:
    """Run all jobs with full-size models and return their outputs."""
    outputs = Outputs.below(Location(spark, str(tmp_path_factory.mktemp("run"))))
    run_jobs(parquet_source(spark, small_dir), outputs)
    return outputs


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "out"))
