import os

import pytest

from matchledger.session import get_spark_session
from matchledger.sources.warehouse import Warehouse
from tests.support.messy import generate_messy_tables
from tests.support.samples import write_tables

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any timestamp that isn't handled as timezone-naive.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = get_spark_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, messy and empty input folders."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
