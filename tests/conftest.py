import os
from pathlib import Path

import pytest

from ballast.session import build_spark_session
from tests import awkward as awkward_market
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_spark_session(
        "ballast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose time-zone-dependent expressions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to a generated market dataset with 100 tickers and 200 accounts."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write a handcrafted market dataset of edge cases and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_market.build_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write a dataset in which every table is empty and return its path."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def market(request) -> str:
    return request.getfixturevalue(request.param)
