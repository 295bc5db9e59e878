import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from basketry.session import start_session, using_settings
from tests.shops import EdgeCaseShop, write_shop


@pytest.fixture(scope="session")
def spark():
    """Create the shared session. It deliberately uses a non-UTC time zone, as no result may depend on that setting."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            using_settings(spark, {name: value})
        )


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory) -> str:
    return EdgeCaseShop(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))
