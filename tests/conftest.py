import os

import pytest

from courtside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("courtside-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root):
    return f"{test_data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(test_data_root):
    return f"{test_data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(test_data_root):
    return f"{test_data_root}/odd"
