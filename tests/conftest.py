import os

import pytest

from chanscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
