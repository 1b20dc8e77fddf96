import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

from townpulse.session import build_session, ship_package

# Keys made up for the tests; they protect nothing real.
TEST_HMAC_SECRET = "unit-test-hmac-7c2e91"
TEST_AES_KEY = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5p6"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("townpulse.work.dir", tempfile.mkdtemp(prefix="townpulse-tests-"))
    session.conf.set("townpulse.secret.hmac", TEST_HMAC_SECRET)
    session.conf.set("townpulse.secret.aes", TEST_AES_KEY)
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
