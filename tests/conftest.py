import os

import pytest

from sendlane.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="4", shuffle_partitions=8, app="sendlane-tests")
    yield session


@pytest.fixture(scope="session")
def flaky():
    """Make transports that fail a share of attempts, chosen by the message and attempt, and answer the rest with 200."""

    def transport(share=0.3, status=503, error="unavailable"):
        def answer(request):
            import zlib

            draw = zlib.crc32(f"{request['message_id']}|{request['attempt']}".encode()) / 2**32
            return (status, error) if draw < share else (200, None)

        return answer

    return transport


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
