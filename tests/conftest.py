import pytest

from docstream.session import build_session
from tests.compare import data_dir, duck


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest scale of the shared test tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_small(small):
    return duck(small)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)
