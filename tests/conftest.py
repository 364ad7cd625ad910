import os
from collections import Counter
from pathlib import Path

import pytest

from dealscan.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="dealscan-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


def as_bag(rows, cols):
    def norm(v):
        return tuple(v) if isinstance(v, list) else v
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)
