import decimal
import math
import os
import sys
import tempfile
from datetime import timezone

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shelfscope.session import build_session, checkpoint_root

    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shelfscope-", dir="/tmp")}
    s = build_session("local[8]", "shelfscope-tests", conf)
    checkpoint_root(s)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def as_bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def as_list(rows):
    return [tuple(norm(x) for x in r) for r in rows]
