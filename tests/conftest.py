import json
import os
import sys
import tempfile
from datetime import datetime, timedelta

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from tracelens.session import build_session  # noqa: E402

MESSAGES_DDL = ("topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, "
                "msg_key string, value binary")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", shuffle_partitions=4, app_name="tracelens-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracelens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def envelope(params, result=None, returns=False, csid="7", swid="shop", **extra):
    """A made-up invocation envelope for tests."""
    doc = {"callStackId": csid, "swid": swid, "threadTag": "t1",
           "fullyQualifiedMethodName": "public int shop.Cart.add(Item)",
           "params": params, "numberOfParams": len(params), "exception": False,
           "_returns": returns, "_returnsString": False, "_returnsNumber": False}
    if result is not None:
        doc["result"] = result
    doc.update(extra)
    return doc


def messages(spark, docs, start=datetime(2026, 3, 2, 0, 0, 0), step_seconds=60,
             topic="Invocations.shop"):
    """A message table from envelopes (dicts, raw text or None), in order."""
    rows = []
    for i, doc in enumerate(docs):
        if doc is None:
            value = None
        elif isinstance(doc, (bytes, bytearray)):
            value = bytes(doc)
        elif isinstance(doc, str):
            value = doc.encode("utf-8")
        else:
            value = json.dumps(doc).encode("utf-8")
        rows.append((topic, 0, i, start + timedelta(seconds=step_seconds * i), None, value))
    return spark.createDataFrame(rows, MESSAGES_DDL)


def write_tables(spark, folder, tables):
    """Write {name: DataFrame} as <folder>/<name>.parquet."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
