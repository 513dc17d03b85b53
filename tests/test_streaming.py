"""Streaming jobs: split input, restarts and replays give the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import envelope, messages
from tracelens.operators import profile as pr
from tracelens.operators import snapshot as sn
from tracelens.sources import messages as msg
from tracelens.sources.model_store import ModelStore, to_long

PAYLOADS = [{"n": i, "s": "ab" * (i % 4)} for i in range(12)]


@pytest.fixture()
def source(spark):
    """Message files split in three, with a redelivered copy in a later file."""
    folder = tempfile.mkdtemp(prefix="tracelens-stream-src-")
    docs = [envelope([p]) for p in PAYLOADS] + ['{"callStackId": 1']  # made-up bad message
    df = messages(spark, docs)
    parts = [df.where(F.col("msg_offset") < 5), df.where(F.col("msg_offset").between(5, 9)),
             df.where(F.col("msg_offset") >= 10).unionByName(df.where(F.col("msg_offset") == 3))]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"part{i}", src[0]), os.path.join(folder, f"m{i}.parquet"))
    return folder, df


def test_replayed_batch_keeps_model(spark):
    out = tempfile.mkdtemp(prefix="tracelens-store-")
    store = ModelStore(out)
    inv = msg.scorable(msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([p]) for p in PAYLOADS]))))
    model = pr.fit(inv, min_freq_sums=sn.min_freq_sums(sn.score_slots(inv, store.load(spark).model)))
    store.save(spark, model, 1, batch_id=0)
    assert store.committed_batch(spark, 0) == 1
    assert store.load(spark, before_batch=0).version is None
    assert to_long(store.load(spark).model).count() == to_long(model).count()
