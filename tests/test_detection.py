"""Explanations, anomaly scores, spreading texts, recovery and logs on hand-checked calls made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import MESSAGES_DDL, envelope, messages
from tracelens.operators import profile as pr
from tracelens.plans import online
from tracelens.sources import messages as msg
from tracelens.sources.model_store import ModelStore

LEARN = [{"n": 10, "s": "abc"}, {"n": 20, "s": "abd"}, {"n": 30, "s": "abcd"}, {"n": 40, "s": "ab", "t": [7, 7]}]


def calls(spark, docs):
    return msg.scorable(msg.valid_invocations(msg.decode_messages(messages(spark, docs))))


@pytest.fixture(scope="module")
def learned(spark):
    return pr.fit(calls(spark, [envelope([p]) for p in LEARN]))


def test_missing_identity_comes_from_the_broker_record(spark):
    def doc(**changed):
        return json.dumps({k: v for k, v in {**envelope([1]), **changed}.items() if v != "gone"}).encode()

    deep = [[[[[[[[[1]]]]]]]]]
    values = [(doc(), "k"), (doc(callStackId="gone"), "k "), (doc(callStackId=None, swid=None), ""), (doc(swid="gone"), None),
              (doc(callStackId="gone"), None), (doc(callStackId=True), "k"), (doc(swid=5), "k"),
              (doc(callStackId=None, params="gone"), "k"), (doc(callStackId=None, params=[deep]), "k"), (b"{", "k"), (None, "k")]
    rows = [("Invocations.a.b", 0, i, datetime(2026, 3, 2), key, value) for i, (value, key) in enumerate(values)]
    recovered, rejected = msg.recover_rejected(spark.createDataFrame(rows + rows[:3], MESSAGES_DDL))
    assert sorted((r.msg_offset, r.call_stack_id, r.swid, r.repaired) for r in recovered.collect()) == [
        (1, "k ", "shop", "call_stack_id"), (2, "", "a.b", "both"), (3, "7", "a.b", "swid")]
    assert sorted((r.msg_offset, r.reason) for r in rejected.collect()) == [
        (4, "no_call_stack"), (5, "no_call_stack"), (6, "no_swid"), (7, "no_params"), (8, "too_deep"),
        (9, "bad_json"), (10, "null_value")]


def write_messages(spark, folder, docs, **how):
    messages(spark, docs, **how).write.parquet(f"{folder}/invocation_messages.parquet")
    return str(folder)


def test_drift_counts_calls_with_rare_paths(spark, tmp_path):
    docs = [envelope([{"a": 1}]), envelope([{"a": 1}]), envelope([{"a": 1, "b": 1}]), envelope(["text"]), envelope([])]
    found = online.online_context_drift(spark, write_messages(spark, tmp_path, docs, step_seconds=8 * 3600)).orderBy("day").collect()
    # The third call's new path scores 1/3; the last two fall on the next day.
    assert [(str(r.day), r.invocations, r.rare, r.share) for r in found] == [
        ("2026-03-02", 3, 1, pytest.approx(1 / 3)), ("2026-03-03", 2, 0, 0.0)]


def test_a_stopped_write_leaves_the_last_model(spark, learned, tmp_path):
    store = ModelStore(str(tmp_path))
    store.save(spark, learned, 1)
    broken = pr.BatchModel(**{**vars(learned), "ngrams": learned.ngrams.withColumn("cnt", F.raise_error(F.lit("stopped")))})
    with pytest.raises(Exception, match="stopped"):
        store.save(spark, broken, 2)
    loaded = store.load(spark)
    assert loaded.version == 1 and loaded.model.contexts.collect()[0].cnt == 4
    store.save(spark, learned, 2)
    assert store.load(spark).version == 2
