"""Decoding rules: reasons for rejects, envelope fields, lengths, paths and grams."""

import json

import pytest

from conftest import envelope, messages
from tracelens.operators import flatten as fl
from tracelens.sources import messages as msg


def decoded(spark, docs):
    return {r.msg_offset: r for r in msg.decode_messages(messages(spark, docs)).collect()}


def test_reject_reasons_in_order(spark):
    deep = [[[[[[[[[1]]]]]]]]]  # nine containers
    docs = [
        None,
        '{"callStackId": "7", "swid": "s", "params": [1]',          # truncated
        '{"callStackId": "7"} x',                                     # trailing text
        '[1, 2]',                                                     # not an object
        '{"callStackId": "7", "swid": "s", "params": [{"a": 1, "a": 2}]}',
        '{"callStackId": "7", "callStackId": "8", "swid": "s", "params": [1',  # bad before repeat
        json.dumps({"swid": "s", "params": [1]}),
        json.dumps({"callStackId": None, "swid": "s", "params": [1]}),
        json.dumps({"callStackId": True, "swid": "s", "params": [1]}),
        json.dumps({"callStackId": "7", "swid": 5, "params": [1]}),
        json.dumps({"callStackId": "7", "swid": "s", "params": {"a": 1}}),
        json.dumps({"callStackId": "7", "swid": "s", "params": [deep]}),
        json.dumps({"callStackId": "7", "swid": "s", "params": [1], "result": deep,
                    "_returns": False}),
        b"\xff\xfe{}",
        '  {"callStackId": 12, "swid": "s", "params": [1.50]}\n',
    ]
    got = decoded(spark, docs)
    reasons = [got[i].reason for i in range(len(docs))]
    assert reasons == ["null_value", "bad_json", "bad_json", "bad_json", "repeated_key",
                       "bad_json", "no_call_stack", "no_call_stack", "no_call_stack", "no_swid",
                       "no_params", "too_deep", None, "bad_json", None]
    assert got[14].call_stack_id == "12"
    assert got[14].slots[0].value == "1.50"


def test_envelope_flags_and_copies(spark):
    doc = envelope([], result=4)
    doc.pop("_returns")
    doc["returns"] = True
    docs = [doc, doc]
    df = messages(spark, docs)
    df = df.unionByName(df)  # redelivered copies
    rows = msg.valid_invocations(msg.decode_messages(df)).collect()
    assert len(rows) == 2
    assert all(r.returns and r.n_params == 0 for r in rows)


def test_whole_lengths(spark):
    docs = [envelope(["ab", None, [1, 2], "aé", {"b": 1, "a": "x\n"}, 10.0])]
    got = {r.slot: r.whole_length for r in fl.slot_lengths(
        msg.valid_invocations(msg.decode_messages(messages(spark, docs)))).collect()}
    assert got == {"p0": 4, "p1": 4, "p2": 5, "p3": 4, "p4": 17, "p5": 4}


def test_paths_escape_and_aggregate(spark):
    docs = [envelope([{"a_b": 1, "a": {"b": 2}, "x/y": 1, "t~": 1, "[k": 1}, [[1], [2]]])]
    nodes = fl.flatten_payloads(msg.valid_invocations(msg.decode_messages(messages(spark, docs))))
    p0 = sorted(r.path for r in nodes.where("slot = 'p0'").collect())
    assert p0 == ["$", "$/a", "$/a/b", "$/a_b", "$/t~0", "$/x~1y", "$/~2k"]
    p1 = {r.path: r.agg_path for r in nodes.where("slot = 'p1'").collect()}
    assert p1 == {"$": "$", "$[0]": "$", "$[0][0]": "$", "$[1]": "$", "$[1][0]": "$"}


def test_grams_and_lengths_in_code_points(spark):
    docs = [envelope(["abcd", "aaaa", "a", "", "a\U0001F600"])]
    inv = msg.valid_invocations(msg.decode_messages(messages(spark, docs)))
    grams = {}
    for r in fl.explode_ngrams(inv).where("n = 3").collect():
        grams.setdefault(r.slot, set()).add(r.gram)
    assert grams == {"p0": {"abc", "bcd", "cd", "d"}, "p1": {"aaa", "aa", "a"}, "p2": {"a"},
                     "p4": {"a\U0001F600", "\U0001F600"}}
    lengths = {r.slot: r.x for r in fl.leaf_measures(inv).collect()}
    assert lengths["p4"] == 2.0 and lengths["p3"] == 0.0


@pytest.mark.parametrize("shape_case", [
    ([True], "none"), ([None], "composite"), (["s"], "string"), ([3], "number")])
def test_argument_shapes(spark, shape_case):
    params, shape = shape_case
    slots = fl.explode_slots(msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope(params)]))))
    assert slots.first().shape == shape
