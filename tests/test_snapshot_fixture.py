"""The snapshot scorer on a hand-checked model (four learned values, three scored)."""

import pytest
from pyspark.sql import functions as F

from conftest import envelope, messages
from tracelens.operators import profile as pr
from tracelens.operators import snapshot as sn
from tracelens.sources import messages as msg

LEARN = [{"n": 10, "s": "abc"}, {"n": 20, "s": "abd"}, {"n": 30, "s": "abcd"},
         {"n": 40, "s": "ab", "t": [7, 7]}]
SCORE = [{"n": 25, "s": "abc"}, {"n": 1000, "s": "a' OR 1=1"}, {"n": 25, "t": [7, 7, 8]}]


@pytest.fixture(scope="module")
def learned(spark):
    inv = msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([p]) for p in LEARN])))
    return pr.fit(msg.scorable(inv))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_model_tables(learned):
    assert rows(learned.contexts, "cnt") == [(4,)]
    assert rows(learned.paths, "path", "cnt") == [("$/n", 4), ("$/s", 4), ("$/t[0]", 1),
                                                 ("$/t[1]", 1)]
    assert rows(learned.agg_paths, "agg_path", "cnt") == [("$/n", 4), ("$/s", 4), ("$/t", 1)]
    uni = rows(learned.ngrams.where("n = 1"), "gram", "cnt")
    assert uni == [("a", 4), ("b", 4), ("c", 2), ("d", 2)]
    tri = dict(rows(learned.ngrams.where("n = 3"), "gram", "cnt"))
    assert tri == {"abc": 2, "d": 2, "ab": 1, "abd": 1, "b": 1, "bc": 1, "bcd": 1, "bd": 1,
                   "c": 1, "cd": 1}
    mom = {(r.measure, r.agg_path): (r.cnt, r.mean, r.m2) for r in learned.moments.collect()}
    assert mom[("number", "$/n")] == (4, 25.0, 500.0)
    assert mom[("number", "$/t")] == (1, 7.0, 0.0)
    assert mom[("string_length", "$/s")] == (4, 3.0, 2.0)
    assert mom[("whole_length", "$")] == (4, 20.5, 57.0)
    assert rows(learned.min_freq_sums, "n", "total") == [(1, 4.0), (3, 4.0)]


def test_scores(spark, learned):
    inv = msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([p]) for p in SCORE])))
    got = {r.msg_offset: r for r in sn.score_slots(msg.scorable(inv), learned).collect()}
    expected = {
        0: (0.662266, 1.0, 0.5, 0.25, 0.5, 0.5),
        1: (1.456986, 1.0, 0.0, 0.0, 8.485281, 87.206651),
        2: (0.132453, 0.0, 1.0, 1.0, 0.5, 1000000.0),
    }
    for off, exp in expected.items():
        r = got[off]
        vals = (r.whole_length_variation, r.path_min_frequency, r.min_if1, r.min_if3,
                r.max_string_length_variation, r.max_number_variation)
        assert vals == pytest.approx(exp, abs=1e-6), off


def test_number_variation_examples(spark):
    # model of 10 and 20 scores 20 as 0.5 and 25 as 2.0
    learn = msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([10]), envelope([20])])))
    model = pr.fit(msg.scorable(learn))
    inv = msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([20]), envelope([25])])))
    got = {r.msg_offset: r.max_number_variation
           for r in sn.score_slots(msg.scorable(inv), model).collect()}
    assert got == {0: 0.5, 1: pytest.approx(2.0)}


def test_smoothing_caps_count(spark, learned):
    scores = sn.score_slots(msg.scorable(msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope([{"n": 25, "s": "abc"}])])))), learned)
    sums = learned.min_freq_sums.withColumn("total", F.lit(1.5))
    model = pr.BatchModel(learned.contexts, learned.paths, learned.agg_paths, learned.ngrams,
                          learned.moments, sums)
    r = sn.smoothed(scores, model).first()
    # winning count 2 is capped at floor(1.5) = 1 over path count 4
    assert r.min_if1 == 0.5 and r.smooth_if1 == 0.25


def test_records_follow_shapes(spark, learned):
    docs = [envelope([True]), envelope([None]), envelope(["x"], result=True, returns=True),
            envelope([5], result="s", returns=True, _returnsString=True)]
    inv = msg.scorable(msg.valid_invocations(msg.decode_messages(messages(spark, docs))))
    recs = {r.msg_offset: r for r in sn.score_snapshot(inv, learned).collect()}
    assert recs[0].features == {}
    assert sorted(recs[1].features) == sorted(
        f"p0_{s}" for s in ("length_variation", "path_min_f", "min_if1", "min_if3",
                            "max_string_length_variation", "max_number_variation"))
    assert len(recs[2].features) == 3 + 6
    assert set(recs[3].features) == {"p0_number_variation", "r_min_if1", "r_min_if3",
                                     "r_length_variation"}
