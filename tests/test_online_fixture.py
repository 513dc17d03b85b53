"""The online scorer reproduces a recorded two-invocation feature log."""

from types import SimpleNamespace

import pytest

from conftest import envelope, messages, write_tables
from tracelens.operators import online as on
from tracelens.operators.profile import fit
from tracelens.plans import online as plans
from tracelens.sources import messages as msg

ARGUMENTS = [{"items": [{"name": "aa", "qty": 1}, {"name": "bb", "qty": 2}, {"name": "cc", "qty": 3}]},
      {"items": [{"name": "dd", "qty": 2}, {"name": "ee", "qty": 4}, {"name": "ff", "qty": 6},
                 {"name": "gg", "qty": 8}]}]

EXPECTED = [
    {"exception": 0.0, "p0_max_number_variation": 1.224744871391589, "p0_length_variation": 0.5,
     "p0_min_if3": 0.3333333333333333, "p0_min_if1": 0.3333333333333333,
     "p0_max_string_length_variation": 0.5, "p0_path_min_f": 1.0},
    {"exception": 0.0, "p0_max_number_variation": 1.8534061896456462, "p0_length_variation": 1.0,
     "p0_min_if3": 0.14285714285714285, "p0_min_if1": 0.14285714285714285,
     "p0_max_string_length_variation": 0.5, "p0_path_min_f": 0.5},
]


@pytest.mark.parametrize("bucket_seconds", [60, 1])
def test_recorded_log(spark, bucket_seconds):
    inv = msg.valid_invocations(msg.decode_messages(messages(spark, [envelope([p]) for p in ARGUMENTS])))
    run = on.OnlineRun(inv, bucket_seconds=bucket_seconds)
    got = {r.msg_offset: r.features for r in on.score_online(run).collect()}
    for off, exp in enumerate(EXPECTED):
        assert got[off] == pytest.approx(exp, rel=1e-12), off


def test_statistics_are_written_before_they_are_joined(spark, capsys):
    inv = msg.valid_invocations(msg.decode_messages(messages(spark, [envelope([p]) for p in ARGUMENTS])))
    on.score_online(on.OnlineRun(inv)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Window" not in plan


def test_both_scorers_are_written_before_they_are_compared(spark, tmp_path, monkeypatch, capsys):
    folder = write_tables(spark, str(tmp_path), {
        "invocation_messages": messages(spark, [envelope([p]) for p in ARGUMENTS])})
    model = fit(msg.load_scorable(spark, folder))
    monkeypatch.setattr(plans, "FlatModelSource", lambda _: SimpleNamespace(
        load=lambda _: SimpleNamespace(model=model)))
    compared = plans.compare_scorers(spark, folder)
    compared.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "MapInArrow" not in plan
    assert {r.feature for r in compared.collect()} == set(EXPECTED[0])


def _run(spark, params_list, **kw):
    inv = msg.valid_invocations(msg.decode_messages(
        messages(spark, [envelope(p, **kw) for p in params_list])))
    return on.OnlineRun(inv)


def test_visits_count_containers(spark):
    run = _run(spark, [[["a", "b"]]])
    got = {r.path: r.visits for r in run.node_visits().collect()}
    assert got == {"$": 1, "$[0]": 2, "$[1]": 3}
    f = {r.n: r.score for r in run.min_ngram_frequency().collect()}
    assert f[1] == pytest.approx(1 / 3)


def test_unigram_frequency_keyed_by_n(spark):
    run = _run(spark, [["a"], ["b"], ["a"]])
    got = {r.msg_offset: r.score for r in run.min_ngram_frequency().where("n = 1").collect()}
    assert got == {0: 1.0, 1: 0.5, 2: pytest.approx(2 / 3)}


def test_number_variation(spark):
    got = {r.msg_offset: r.score for r in _run(spark, [[10], [20]]).number_variation().collect()}
    assert got == {0: 0.5, 1: pytest.approx(1.0)}


def test_smoothing_uses_earlier_unsmoothed_mean(spark):
    # made-up frequencies 1, 0.5, 1, 0.25 for one slot and n
    from pyspark.sql import functions as F
    rows = spark.createDataFrame(
        [("Invocations.x", 0, i, f"2026-03-02 00:0{i}:00", "s", "7", "p0", 1, "composite", f)
         for i, f in enumerate([1.0, 0.5, 1.0, 0.25])],
        "topic string, msg_partition int, msg_offset bigint, msg_ts string, swid string, "
        "call_stack_id string, slot string, n int, online_shape string, score double"
    ).withColumn("msg_ts", F.to_timestamp("msg_ts"))
    run = _run(spark, [[1]])
    got = [r.smoothed for r in run.smoothed_frequency(rows).orderBy("msg_offset").collect()]
    assert got == [1.0, 0.5, 0.75, 0.25]


def test_call_without_arguments_is_scored(spark):
    run = _run(spark, [[]], result=5, returns=True, _returnsNumber=True)
    rec = on.score_online(run).first()
    assert set(rec.features) == {"r_number_variation", "exception"}
