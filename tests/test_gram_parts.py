"""Gram scores don't depend on how a path's texts are dealt into parts."""

import pytest

from conftest import envelope, messages
from tracelens.operators import online as on
from tracelens.operators import profile as pr
from tracelens.operators import snapshot as sn
from tracelens.sources import messages as msg

TEXTS = ["abcd", "abce", "b", "abcd", "bcd", "abcd"]


@pytest.fixture
def invocations(spark):
    return msg.valid_invocations(msg.decode_messages(messages(spark, [envelope([t]) for t in TEXTS])))


def _grams(text, n):
    return {text[i:i + n] for i in range(len(text))}


def test_running_counts_pass_from_part_to_part(invocations, monkeypatch):
    monkeypatch.setattr(on, "PART_VISITS", 2)
    got = {(r.msg_offset, r.n): r.score for r in on.OnlineRun(invocations).min_ngram_frequency().collect()}
    for n in (1, 3):
        for i, text in enumerate(TEXTS):
            least = min(sum(gram in _grams(t, n) for t in TEXTS[:i + 1]) for gram in _grams(text, n))
            assert got[i, n] == pytest.approx(least / (i + 1))


def test_every_part_knows_the_stored_grams(invocations, monkeypatch):
    monkeypatch.setattr(sn, "PART_TEXTS", 1)
    model = pr.fit(invocations.where("msg_offset < 3"))
    got = {r.msg_offset: (r.min_if1, r.min_if3) for r in sn.score_slots(invocations, model).collect()}
    for i, text in enumerate(TEXTS):
        expected = []
        for n in (1, 3):
            least = min(sum(gram in _grams(t, n) for t in TEXTS[:3]) for gram in _grams(text, n))
            expected.append(least / 3)
        assert got[i] == pytest.approx(tuple(expected))


def test_model_grams_are_not_rows_before_they_are_counted(invocations):
    counts = pr.ngram_counts(pr.facts_from_invocations(invocations))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan
    got = {(r.n, r.gram): r.cnt for r in counts.collect()}
    assert got == {(n, gram): sum(gram in _grams(t, n) for t in TEXTS) for n in (1, 3)
                   for text in TEXTS for gram in _grams(text, n)}
