import numpy as np
import pytest

from tracelens.llm import jaccard_join
from tracelens.llm.jaccard_join import parities, runs


def _runs(values, percent):
    return set(runs(np.sort(np.fromiter(values, np.uint64)), percent).tolist())


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_share_a_run(percent):
    draw = np.random.default_rng(5)
    for size in [*range(1, 60), 200, 500]:
        for _ in range(20):
            one = draw.integers(1, 1 << 62, size)
            common = one[:-(-percent * size // 100)]
            spare = 100 * len(common) // percent - size
            other = np.concatenate([common, draw.integers(1, 1 << 62, draw.integers(0, spare + 1))])
            assert _runs(one, percent) & _runs(other, percent)


def test_sets_with_scattered_common_shingles_share_no_run():
    one = {10 * i for i in range(1, 201)}
    other = {10 * i + (i % 10 > 0) for i in range(1, 201)}
    assert len(one & other) == 20
    assert not _runs(one, 80) & _runs(other, 80)


def test_parities_differ_at_most_as_often_as_the_sets():
    draw = np.random.default_rng(5)
    for size in (1, 10, 200):
        one, other = (draw.integers(1, 1 << 62, size).astype(np.uint64) for _ in range(2))
        other[:size // 2] = one[:size // 2]
        unlike = sum(int(v).bit_count() for v in (parities(one) ^ parities(other)).view(np.uint64))
        assert 0 < unlike <= 2 * (size - size // 2)


def test_edited_copies_that_do_not_link_make_few_pairs(spark, monkeypatch):
    """Made-up copies of one text, each with four words of its own: no two are nine tenths alike."""
    draw, rows, compared = np.random.default_rng(5), [], []
    for i in range(200):
        text = [f"w{j}" for j in range(150)]
        for at in draw.choice(150, 4, replace=False):
            text[at] = f"own{i}x{at}"
        rows.append((i, " ".join(text)))
    possible = jaccard_join._possible

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return possible(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_possible", counted)
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == len(rows)
    assert sum(compared) < len(rows)
