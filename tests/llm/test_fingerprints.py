"""Fingerprints of texts that are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tracelens.llm.fingerprints import fingerprint, fingerprints, likeness, phrases


def made_up(rng, words):
    return " ".join("".join(rng.choice("abcdeéo日𝄞") for _ in range(rng.randrange(1, 9))) for _ in range(words))


def alike(left, right):
    return sum(left[i:i + 4] == right[i:i + 4] for i in range(0, 256, 4)) / 64


def test_equal_passages_get_equal_names_at_any_offset():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 30, 3000).astype(np.uint32)
    inside = []
    for before in (0, 1, 7, 500):
        names = np.concatenate([rng.integers(0, 30, before).astype(np.uint32), passage, rng.integers(0, 30, 90).astype(np.uint32)])
        first = np.array([0])
        for _ in range(3):
            names, first = phrases(names, first)
        inside.append(set(names.tolist()))
    assert len(set.intersection(*inside)) > 0.8 * min(map(len, inside))


def test_fingerprints_do_not_depend_on_neighbours():
    rng = random.Random(3)
    texts = [None, "", "a", "aa", "a" * 5000, "ab" * 3000, " ", "𝄞"] + [made_up(rng, rng.randrange(1, 300)) for _ in range(200)]
    texts += [made_up(rng, 60_000), texts[9]]
    together = fingerprints(texts)
    assert together == [fingerprints([t])[0] for t in texts]
    assert together[0] == together[1] and len(set(together)) == len(texts) - 2
    assert all(len(f) == 256 for f in together)


def test_likeness_follows_shared_text(spark):
    rng = random.Random(4)
    base = [made_up(rng, 300) for _ in range(40)]
    rows = []
    for i, text in enumerate(base):
        other, cut = base[i - 1], len(text) // 3
        rows.append((text, other[:77] + text, text[:-cut] + other[:cut], other, None))
    table = spark.createDataFrame(rows, "text string, moved string, edited string, other string, none string")
    near = [likeness(fingerprint("text"), fingerprint(c)).alias(c) for c in ("text", "moved", "edited", "other", "none")]
    found = table.select(*near).agg(*[F.avg(c) for c in ("text", "moved", "edited", "other", "none")]).first()
    assert found[0] == 1 and found[1] > 0.8 and 0.4 < found[2] < 0.6 and found[3] < 0.05 and found[4] == 0
    assert table.where("false").select(fingerprint("text")).count() == 0
