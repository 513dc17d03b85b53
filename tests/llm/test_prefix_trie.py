"""The prefix trie against plain recomputation. All conversations are made up for the tests."""

import random
from hashlib import sha256

from tracelens.llm.prefix_trie import prefix_trie

DDL = "conv_id long, turn int, role string, text string, depth string, k0 int"


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[:-1] == o for x in members)]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(x) == len(node) + 1 for x in below), len(leaves),
                    sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_trie_matches_plain_recomputation(spark):
    rng = random.Random(8)
    turns = [("user", "a"), ("assistant", "é日"), ("user", ""), ("", "ab"), ("a", "b")]
    conversations = {i * 700: [rng.choice(turns) for _ in range(rng.randrange(1, 7))] for i in range(150)}
    conversations |= {5: [turns[0]] * 2500, 6: [turns[0]] * 1300 + [turns[1]], 7: []}
    conversations |= {i: conversations[700] for i in range(20000, 20300)}
    # Turn numbers have gaps; the first turn of some has none.
    rows = [(c, None if k == 0 and c % 3 else 3 * k, role or None, text or None, "x", 1)
            for c, found in conversations.items() for k, (role, text) in enumerate(found)]
    rows.append((None, 1, "user", "of nobody", "x", 1))
    rng.shuffle(rows)
    short = {c: t for c, t in conversations.items() if len(t) < 100}
    ids = spark.createDataFrame([(c,) for c in short], "conv_id long")
    table = spark.createDataFrame(rows, DDL)
    assert found(prefix_trie(table.where("coalesce(conv_id, 0) not in (5, 6)"), ids)) == plain_trie(short)
    long = found(prefix_trie(table.where("conv_id in (5, 6)")))
    assert len(long) == 2502 and long[0][:7] == (5, 0, None, 2, 1, 2, 1300)
    assert [r[:7] for r in long if r[0] == 6] == [(6, 1301, 5, 1, 0, 1, 0)]


def test_repeated_turns_and_no_conversations(spark):
    twice = spark.createDataFrame([(1, 1, "user", "a", "", 0)] * 2 + [(2, 1, "user", "a", "", 0)], DDL)
    assert found(prefix_trie(twice)) == plain_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_trie(twice.where("false"), twice.where("false").select("conv_id")).count() == 0
