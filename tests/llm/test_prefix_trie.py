"""The trie of conversations against plain Python; all chat turns are made up for the tests."""

import hashlib
import random

from metagame.llm import prefix_trie


def expected(conversations):
    told = [(c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in conversations if c is not None]
    members = {}
    for c, turns in told:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((c, len(turns)))
    out = []
    for path, of in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c, n in of if n == len(path))))
        out.append((
            min(of)[0], len(path), min(members[path[:-1]])[0] if path else None, len(of),
            sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def frame(spark, conversations):
    rows = [(c, turns, 1, "x") for c, turns in conversations]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, shard long, path string")


def test_nodes_of_random_conversations_over_many_shards(spark):
    rng = random.Random(2)
    pick = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", None, ""]))
    conversations = [(rng.randint(0, 10**6), [pick() for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for _ in range(150)]
    conversations += [(i, [("user", "hello"), ("assistant", "yes?")]) for i in [*range(50, 120), *range(2000, 12000)]]
    conversations += [(7, None), (7, [("user", "hi")]), (7, [("user", "hi")]), (None, [("user", "hi")])]
    rng.shuffle(conversations)
    frames = frame(spark, conversations).repartition(5)
    assert sorted(map(tuple, prefix_trie.conversation_trie(frames).collect()), key=str) == expected(conversations)


def test_shards_are_cut_and_added_up(spark):
    turn = lambda text: {"digest": text.encode(), "n_bytes": len(text)}
    nodes = prefix_trie.shard_nodes(3, [{"conv_id": i, "turns": [turn("a"), turn("b" if i % 2 else "c")][: i + 1]} for i in range(4)])
    assert [(x["depth"], x["conv_id"], x["n"], x["size"], x["ends"]) for x in nodes] == [
        (0, 0, 4, 4, None), (1, 0, 4, 3, "0"), (2, 2, 1, 1, "2"), (2, 1, 2, 1, "1,3"),
    ]


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(frame(spark, [])).count() == 0
