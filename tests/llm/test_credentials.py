"""Credential search against plain Python; all credentials are made up for the tests."""

import random
import re

from metagame.llm import credentials
from metagame.llm.credentials import KINDS, NEEDED, PARTS
from tests.llm.rows import TEXTS, by_id, documents

PIECES = [
    "password = ", "Token: ", 'api_key="', "secret=", "hunter2", "user: ", "login=anna.b ", "é日本 ", "\n", " ", "plain words here ",
    "AKIA" + "A1B2C3D4E5F6G7H8", "AKIASHORT ", "0123456789abcdef" * 2, "https://db.example.org/x ", "host=db1 ", "Zk3" * 9, "a" * 30, '"', "x" * 90 + " ",
]


def expected(text, reach):
    text = text or ""
    certain = [(m.start(), 0, m.end()) for m in re.finditer(credentials.ASSIGN, text, re.A) if len(m[1]) >= 12]
    certain += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    certain += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    weak = []
    union = "|".join(f"(?P<p{i}>{p})" for i, p in enumerate((credentials.ASSIGN, credentials.NAMED, credentials.ADDRESS, credentials.ACCESS, credentials.RUN)))
    for m in re.finditer(union, text, re.A):
        kind = {"p0": "secret", "p1": "identifier", "p2": "endpoint", "p4": "secret"}.get(next(k for k, v in m.groupdict().items() if v is not None))
        if m["p0"]:
            kind = kind if len(m[2]) < 12 else None
        if m["p4"]:
            kind = kind if len(m[0]) <= 200 and all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]")) else None
        if kind:
            weak.append((m.start(), KINDS.index(kind), m.end()))
    parts = [(s, PARTS[KINDS[k]]) for s, k, _ in certain + weak]
    linked = [
        (s, k, e) for s, k, e in weak
        if all(any(p == need and s - reach <= at <= e + reach for at, p in parts) for need in NEEDED[KINDS[k]])
    ]
    return sorted(certain), sorted(linked)


def test_spans_of_odd_and_random_texts(spark):
    rng = random.Random(3)
    texts = [*TEXTS, *("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40))) for _ in range(150)), "".join(rng.choice(PIECES) for _ in range(4000))]
    for reach in (40, 300):
        rows = by_id(credentials.find_credentials(documents(spark, texts), reach))
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            certain, linked = expected(text, reach)
            assert [tuple(x) for x in rows[i]["certain"]] == certain, repr(text)
            assert [tuple(x) for x in rows[i]["linked"]] == linked, repr(text)


def test_weak_parts_count_only_together(spark):
    far = " and so on" * 60
    texts = ["password: hunter2", "user: anna", "user: anna\npassword: hunter2", "user: anna" + far + "password: hunter2", "https://db.example.org user=anna password=hunter2"]
    docs = documents(spark, texts)
    rows = by_id(credentials.find_credentials(docs.union(docs)))
    assert [len(rows[i]["linked"]) for i in range(5)] == [0, 0, 2, 0, 3]
    assert credentials.find_credentials(docs.union(docs)).count() == 10
    assert credentials.find_credentials(docs.limit(0)).count() == 0


def test_spans_as_text(spark):
    row = spark.sql("select array(named_struct('start', 3, 'kind', 0, 'end', 9), named_struct('start', 3, 'kind', 2, 'end', 7)) as x").select(credentials.listed(credentials.F.col("x")).alias("x")).first()
    assert row.x == "assign:3:9,hex:3:7"
