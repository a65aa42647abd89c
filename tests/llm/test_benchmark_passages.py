"""Benchmark passages against a plain search for every phrase."""

import random
import re

import numpy as np
import pytest

from metagame.llm.benchmark_passages import find_benchmark, suffix_order
from metagame.session import scratch_folder
from tests.llm.rows import TEXTS, by_id, documents


def words(text):
    return [(m.start(), m.end(), re.sub("[A-Z]+", lambda x: x[0].lower(), m[0])) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))]


def plain(text, items, window):
    found, hit, named = [w for _, _, w in words(text)], set(), set()
    for name, item in items:
        item = [w for _, _, w in words(item)]
        size = min(len(item), window)
        phrases = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in phrases:
                hit |= set(range(i, i + size))
                named.add(name)
    return len(found), hit, named


def spans(text, hit):
    out, places = [], words(text)
    for i in sorted(hit):
        if i - 1 in hit:
            out[-1][1] = places[i][1]
        else:
            out.append([places[i][0], places[i][1]])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("window", [3, 13])
def test_every_occurrence_is_found(spark, window):
    rng = random.Random(window)
    prose = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(["The", "of", "é", "Zug", "x1", "and", "日本"], k=n))
    items = [("1", prose(40)), ("2", prose(15)), ("2", prose(14)), ("10", "of and"), ("11", None), ("12", " ,. "), (None, prose(20)), ("13", "the same text twice the same")]
    items.append(("14", items[0][1]))
    texts = [*TEXTS, "of", "OF and", *(prose(rng.randint(1, 60)) for _ in range(60))]
    texts += [f"{prose(5)} unseen {rng.choice(items)[1]} {prose(rng.randint(0, 400))}" for _ in range(60)] + ["of and " * 300] * 5
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts).withColumnRenamed("counts", "n_hit").repartition(3)
    rows = by_id(find_benchmark(docs, benchmark, scratch_folder(spark, "benchmark"), window))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, hit, named = plain(text, items, window)
        assert (rows[i]["n_words"], rows[i]["n_hit"], set(rows[i]["items"]), len(rows[i]["items"])) == (n, len(hit), named, len(named)), i
        assert [tuple(x) for x in rows[i]["spans"]] == spans(text, hit)
        assert rows[i]["contaminated"] == (bool(hit) and 20 * len(hit) >= n)
        assert (rows[i]["text"], rows[i]["source"]) == (text, f"s{i % 2}")


def test_empty_tables(spark):
    docs, none = documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert {x["n_hit"] for x in find_benchmark(docs, none, scratch_folder(spark, "benchmark")).collect()} == {0}
    assert find_benchmark(docs.limit(0), docs.selectExpr("doc_id item_id", "text"), scratch_folder(spark, "benchmark")).count() == 0


def test_suffixes_are_in_order():
    symbols = np.array([0, *np.random.default_rng(1).integers(0, 3, 300), *[1, 2] * 40, 0])
    unlike = [(0, i) if x == 0 else (x, 0) for i, x in enumerate(symbols.tolist())]
    assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: unlike[i:])
