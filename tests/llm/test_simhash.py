"""SimHash groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from metagame.llm import components, simhash
from tests.llm.rows import TEXTS, by_id, documents


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) > 2 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near_values(rng, n):
    """Values in clusters, some of them a few bits apart."""
    out = []
    while len(out) < n:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 30])):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            out.append(value)
    return np.array(out[:n], np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_count_as_plain_comparison(radius):
    left, right = near_values(random.Random(radius), 70), near_values(random.Random(radius), 131)
    plain = np.array([[(int(a) ^ int(b)).bit_count() <= radius for b in right] for a in left])
    assert (simhash.close_pairs(left, right, radius) == plain).all()
    assert plain.any()


@pytest.mark.parametrize("block", [4, 1024])
def test_links_connect_as_all_pairs_do(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    values = near_values(random.Random(7), 600).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in simhash.links(prints).collect()]
    pairs = [(a, b) for a in values for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups(found, values) == groups(pairs, values)


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [*TEXTS, base, base + " end", base.upper(), "other words here", "Other  words\nhere"]
    rows = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = [fingerprint(t) for t in texts]
    expected = groups([(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2], range(len(texts)))
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in rows.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    assert simhash.near_duplicates(documents(spark).limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 900)] + [(1000, 1000), (1001, None)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    rng.shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    linked = [e for e in edges if None not in e and e[0] != e[1]]
    nodes = {n for e in linked for n in e}
    assert sorted(map(tuple, found.collect())) == sorted(groups(linked, nodes).items())
