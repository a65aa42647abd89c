"""Collocation mining against plain Python."""

import random
import re
from collections import Counter

import pytest

from metagame.llm import collocations
from tests.llm.rows import TEXTS


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected(rows, min_count, top, longest=4):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            told = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(told)
            counts.update((lang, *told[i : i + n]) for n in range(1, longest + 1) for i in range(len(told) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    hidden = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and 100 * a >= 80 * counts[(p[0], *p[i:j])]}
    out = {}
    for p, a in found.items():
        if p not in hidden:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted(
        (lang, i, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, phrases in out.items() for i, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)
    )


def random_rows(seed, n):
    rng = random.Random(seed)
    names = ["a", "b", "C", "é", "New York", "of the  end", "x", "y\t", "in spite of it", "Z"]
    weights = [9, 7, 5, 4, 3, 2, 2, 1, 2, 1]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", ". ", "\n", ", "]) for w in rng.choices(names, weights, k=rng.randint(0, 60)))
    return [(text(), rng.choice(["en", "en", "de", None])) for _ in range(n)]


@pytest.mark.parametrize("sample", [0.0, 0.1, 1.0])
def test_phrases_whatever_the_sample_was(spark, sample):
    rows = random_rows(4, 300) + [(t, "en") for t in TEXTS] + [("one phrase told again and again " * 400, "fr")] * 2
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, name string").repartition(6)
    found = collocations.collocations(docs, min_count=12, top=40, sample=sample)
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 40)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("", "en")], docs.schema)).count() == 0
