"""Language model and passage removal against plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from metagame.llm import language_model, repeated_passages
from metagame.session import scratch_folder
from tests.llm.rows import TEXTS, by_id, documents


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def discounts(counts):
    n = [sum(c == r for c in counts) for r in range(1, 5)]
    if not all(n):
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(r - (r + 1) * y * n[r] / n[r - 1], 0), r) for r in (1, 2, 3))


class PlainModel:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in tokens(t))
        self.pairs = Counter(p for t in texts for p in zip([None, *tokens(t)], tokens(t)))
        self.before = Counter(b for _, b in self.pairs)
        self.d, self.e = discounts(self.pairs.values()), discounts(self.before.values())

    def word(self, w):
        cut = lambda n: self.e[min(n, 3) - 1]
        rest = sum(map(cut, self.before.values())) / len(self.pairs)
        n = self.before.get(w, 0)
        return (n - cut(n) if n else 0) / len(self.pairs) + rest / (len(self.words) + 1)

    def pair(self, a, b):
        if a not in self.words:
            return self.word(b)
        cut = lambda n: self.d[min(n, 3) - 1]
        left = sum(cut(n) for (x, _), n in self.pairs.items() if x == a) / self.words[a]
        n = self.pairs.get((a, b), 0)
        return (n - cut(n) if n else 0) / self.words[a] + left * self.word(b)


def prose(n, seed=1):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    return [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("train", [[*TEXTS, *prose(80)], TEXTS[:4]])
def test_scores_equal_the_plain_model(spark, train):
    texts = [*TEXTS, *prose(30, seed=2), "W1 w2 never-seen w3"]
    model = language_model.fit(documents(spark, train).repartition(3), scratch_folder(spark, "model"))
    rows, plain = by_id(language_model.score(documents(spark, texts), model)), PlainModel(train)
    total = sum(plain.words.values())
    assert model.n_tokens == total and len(rows) == len(texts)
    assert sum(plain.pair(None, w) for w in plain.words) + plain.pair(None, "never-seen") == pytest.approx(1)
    for i, text in enumerate(texts):
        found = tokens(text)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(found), sum(w in plain.words for w in found))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((plain.words[w] + 1) / (total + len(plain.words) + 1)) for w in found))
        assert rows[i]["score"] == pytest.approx(sum(math.log10(plain.pair(a, b)) for a, b in zip([None, *found], found)))


def test_no_training_text(spark):
    model = language_model.fit(documents(spark).limit(0), scratch_folder(spark, "model"))
    row = by_id(language_model.score(documents(spark, ["a b"]), model))[0]
    assert (row["n_tokens"], row["n_known"], row["score"], row["base_score"]) == (3, 0, 0.0, 0.0)


def without_repeats(texts, window):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        out.append((len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return out


@pytest.mark.parametrize("window", [4, 20])
def test_every_repeated_run_but_the_first_goes(spark, window):
    rng = random.Random(window)
    shared = prose(12, seed=4)
    texts = [*TEXTS, "ab " * 90, *prose(60), *prose(3)]
    texts += ["\n".join(rng.choices(shared, k=rng.randint(1, 5))) + f" {i}" for i in range(60)] + TEXTS
    docs = documents(spark, texts).repartition(5)
    rows = by_id(repeated_passages.remove_repeats(docs, scratch_folder(spark, "passages"), window))
    expected = without_repeats(texts, window)
    assert sum(n for _, n, _ in expected) > 500
    for i, (n_words, n_removed, kept) in enumerate(expected):
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (n_words, n_removed), i
        assert re.findall(r"[^\x20\x09-\x0D]+", rows[i]["text"] or "") == kept
        assert n_removed or rows[i]["text"] == texts[i]
    assert repeated_passages.remove_repeats(docs.limit(0), scratch_folder(spark, "passages")).count() == 0
