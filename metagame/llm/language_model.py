"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Counts are made in Spark and stored as sorted arrays, which the scoring workers
map into memory. A word's number is its rank among the sorted word hashes, so a
pair of words is one exact 64-bit key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.hash_store import Store, keyed_rows, write_store
from metagame.llm.text_arrays import FOLDED_VALUES, Texts, span_hashes, text_slices, word_spans

#: The token that ends every text and stands before its first word.
END = np.int64(1)
#: Different words that the two halves of a pair's key can number.
MOST_WORDS = 1 << 31
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Model(NamedTuple):
    words: Store  # word hash: n
    pairs: Store  # word before and word, by number: n
    roles: Store  # word number: different words before it; words after it seen once, twice, more often
    n_tokens: int
    discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    n_pairs: int
    rest: float  # what the discounts leave for the uniform distribution


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and each text's number of tokens."""
    words = word_spans(texts)
    counts = np.diff(words.bounds) + 1
    out = np.full(counts.sum(), END)
    hashes = span_hashes(texts.data, words.starts, words.ends, FOLDED_VALUES).view(np.int64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts - 1)] = hashes
    return out, counts


def _pair_keys(numbers: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    before = np.append(end, numbers[:-1])
    before[np.cumsum(counts) - counts] = end
    return before << 32 | numbers


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and more, from the number of keys seen once to four times; halves where those are too few."""
    if not all(n):
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(r - (r + 1) * y * n[r] / n[r - 1], 0.0), float(r)) for r in (1, 2, 3))


def _frequencies(store: Store, column: str, spark) -> list[int]:
    def read(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({f"n{r}": [int((arrays[column] == r).sum())] for r in range(1, 5)})

    rows = store.scan(spark, read, "n1 long, n2 long, n3 long, n4 long")
    return [x or 0 for x in rows.agg(*(F.sum(f"n{r}") for r in range(1, 5))).first()]


def fit(docs: DataFrame, folder: str) -> Model:
    """Count the words and word pairs of docs(text) and write the model to `folder`.

    Words are separated by ASCII white space and lower-cased in ASCII. Null and
    empty texts consist of their end. All texts count in full, none is sampled
    and no pair is pruned. Without any text every token is unknown. More than
    `MOST_WORDS` different words are an error.
    """
    spark, docs = docs.sparkSession, docs.select("text")

    def word_keys(texts: Texts) -> dict[str, np.ndarray]:
        keys, n = np.unique(_tokens(texts)[0], return_counts=True)
        return {"key": keys, "n": n}

    words = write_store(keyed_rows(docs, word_keys, ("n",)), f"{folder}/words")

    if words.n_keys > MOST_WORDS:
        raise ValueError(f"{words.n_keys} different words; pairs can be numbered for {MOST_WORDS}")

    def pair_keys(texts: Texts) -> dict[str, np.ndarray]:
        hashes, counts = _tokens(texts)
        kinds, back = np.unique(hashes, return_inverse=True)
        numbers = words.find(kinds)[0]
        keys, n = np.unique(_pair_keys(numbers[back], counts, int(numbers[np.searchsorted(kinds, END)])), return_counts=True)
        return {"key": keys, "n": n}

    word_bits = words.n_keys.bit_length()
    pairs = write_store(keyed_rows(docs, pair_keys, ("n",)), f"{folder}/pairs", 32 + word_bits)

    def role_rows(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
        first, n = arrays["key"] >> 32, arrays["n"]
        second, before = np.unique(arrays["key"] & 0xFFFFFFFF, return_counts=True)
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        after = [np.add.reduceat(x.astype(np.int64), starts) for x in (n == 1, n == 2, n > 2)]
        none = [np.zeros(len(second), np.int64)] * 3
        columns = [np.concatenate(x) for x in ((second, first[starts]), (before, np.zeros(len(starts), np.int64)), *zip(none, after))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "before", "once", "twice", "more"])

    names = ("before", "once", "twice", "more")
    role_table = pairs.scan(spark, role_rows, ", ".join(f"{c} long" for c in ("key", *names)))
    roles = write_store(role_table, f"{folder}/roles", word_bits, names, least=0)

    n_tokens = words.scan(spark, lambda a: pa.RecordBatch.from_pydict({"n": [int(a["n"].sum(dtype=np.int64))]}), "n long").agg(F.sum("n")).first()[0] or 0
    seen = _frequencies(roles, "before", spark)
    word_discounts = _discounts(seen)
    d1, d2, d3 = word_discounts
    rest = d1 * seen[0] + d2 * seen[1] + d3 * (roles.n_keys - seen[0] - seen[1])
    return Model(words, pairs, roles, n_tokens, _discounts(_frequencies(pairs, "n", spark)), word_discounts, pairs.n_keys, rest / max(pairs.n_keys, 1))


def _discounted(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return n - np.array([0.0, *discounts])[np.minimum(n, 3)]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """For each row of docs(doc_id, text): log10 probabilities of its tokens, the end included.

    `score` is the model's. `base_score` is that of single words with one added
    to every count. `n_known` tokens occur in the training texts. Null and empty
    texts consist of their end; repeated rows each give a row; other columns are
    not read.
    """
    n_kinds = model.words.n_keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            hashes, counts = _tokens(texts)
            kinds, back = np.unique(hashes, return_inverse=True)
            number, n = model.words.find(kinds, "n")
            known = number >= 0
            roles = [np.zeros(len(kinds), np.int64) for _ in range(4)]
            for values, found in zip(roles, model.roles.find(number[known], "before", "once", "twice", "more")[1:]):
                values[known] = found
            before, *after = roles
            word = _discounted(before, model.word_discounts) / max(model.n_pairs, 1) + (model.rest if n_kinds else 1.0) / (n_kinds + 1)
            left = np.where(known, sum(d * x for d, x in zip(model.discounts, after)) / np.maximum(n, 1), 1.0)

            place = np.append(np.searchsorted(kinds, END), back[:-1])
            place[np.cumsum(counts) - counts] = np.searchsorted(kinds, END)
            both = known[place] & known[back]
            keys, at = np.unique(number[place[both]] << 32 | number[back[both]], return_inverse=True)
            pair = np.zeros(len(back))
            pair[both] = _discounted(model.pairs.find(keys, "n")[1], model.discounts)[at] / n[place[both]]

            starts = np.cumsum(counts) - counts
            base = np.log10((n + 1) / (model.n_tokens + n_kinds + 1))
            sums = [np.add.reduceat(x, starts) for x in (known[back].astype(np.int64), base[back], np.log10(pair + left[place] * word[back]))]
            yield pa.RecordBatch.from_arrays(
                [texts.rows["doc_id"].cast(pa.int64()), *map(pa.array, (counts, *sums))], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCORES)
