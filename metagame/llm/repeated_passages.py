"""Removal of passages that occurred earlier in the corpus.

First, short phrases are picked from every window of words by their own
content, so equal windows pick the same phrase, and those that recur are kept.
Then each task compiles the recurring phrases of its texts into Aho-Corasick
automata, streams the texts through them to locate every occurrence, and the
windows around those are compared across the corpus for the earliest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from metagame.llm.hash_store import Store, keyed_rows, write_store
from metagame.llm.text_arrays import Texts, Words, span_hashes, text_slices, window_hashes, word_spans

#: Words of a phrase, at most the words of a window.
PHRASE = 6


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    step = 1
    while 2 * step <= width:
        x, step = np.minimum(x[:-step], x[step:]), 2 * step
    return np.minimum(x[: len(x) - width + step], x[width - step :]) if step < width else x


class _Shard:
    """Hashes of a slice's words, phrases and windows, and which of them lie within one text."""

    def __init__(self, texts: Texts, window: int):
        self.words: Words = word_spans(texts)
        self.window, self.phrase = window, min(PHRASE, window)
        self.hashes = span_hashes(texts.data, self.words.starts, self.words.ends)
        self.text_of = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(self.words.bounds))
        self.phrases = window_hashes(self.hashes, self.phrase).view(np.int64)
        self.whole_phrase = self._within(self.phrase)
        self.whole_window = self._within(window)

    def _within(self, n: int) -> np.ndarray:
        return self.text_of[n - 1 :] == self.text_of[: max(len(self.text_of) - n + 1, 0)]

    def picked(self) -> np.ndarray:
        """The phrases picked from the windows: of each the one with the smallest hash."""
        if not self.whole_window.any():
            return np.zeros(0, np.int64)
        return np.unique(_lowest(self.phrases, self.window - self.phrase + 1)[self.whole_window])

    def recurring_windows(self, recurring: Store) -> np.ndarray:
        """Starts of the windows that hold a recurring phrase, located by an automaton.

        A word is two letters, the digits of its number: the automaton looks
        through a state's next letters one by one, so few of them make it fast.
        """
        picked = self.picked()
        picked = picked[recurring.find(picked)[0] >= 0]
        if not len(picked):
            return np.zeros(0, np.int64)
        kinds, first = np.unique(np.where(self.whole_phrase, self.phrases, picked[0]), return_index=True)
        at = first[np.searchsorted(kinds, picked)]
        at = np.where(self.phrases[at] == picked, at, np.flatnonzero(self.phrases == picked[0])[0])
        used = np.unique(self.hashes[(at[:, None] + np.arange(self.phrase)).ravel()])
        number = np.searchsorted(used, self.hashes)
        number[number == len(used)] = 0
        base = int(len(used) ** 0.5) + 1
        pair = np.stack([number // base + 2, number % base + base + 2], axis=1)
        pair[used[number] != self.hashes] = 1
        text = pair.astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in at.tolist():
            automaton.add_word(text[2 * i : 2 * (i + self.phrase)], 1)
        automaton.make_automaton()
        found = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) // 2 - self.phrase + 1
        found = found[self.whole_phrase[found]]
        near = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(found - self.window + self.phrase, 0), 1)
        np.add.at(near, found + 1, -1)
        return np.flatnonzero((np.cumsum(near)[: len(self.whole_window)] > 0) & self.whole_window)


def _doc_ids(texts: Texts) -> np.ndarray:
    """doc_ids as numbers; null comes before all others."""
    return texts.rows["doc_id"].cast(pa.int64()).fill_null(-(1 << 63)).to_numpy()


def remove_repeats(docs: DataFrame, folder: str, window: int = 20) -> DataFrame:
    """docs(doc_id, text, ...) without the passages that occurred before, with `n_words` and `n_removed`.

    A word goes if a run of `window` words around it, all from its text, also
    starts earlier: in a smaller doc_id, or earlier in the same text. Runs are
    judged on the input. Words are separated by ASCII white space; in a text
    that loses some, one space joins the rest. Others stay as they are.

    A null text has no words and stays null; a null doc_id comes first; of rows
    with the same doc_id, equal places are not earlier than each other. Input
    columns named like the counts are replaced. `folder` takes the phrase tables.
    """
    texts_only = docs.select("doc_id", "text")

    def phrase_keys(texts: Texts) -> dict[str, np.ndarray]:
        shard = _Shard(texts, window)
        kinds, n = np.unique(shard.phrases[shard.whole_phrase], return_counts=True)
        at = np.searchsorted(kinds, shard.picked())
        return {"key": kinds[at], "n": n[at]}

    recurring = write_store(keyed_rows(texts_only, phrase_keys, ("n",)), f"{folder}/phrases", least=2)

    def window_keys(texts: Texts) -> dict[str, np.ndarray]:
        shard = _Shard(texts, window)
        at = shard.recurring_windows(recurring)
        owner = shard.text_of[at]
        return {
            "key": window_hashes(shard.hashes, window).view(np.int64)[at],
            "doc": _doc_ids(texts)[owner],
            "start": at - shard.words.bounds[owner],
            "n": np.ones(len(at), np.int64),
        }

    passages = write_store(keyed_rows(texts_only, window_keys, ("n",), ("doc", "start")), f"{folder}/windows", firsts=("doc", "start"), least=2)

    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    kept = docs.select(*(f.name for f in fields))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            shard = _Shard(texts, window)
            at = shard.recurring_windows(recurring)
            kinds, back = np.unique(window_hashes(shard.hashes, window).view(np.int64)[at], return_inverse=True)
            rank, doc, start = (x[back] for x in passages.find(kinds, "doc", "start"))
            owner = shard.text_of[at]
            later = at[(rank >= 0) & ((doc != _doc_ids(texts)[owner]) | (start != at - shard.words.bounds[owner]))]
            covered = np.zeros(len(shard.hashes) + window, np.int64)
            covered[later] += 1
            covered[later + window] -= 1
            stays = np.cumsum(covered)[: len(shard.hashes)] == 0
            bounds, raw, out = shard.words.bounds, texts.data.tobytes(), texts.rows["text"].to_pylist()
            lost = np.append(0, np.cumsum(~stays))
            n_removed = lost[bounds[1:]] - lost[bounds[:-1]]
            for i in np.flatnonzero(n_removed).tolist():
                words = raw[texts.bounds[i] : texts.bounds[i + 1]].split()
                out[i] = b" ".join(compress(words, stays[bounds[i] : bounds[i + 1]].tolist())).decode()
            columns = [pa.array(out, pa.string()) if f.name == "text" else texts.rows[f.name] for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(bounds)), pa.array(n_removed)], [*(f.name for f in fields), "n_words", "n_removed"])

    as_text = [StructField("text", StringType()) if f.name == "text" else f for f in fields]
    return kept.mapInArrow(remove, StructType([*as_text, StructField("n_words", LongType()), StructField("n_removed", LongType())]))
