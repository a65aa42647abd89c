"""Word sequences that belong together, found by a sample that proposes and full passes that count.

A sample of the texts proposes phrases. One pass over all texts then counts
these exactly, and with them their border: phrases that were not proposed but
whose parts were. When a border phrase turns out to be frequent, longer ones may
have been missed, so another pass counts all that it may lead to, until none is
added. As no phrase is more frequent than its parts, nothing frequent is
missed, whatever the sample was.

A phrase is known by a 64-bit hash of its words and group. Proposed and frequent
ones lie in sorted files, which tasks map into memory, so nothing is broadcast.
With each goes the `mark`, a short hash, of a text that has it: in the end only texts with
that mark spell the phrase out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.llm.hash_store import Store, merged, write_store
from metagame.llm.text_arrays import FOLDED_VALUES, Texts, mix, span_hashes, text_slices, window_hashes, word_spans
from metagame.session import scratch_folder

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False

_FOUND = "key long, name string, phrase string, a long, n long, l array<long>, r array<long>, covered array<long>"


#: Keys that a task merges before it hands them on, and bytes of text that it takes at a time.
HELD, SLICE = 1_500_000, 1 << 20
MARKS = 1 << 16


class Phrases:
    """All phrases of up to `longest` words that no punctuation interrupts, by length and place of the first word.

    `at[n]` are the places where one of n words starts, `keys[n, place]` its hash.
    The phrase of no words stands before every word, so its count is the number of words.
    """

    def __init__(self, texts: Texts, longest: int):
        self.words = word_spans(texts, _WORD)
        starts = self.words.starts
        self.text_of = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(self.words.bounds))
        piece = np.cumsum(_BREAKS[texts.data], dtype=np.int64)[starts] + self.text_of
        salt = texts.rows["salt"].to_numpy().view(np.uint64)[self.text_of]
        hashes = span_hashes(texts.data, starts, self.words.ends, FOLDED_VALUES)
        self.at = [np.arange(len(starts))]
        self.keys = np.zeros((longest + 1, len(starts) + 1), np.int64)
        self.keys[0, :-1] = mix(salt).view(np.int64)
        for n in range(1, longest + 1):
            at = np.flatnonzero(piece[n - 1 :] == piece[: max(0, len(piece) - n + 1)])
            self.at.append(at)
            self.keys[n, at] = mix(window_hashes(hashes, n)[at] ^ salt[at]).view(np.int64)

    def values(self, n: int, at: np.ndarray, stores: tuple[Store, ...], column: str = "n") -> np.ndarray:
        """A column of the stores for the phrases of n words at some places, 0 for those that no store has."""
        keys, back = np.unique(self.keys[n, at], return_inverse=True)
        return sum((store.find(keys, column)[1].astype(np.int64) for store in stores), np.zeros(len(keys), np.int64))[back]

    def found(self, n: int, at: np.ndarray, store: Store) -> np.ndarray:
        """Whether the store has the phrase of n words at each place; false at all places but `at`."""
        out = np.zeros(self.keys.shape[1], bool)
        out[at] = self.values(n, at, (store,)) > 0
        return out

    def joined(self, n: int, parts: np.ndarray) -> np.ndarray:
        """Places of the phrases of n words both of whose parts, one word shorter, are marked in `parts`."""
        return self.at[n][parts[self.at[n]] & parts[self.at[n] + 1]]


def _every(phrases: Phrases) -> Iterator[np.ndarray]:
    yield from phrases.at


def _bordering(phrases: Phrases, proposed: Store) -> Iterator[np.ndarray]:
    """Places of all words, and of longer phrases whose parts were proposed; only these can have been proposed themselves."""
    yield from phrases.at[:2]
    at = phrases.at[1]
    for n in range(2, len(phrases.at)):
        at = phrases.joined(n, phrases.found(n - 1, at, proposed))
        yield at


def _following(phrases: Phrases, first: Store, proposed: Store) -> Iterator[np.ndarray]:
    """Places of phrases that may be frequent but were not counted: a part was not proposed and yet is frequent, or may be."""
    yield from (at[:0] for at in phrases.at[:2])
    at, counted = phrases.at[1], phrases.at[1][:0]
    for n in range(2, len(phrases.at)):
        frequent = phrases.found(n - 1, at, first)
        missed = frequent & ~phrases.found(n - 1, np.flatnonzero(frequent), proposed)
        at = phrases.joined(n, frequent)
        missed[counted] = frequent[counted] = True
        counted = phrases.joined(n, frequent)
        counted = counted[missed[counted] | missed[counted + 1]]
        yield counted


def _summed(keys: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """One column (key, n, mark) for each key; any of a key's marks will do."""
    order = np.argsort(keys)
    rows = merged({"key": keys[order], "n": counts[order], "mark": marks[order]}, ("n",))
    return np.array([rows["key"], rows["n"], rows["mark"]])


def _count(texts: DataFrame, longest: int, chosen: Callable[[Phrases], Iterable[np.ndarray]], folder: str, least: int) -> Store:
    """Store the phrases that `chosen` picks from those of every text, if they occur `least` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((3, 0), np.int64)]
        for slice_ in chain(text_slices(batches, size=SLICE), [None]):
            if slice_:
                phrases = Phrases(slice_, longest)
                marks = slice_.rows["mark"].to_numpy()[phrases.text_of]
                picked = [(keys[at], marks[at]) for keys, at in zip(phrases.keys, chosen(phrases))]
                keys, marks = map(np.concatenate, zip(*picked))
                held.append(_summed(keys, np.ones(len(keys), np.int64), marks))
            if not slice_ or sum(x.shape[1] for x in held) > HELD:
                rows = _summed(*np.concatenate(held, axis=1))
                yield from pa.Table.from_arrays([pa.array(x) for x in rows], ["key", "n", "mark"]).to_batches(200_000)
                held = [np.zeros((3, 0), np.int64)]

    return write_store(texts.mapInArrow(run, "key long, n long, mark long"), folder, firsts=("mark",), least=least)


def frequent_phrases(texts: DataFrame, folder: str, longest: int, min_count: int, sample: float) -> tuple[Store, Store]:
    """Exact counts of all phrases that texts(text, salt, mark) have `min_count` times or more."""
    likely = max(2, int(min_count * sample / 2))
    proposed = _count(texts.sample(sample, seed=1), longest, _every, f"{folder}/proposed", likely)
    first = _count(texts, longest, lambda p: _bordering(p, proposed), f"{folder}/counted", min_count)
    return first, _count(texts, longest, lambda p: _following(p, first, proposed), f"{folder}/missed", min_count)


def _describe(known: tuple[Store, ...], longest: int):
    """Every frequent phrase of two words or more, spelt out, with the counts of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, size=SLICE):
            phrases, raw = Phrases(texts, longest), texts.data.tobytes()
            marks, keys = texts.rows["mark"].to_numpy()[phrases.text_of], phrases.keys
            places = phrases.at[1]
            for n in range(1, longest + 1):
                mark, frequent = phrases.values(n, places, known, "mark"), np.zeros(keys.shape[1], bool)
                frequent[places] = mark > 0
                marked = places[mark == marks[places]]
                places = phrases.joined(n + 1, frequent) if n < longest else places
                if n == 1 or not len(marked):
                    continue
                new, first = np.unique(keys[n, marked], return_index=True)
                at = marked[first]
                count = lambda m, k: phrases.values(m, at + k, known)
                a = count(n, 0)
                inner = [(m, k) for m in range(2, n) for k in range(n - m + 1)]
                hidden = np.array([5 * a >= 4 * count(m, k) for m, k in inner], bool).T.reshape(len(at), len(inner))
                inside = np.array([keys[m, at + k] for m, k in inner], np.int64).T.reshape(len(at), len(inner))
                spans = zip(phrases.words.starts[at].tolist(), phrases.words.ends[at + n - 1].tolist())
                cuts = np.arange(len(at) + 1, dtype=np.int32) * (n - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(new),
                    texts.rows["name"].take(pa.array(phrases.text_of[at])),
                    pa.array([b" ".join(raw[i:j].lower().split()).decode() for i, j in spans], pa.string()),
                    pa.array(a),
                    pa.array(count(0, 0)),
                    pa.ListArray.from_arrays(cuts, np.array([count(k, 0) for k in range(1, n)]).T.ravel()),
                    pa.ListArray.from_arrays(cuts, np.array([count(n - k, k) for k in range(1, n)]).T.ravel()),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(hidden.sum(1))).astype(np.int32), inside[hidden]),
                ], ["key", "name", "phrase", "a", "n", "l", "r", "covered"])

    return run


def collocations(docs: DataFrame, group: str = "lang", longest: int = 4, min_count: int = 30, top: int = 2000, sample: float = 0.05) -> DataFrame:
    """The `top` phrases of every group of docs(text, group) whose words are found together more than apart.

    Phrases have 2 to `longest` words, A-Z in lower case, and no punctuation or line end
    between them. Each is cut in two where that says most against it: `l` and `r`
    count the part before and the part after the cut, `a` the phrase itself and
    `n` the group's words. `score` is a * 2,000,000 / (l + r) without its
    fraction, up to a million. A phrase is left out when a longer one holds it and has at
    least four fifths of its count. Ties go to the more frequent phrase, then to the
    first in the order of its bytes; `rank` counts from 1.

    A null text counts as empty, a null group as `und`. Repeated rows count as
    often as they are there. Other columns are not read. `sample` is the share of texts that
    proposes phrases; it changes the time taken, not the result.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "phrases")
    name = F.coalesce(F.col(group).cast("string"), F.lit("und"))
    mark = F.pmod(F.xxhash64("text"), F.lit(MARKS)) + 1
    texts = docs.select("text", name.alias("name"), F.xxhash64(name).alias("salt"), mark.alias("mark"))
    known = frequent_phrases(texts, folder, longest, min_count, sample)
    texts.mapInArrow(_describe(known, longest), _FOUND).dropDuplicates(["key"]).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    whole = found.join(found.select(F.explode("covered").alias("key")).distinct(), "key", "left_anti")
    cut = F.expr("""
        array_min(transform(arrays_zip(l, r), (x, k) -> named_struct(
            'score', (cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0))) div cast(x.l + x.r as decimal(20, 0)), 'k', k, 'l', x.l, 'r', x.r)))
    """)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        whole.withColumn("cut", cut)
        .select("name", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(F.col("name").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
