"""Passages of test benchmarks in training texts, found with an index over each shard.

Each task turns its texts, some megabytes at a time, into an FM-index: the
words in the order of what follows them, with ranks from a wavelet matrix. All
benchmark passages are then searched backwards at once, word by word, their
places are read from sampled suffix positions, and overlapping ones are merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from metagame.llm.hash_store import Store, keyed_rows, write_store
from metagame.llm.text_arrays import ALPHANUMERIC, FOLDED_VALUES, Texts, span_hashes, spread, text_slices, word_spans
from metagame.llm.token_files import located

#: One in so many suffix positions is kept.
SAMPLED = 8

FOUND = [
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("contaminated", BooleanType()),
]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the symbols from there on; the last symbol is 0.

    Zeros count as different from each other, so no comparison goes beyond one.
    Rows that still tie are sorted by twice as many symbols each time.
    """
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1]) | (ordered == 0)
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(symbols)), 0))
    rows, step = np.flatnonzero(~(fresh & np.append(fresh[1:], True))), 1
    while len(rows):
        at = order[rows]
        key = rank[at] * len(symbols) + rank[at + step]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[rows] = at
        fresh = np.append(True, key[1:] != key[:-1])
        rank[at] = rows[np.maximum.accumulate(np.where(fresh, np.arange(len(rows)), 0))]
        rows, step = rows[~(fresh & np.append(fresh[1:], True))], 2 * step
    return order


class ShardIndex:
    """FM-index of symbols 0..n_kinds; 0 stands before, between and after passages and is never searched."""

    def __init__(self, symbols: np.ndarray, n_kinds: int):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.before = symbols[order - 1]
        kept = (order % SAMPLED == 0) | (self.before == 0)
        self.sample = np.where(kept, np.cumsum(kept) - 1, -1)
        self.positions = order[kept]
        self.planes, column = [], self.before
        for bit in reversed(range(n_kinds.bit_length())):
            ones = (column >> bit & 1).astype(bool)
            total = np.zeros(self.size + 1, np.int32)
            np.cumsum(ones, out=total[1:])
            self.planes.append((bit, total, self.size - int(total[-1])))
            column = np.concatenate([column[~ones], column[ones]])
        kinds = np.arange(n_kinds + 1)
        smaller = np.cumsum(np.bincount(symbols, minlength=n_kinds + 1)) - np.bincount(symbols, minlength=n_kinds + 1)
        self.shift = np.zeros(n_kinds + 1, np.int64)
        self.shift = smaller - self.step(kinds, np.zeros(n_kinds + 1, np.int64))

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row of each symbol followed by what the row holds."""
        for bit, ones, zeros in self.planes:
            up = ones[rows]
            rows = np.where(symbols >> bit & 1, zeros + up, rows - up)
        return rows + self.shift[symbols]

    def search(self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the phrases symbols[stop - length : stop]."""
        low, high, open_ = np.zeros(len(stops), np.int64), np.full(len(stops), self.size), np.arange(len(stops))
        for done in range(int(lengths.max(initial=0))):
            open_ = open_[(lengths[open_] > done) & (low[open_] < high[open_])]
            last = symbols[stops[open_] - 1 - done]
            low[open_], high[open_] = self.step(last, low[open_]), self.step(last, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of rows: steps back to the nearest sampled one."""
        out, todo, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            sample = self.sample[rows]
            here = sample >= 0
            out[todo[here]] = self.positions[sample[here]] + steps
            todo, rows, steps = todo[~here], rows[~here], steps + 1
            rows = self.step(self.before[rows], rows)
        return out


def _numbered(texts: Texts, words: Store) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words (0 if the benchmark lacks it), where each text's words start, and the words' byte spans."""
    starts, ends, bounds = word_spans(texts, ALPHANUMERIC)
    kinds, back = np.unique(span_hashes(texts.data, starts, ends, FOLDED_VALUES).view(np.int64), return_inverse=True)
    return (words.find(kinds)[0] + 1)[back], bounds, starts, ends


@lru_cache(maxsize=8)
def _phrases(uri: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Symbols of a file's items, end and length of each different phrase, each phrase's items as (phrase, item), and their ids."""
    store, path = located(uri)
    with store.open_input_stream(path) as source, pa.ipc.open_stream(source) as reader:
        table = reader.read_all().combine_chunks()
    words = table["words"].combine_chunks()
    symbols, bounds = words.values.to_numpy(), words.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(bounds)
    lengths = np.minimum(sizes, window)
    n = np.where(sizes > 0, sizes - lengths + 1, 0)
    item, length = np.repeat(np.arange(len(n)), n), np.repeat(lengths, n)
    stops = spread(bounds[:-1], n) + length
    rows = np.zeros((len(stops), window), np.int64)
    for k in range(window):
        inside = length > k
        rows[inside, k] = symbols[stops[inside] - 1 - k]
    _, first, phrase = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    owners = np.stack([phrase.ravel(), item], axis=1)
    return symbols, stops[first], length[first], owners[np.argsort(owners[:, 0], kind="stable")], table["item_id"].to_pylist()


def write_benchmark(benchmark: DataFrame, folder: str) -> tuple[Store, list[str]]:
    """Write the words and the numbered items of benchmark(item_id, text); workers read them file by file."""

    def word_keys(texts: Texts) -> dict[str, np.ndarray]:
        starts, ends, _ = word_spans(texts, ALPHANUMERIC)
        keys, n = np.unique(span_hashes(texts.data, starts, ends, FOLDED_VALUES).view(np.int64), return_counts=True)
        return {"key": keys, "n": n}

    words = write_store(keyed_rows(benchmark.select("text"), word_keys, ("n",)), f"{folder}/words")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            numbers, bounds, _, _ = _numbered(texts, words)
            items = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers))
            table = pa.RecordBatch.from_arrays([texts.rows["item_id"], items], ["item_id", "words"])
            uri = f"{folder}/items-{uuid.uuid4().hex}.arrows"
            store, path = located(uri)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            with store.open_output_stream(path) as out, pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_batch(table)
            yield pa.RecordBatch.from_pydict({"uri": [uri]})

    items = benchmark.selectExpr("cast(item_id as string) item_id", "text")
    return words, [row.uri for row in items.mapInArrow(write, "uri string").collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 13, one_in: int = 20) -> DataFrame:
    """docs(text, ...) with what each text shares with benchmark(item_id, text).

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    A-Z in lower case. A phrase is `window` consecutive words of an item, or the
    whole of a shorter one. `n_hit` of a text's `n_words` lie in a phrase's
    occurrence, `spans` are those stretches merged, in code points of the text,
    and `items` names the items, unsorted, each once. A text is `contaminated`
    if at least one in `one_in` of its words is hit.

    Null and empty texts have no words, and items without words no phrases. An
    item without id counts under a null name. Repeated rows each give a row;
    input columns named like a result are replaced. `folder` takes the phrases.
    """
    words, files = write_benchmark(benchmark, folder)
    own = [f for f in docs.schema.fields if f.name not in {x.name for x in FOUND}]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            numbers, bounds, starts, ends = _numbered(texts, words)
            n_texts = len(bounds) - 1
            text_of = np.repeat(np.arange(n_texts), np.diff(bounds))
            symbols = np.zeros(len(numbers) + n_texts + 1, np.int64)
            symbols[np.arange(len(numbers)) + text_of + 1] = numbers
            index = ShardIndex(symbols, words.n_keys)
            cover, items = np.zeros(len(symbols) + 1, np.int64), [set() for _ in range(n_texts)]
            place = np.cumsum(np.bincount(bounds[:-1] + np.arange(n_texts), minlength=len(symbols))) - 1
            for uri in files:
                phrases, stops, lengths, owners, names = _phrases(uri, window)
                low, high = index.search(phrases, stops, lengths)
                n = np.maximum(high - low, 0)
                at, phrase = index.locate(spread(low, n)), np.repeat(np.arange(len(n)), n)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + lengths[phrase], -1)
                pairs = np.unique(place[at] * len(n) + phrase)
                text, phrase = pairs // max(len(n), 1), pairs % max(len(n), 1)
                first, last = (np.searchsorted(owners[:, 0], phrase, side) for side in ("left", "right"))
                both = np.unique(np.repeat(text, last - first) * len(names) + owners[spread(first, last - first), 1])
                for i, item in zip((both // max(len(names), 1)).tolist(), (both % max(len(names), 1)).tolist()):
                    items[i].add(names[item])
            covered = np.cumsum(cover)[:-1] > 0
            total = np.append(0, np.cumsum(covered[np.arange(len(numbers)) + text_of + 1]))
            n_words, n_hit = np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]
            turns = np.diff(np.concatenate([[0], covered, [0]]))
            first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1) - 1
            owner = place[first]
            points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            begin, end = (points[x] - points[texts.bounds[owner]] for x in (starts[first - owner - 1], ends[last - owner - 1]))
            spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"])
            found = [
                pa.array(n_words),
                pa.array(n_hit),
                pa.array([list(x) for x in items], pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_texts + 1)), pa.int32()), spans),
                pa.array((n_hit > 0) & (one_in * n_hit >= n_words)),
            ]
            yield pa.RecordBatch.from_arrays([*(texts.rows[f.name] for f in own), *found], [*(f.name for f in own), *(f.name for f in FOUND)])

    return docs.select(*(f.name for f in own)).mapInArrow(find, StructType([*own, *FOUND]))
