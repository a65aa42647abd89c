"""Large key tables as sorted arrays in files, which workers map into memory and search.

Keys are 64-bit integers. Rows are dealt by a key's highest bits, so each file
is one range of keys; equal keys are merged on the way, within tasks first.
Reading costs no executor memory beyond what the system caches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.text_arrays import Texts, text_slices
from metagame.llm.token_files import located

#: Keys that a task merges before it hands them on.
MERGED = 4_000_000


@lru_cache(maxsize=4096)
def _arrays(uri: str) -> dict[str, np.ndarray]:
    store, path = located(uri)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    batch = next(iter(pa.ipc.open_stream(source)))
    return {name: batch[name].to_numpy() for name in batch.schema.names}


class Store(NamedTuple):
    """Files by the highest bits of their keys, with the number of keys in all files before."""

    shift: int
    files: dict[int, tuple[str, int]]
    n_keys: int

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """For ascending keys: the rank of each in the store (-1 if absent) and its values (0 if absent)."""
        out = [np.full(len(keys), -1), *(np.zeros(len(keys), np.int64) for _ in columns)]
        parts = keys >> self.shift
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(keys) else []
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            if int(parts[a]) in self.files:
                uri, before = self.files[int(parts[a])]
                table = _arrays(uri)
                at = np.searchsorted(table["key"], keys[a:b])
                hit = at < len(table["key"])
                hit[hit] = table["key"][at[hit]] == keys[a:b][hit]
                at, where = at[hit], a + np.flatnonzero(hit)
                out[0][where] = at + before
                for values, column in zip(out[1:], columns):
                    values[where] = table[column][at]
        return out

    def scan(self, spark, read: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
        """`read` applied to the arrays of every file, in parallel."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri in batch["uri"].to_pylist():
                    yield read(_arrays(uri))

        files = spark.createDataFrame([(uri,) for uri, _ in self.files.values()], "uri string")
        return files.repartition(max(1, len(self.files))).mapInArrow(run, schema)


def merged(arrays: dict[str, np.ndarray], sums: tuple[str, ...]) -> dict[str, np.ndarray]:
    """One row for each key of sorted arrays: `sums` added up, of the other columns the first value."""
    keys = arrays["key"]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return {c: np.add.reduceat(x, starts) if c in sums and len(keys) else x[starts] for c, x in arrays.items()}


def keyed_rows(docs: DataFrame, keys_of: Callable[[Texts], dict[str, np.ndarray]], sums: tuple[str, ...], firsts: tuple[str, ...] = ()) -> DataFrame:
    """Rows (key, sums, firsts) of every text, merged within the task."""
    columns = ("key", *firsts, *sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {c: np.zeros(0, np.int64) for c in columns}
        for texts in _and_last(text_slices(batches)):
            if texts is not None:
                new = keys_of(texts)
                held = {c: np.concatenate([held[c], new[c]]) for c in columns}
            if texts is None or len(held["key"]) > MERGED:
                order = np.lexsort([held[c] for c in reversed(("key", *firsts))]) if firsts else np.argsort(held["key"])
                held = merged({c: held[c][order] for c in columns}, sums)
                if texts is None or len(held["key"]) > MERGED // 2:
                    for i in range(0, len(held["key"]), 200_000):
                        yield pa.RecordBatch.from_arrays([pa.array(held[c][i : i + 200_000]) for c in columns], list(columns))
                    held = {c: np.zeros(0, np.int64) for c in columns}

    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _and_last(items: Iterator) -> Iterator:
    yield from items
    yield None


def write_store(rows: DataFrame, folder: str, key_bits: int = 64, sums: tuple[str, ...] = ("n",), firsts: tuple[str, ...] = (), least: int = 1) -> Store:
    """Write rows(key, sums, firsts); equal keys become one, and only those whose first sum is `least` or more stay.

    `key_bits`: bits that keys use. The driver learns one row a file.
    """
    spark = rows.sparkSession
    shift = max(0, key_bits - int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() - 1)
    columns = ("key", *firsts, *sums)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, held = [], None
        for batch in _and_last(batches):
            if batch is not None:
                new = {c: batch[c].to_numpy() for c in columns}
                held = merged({c: np.concatenate([held[c], new[c]]) for c in columns} if held else new, sums)
            if held:
                ends = len(held["key"]) - (batch is not None)
                keep = held[sums[0]][:ends] >= least
                done.append({c: x[:ends][keep] for c, x in held.items()})
                held = {c: x[ends:] for c, x in held.items()}
        whole = {c: np.concatenate([np.zeros(0, np.int64), *(x[c] for x in done)]) for c in columns}
        parts = whole["key"] >> shift
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
        for a, b in zip(starts, [*starts[1:], len(parts)]):
            uri = f"{folder}/{uuid.uuid4().hex}.arrows"
            store, path = located(uri)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            arrays = [x[a:b] if c not in sums else x[a:b].astype(np.min_scalar_type(int(x[a:b].max()))) for c, x in whole.items()]
            table = pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], list(columns))
            with store.open_output_stream(path) as out, pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_batch(table)
            yield pa.RecordBatch.from_pydict({"part": [int(parts[a])], "uri": [uri], "n": [int(b - a)]})

    dealt = rows.withColumn("part", F.shiftright("key", shift)).repartition("part").sortWithinPartitions("key", *firsts)
    files, before, by_part = dealt.select(*columns).mapInArrow(write, "part long, uri string, n long").collect(), 0, {}
    for part, uri, n in sorted(files):
        by_part[part] = (uri, before)
        before += n
    return Store(shift, by_part, before)
