"""Near-duplicates by SimHash, compared bit-sliced.

Fingerprints that differ in few bits agree in some of their bands, so only
fingerprints that share enough bands meet. Those are stored vertically, one
plane a bit, and compared as such: 64 distances are counted at once with bitwise
adders, and a block is left as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.llm.components import connected_components
from metagame.llm.text_arrays import text_slices
from metagame.session import scratch_folder

SEED = 42
#: Fingerprints of a block; two blocks at most meet in one comparison.
BLOCK = 1024


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) of docs(doc_id, text); `text_key` is a hash of the text.

    Words are separated by ASCII white space and lower-cased in ASCII. Each run
    of `shingle` words, repeats included, votes with its XXH64; a bit is set if
    it is in over half the hashes. A text of fewer words is one shingle; a null,
    empty or blank one has fingerprint zero.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for texts in text_slices(batches):
            raw, hashes, counts = texts.data.tobytes().lower(), [], []
            for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
                words = raw[start:end].split()
                runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
                hashes += [digest(b" ".join(run), SEED) for run in runs]
                counts.append(len(hashes))
            counts = np.diff([0, *counts])
            out = np.zeros(len(counts), np.uint64)
            if hashes:
                bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
                some = counts > 0
                votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
                out[some] = np.packbits(2 * votes > counts[some, None], axis=1).view(">u8")[:, 0]
            ids = texts.rows["doc_id"].cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, texts.rows["text_key"], pa.array(out.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(fingerprint, "doc_id long, text_key long, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """close[i, j]: left[i] and right[j], unsigned 64-bit values, differ in at most `radius` bits.

    A counter of `radius` plus one steps starts so that it overflows with the
    first bit too many. Its digits are planes over all of `right`.
    """
    n = -(-len(right) // 64) * 64
    padded = np.zeros(n, np.uint64)
    padded[: len(right)] = right
    planes = np.packbits((padded[None, :] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1)).astype(bool), axis=1).view(np.uint64)
    digits = radius.bit_length()
    first = (1 << digits) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    close = np.zeros((len(left), n // 64), np.uint64)
    row, block = (x.ravel() for x in np.indices(close.shape))
    counter = [np.full(len(row), full if first >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros(len(row), np.uint64)
    for bit in range(64):
        flip = (left[row] >> np.uint64(bit) & np.uint64(1)) * full
        carry = planes[bit, block] ^ flip
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        over |= carry
        if bit % 8 == 7:
            open_ = over != full
            if not open_.all():
                row, block, over, counter = row[open_], block[open_], over[open_], [c[open_] for c in counter]
    close[row, block] = ~over
    return np.unpackbits(close.view(np.uint8), axis=1)[:, : len(right)].astype(bool)


def _stars(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within these values: each value with the first of its group."""
    close, label = close_pairs(values, values, radius), np.arange(len(values))
    while True:
        low = np.where(close, label, len(values)).min(axis=1)
        low = low[low]
        if (low == label).all():
            moved = label != np.arange(len(values))
            return values[moved], values[label[moved]]
        label = low


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (a, b) that connect every two values of prints(fingerprint) within `radius` bits of each other.

    64 bits are cut into radius + 2 bands. Values within the radius agree in at
    least two bands, so they meet under that pair of bands. A large meeting is
    cut into blocks, and each two blocks are compared on their own.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    bands = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1) for low, high in zip(edges, edges[1:])]
    keys = F.array(*(F.struct(F.lit(n).alias("pair"), bands[i].alias("x"), bands[j].alias("y")) for n, (i, j) in enumerate(combinations(range(len(bands)), 2))))
    met = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    sizes = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        met.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in _and_end(batches):
            if batch is not None:
                new = batch["meeting"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
                held = [np.concatenate(x) for x in zip(held, new)]
            meeting, values = held
            starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])) if len(meeting) else np.zeros(0, int)
            bounds = np.append(starts, len(meeting)) if batch is None else starts
            found = [_stars(np.unique(values[i:j]), radius) for i, j in zip(bounds[:-1], bounds[1:])]
            if len(bounds):
                held = [x[bounds[-1] :] for x in held]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *(x[k] for x in found)]).view(np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, component, component_id) for every row of docs(doc_id, text).

    Documents whose fingerprints differ in at most `radius` bits are linked;
    `component` names what links connect, and `component_id` is its smallest
    doc_id, null only if it has none. Copies share a fingerprint, which is compared once.
    Texts without words are linked like any other. Repeated rows each give a
    row; other columns are not read.
    """
    spark, table = docs.sparkSession, scratch_folder(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle).write.parquet(table)
    prints = spark.read.parquet(table)
    linked = connected_components(links(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def keep_firsts(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of docs(doc_id, text, ...) for each group of near-duplicates, all columns: that with the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Of rows that
    share doc_id and text, one stays.
    """
    members = near_duplicates(docs, shingle, radius).groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n")).alias("first")
    firsts = members.groupBy("component").agg(first).select(F.struct("first.doc_id", "first.text_key").alias("_document"), F.col("first.n").alias("_n"))
    kept = docs.withColumn("_document", F.struct("doc_id", text_key().alias("text_key"))).join(firsts, "_document")
    return kept.where("_n = 1").unionByName(kept.where("_n > 1").dropDuplicates(["_document"])).select(docs.columns)


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
