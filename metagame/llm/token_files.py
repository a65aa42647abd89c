"""Token ids as Arrow stream files of equal-length sequences with masks.

Every file is an Arrow IPC stream. A row is one sequence: `ids`, a fixed-size
list in the smallest unsigned type that fits the vocabulary, and `mask`, one bit
an id, false only where the file's last sequence is padded. The lists of a batch
lie on end without gaps, so a reader that maps the file reaches any sequence, or
any document's ids, by position and without copying. Documents follow each other
in ascending doc_id order across the files; the index, a Parquet table beside
them, has each one's file, position and length.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.llm.text_arrays import text_slices
from metagame.llm.token_tables import piece_encoder

#: Sequences in an Arrow batch, which is what a writing task holds.
BATCH = 512
INDEX = "file string, doc_id long, position long, n_tokens long"


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address as Spark writes it; one without a scheme is local."""
    if not re.match("[A-Za-z][A-Za-z0-9+.-]+:", uri):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class SequenceFile:
    """Random access to a written file; a local one is memory-mapped."""

    def __init__(self, uri: str):
        store, path = located(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))
        self.flat = [b["ids"].flatten().to_numpy() for b in self.batches]
        self.step = len(self.flat[0]) if self.flat else 1

    def ids(self, position: int, n: int) -> np.ndarray:
        """n ids from a position on; a view of the file unless they lie in several batches."""
        parts = []
        while n > 0:
            batch, at = divmod(position, self.step)
            parts.append(self.flat[batch][at : at + n])
            position, n = position + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode docs(doc_id, text), write the ids to `folder` and return the index.

    Each document's ids end with `end_id`; a null or empty text has only that.
    Repeated doc_ids are kept, ordered by text; a null doc_id comes first; other
    columns are not read. A task that runs again writes a new file, and only
    files that the index names belong to the result. `tokenizer` is the JSON
    text of a tokenizers file.
    """
    n_ids = max(json.loads(tokenizer)["model"]["vocab"].values()) + 64
    id_type = np.uint16 if n_ids <= 1 << 16 else np.uint32
    schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(id_type), length), "mask": pa.list_(pa.bool_(), length)})

    def batch_of(ids: np.ndarray) -> pa.RecordBatch:
        padded = np.full(-(-len(ids) // length) * length, end_id, id_type)
        padded[: len(ids)] = ids
        return pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, np.arange(len(padded)) < len(ids))], schema=schema
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position, held = piece_encoder(tokenizer), 0, np.zeros(0, id_type)
        store, path = located(f"{folder}/ids/{uuid.uuid4().hex}.arrows")
        out = writer = None
        for texts in text_slices(batches):
            if writer is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
                writer = pa.ipc.new_stream(out, schema)
            found, bounds = encoder.encode(texts)
            n_tokens = np.diff(bounds) + 1
            ids = np.full(n_tokens.sum(), end_id, id_type)
            ids[np.arange(len(found)) + np.repeat(np.arange(len(n_tokens)), n_tokens - 1)] = found
            held = np.concatenate([held, ids])
            while len(held) >= BATCH * length:
                writer.write_batch(batch_of(held[: BATCH * length]))
                held = held[BATCH * length :]
            starts = position + np.cumsum(n_tokens) - n_tokens
            position += int(n_tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/ids/{path.rpartition('/')[2]}"] * len(starts)), texts.rows["doc_id"].cast(pa.int64()), pa.array(starts), pa.array(n_tokens)],
                ["file", "doc_id", "position", "n_tokens"],
            )
        if writer is not None:
            if len(held):
                writer.write_batch(batch_of(held))
            writer.close()
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """Per indexed document, read from the files: `start` (ids of all documents before it), its length and its ids' CRC-32.

    The checksum is over little-endian unsigned 32-bit ids, whatever type the
    file has. One row a file is all that the running total needs.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, position, n in zip(*(batch[c].to_pylist() for c in ("file", "position", "n_tokens"))):
                if uri != name:
                    name, file = uri, SequenceFile(uri)
                sums.append(zlib.crc32(file.ids(position, n).astype("<u4")))
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    files = index.groupBy("file").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "position")).alias("first"), F.sum("n_tokens").alias("n_ids"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return (
        index.mapInArrow(check, f"{INDEX}, ids_crc32 long")
        .join(offsets, "file")
        .select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32", "file", "position")
    )
