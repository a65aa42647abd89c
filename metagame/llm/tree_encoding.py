"""Byte-pair encoding of texts of any length, and decoding.

A long text is halved until its parts are short, the parts are encoded in
parallel, and neighbouring results are joined again, level by level. Near a
join the ids of the parts may differ from those of the whole, so a window
around it is encoded anew and grown until its outer ids agree with both sides.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.text_arrays import text_slices
from metagame.llm.token_tables import PieceEncoder, piece_encoder

#: Code points beyond which the parts of a text are encoded as separate rows.
LONG_TEXT = 65_536
#: Code points of a part that is encoded as it is.
PART = 16_384
#: Ids on each side of a join that are encoded anew at first, and outer ids that must agree.
#: The first exceeds the second by more than the bytes of any special string, so a join inside one is seen.
WINDOW, AGREE = 32, 4

DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
ENCODED = "doc_id long, ids array<int>, text string"


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = json.loads(spec)
    ids = tokenizer["model"]["vocab"] | {x["content"]: x["id"] for x in tokenizer["added_tokens"]}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


def join_ids(left: np.ndarray, right: np.ndarray, encoder: PieceEncoder, pieces: list[bytes]) -> np.ndarray:
    """Ids of two neighbouring parts' whole text, from the ids of each part."""
    size = WINDOW
    while True:
        a, b = left[-size:], right[:size]
        window = b"".join([pieces[i] for i in np.concatenate([a, b]).tolist()])
        whole = size >= len(left), size >= len(right)
        try:
            ids = encoder.encode_text(window)
        except UnicodeDecodeError:  # the window starts or ends inside a character
            size += 1
            continue
        if (whole[0] or np.array_equal(ids[:AGREE], a[:AGREE])) and (whole[1] or np.array_equal(ids[-AGREE:], b[-AGREE:])):
            return np.concatenate([left[:-size], ids, right[size:]])
        size *= 2


def join_parts(parts: list[np.ndarray], encoder: PieceEncoder, pieces: list[bytes]) -> np.ndarray:
    """Join neighbours pairwise until one is left."""
    while len(parts) > 1:
        pairs = [join_ids(a, b, encoder, pieces) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


def _halves(text: str) -> list[str]:
    if len(text) <= PART:
        return [text]
    middle = len(text) // 2
    return _halves(text[:middle]) + _halves(text[middle:])


def encode_long(text: str, spec: str) -> np.ndarray:
    """Ids of one text by halving and joining; the single-process form of `encode`."""
    encoder = piece_encoder(spec)
    return join_parts([encoder.encode_text(x.encode()) for x in _halves(text)], encoder, token_bytes(spec))


def _encoded_rows(docs: DataFrame, tokenizer: str, finish, schema: str) -> DataFrame:
    """`finish(doc_ids, list of id arrays)` makes the result of a batch."""
    docs = docs.select("doc_id", "text")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for texts in text_slices(batches):
            ids, bounds = encoder.encode(texts)
            yield finish(texts.rows["doc_id"].to_pylist(), [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"]):
                text = text.as_py()
                parts = [text[i : i + PART] for i in range(0, len(text), PART)]
                ids = pa.array([doc_id.as_py()] * len(parts), pa.int64())
                copies = pa.array([copy.as_py()] * len(parts), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, copies, pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["doc_id", "copy", "at", "text"])

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for texts in text_slices(batches):
            ids, bounds = encoder.encode(texts)
            found = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield texts.rows.select(["doc_id", "copy", "at"]).append_column("ids", pa.array(found, pa.binary()))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", kind="stable")
        copies = int((rows["at"] == 0).sum())  # repeated rows come as repeated parts
        ids = join_parts([np.frombuffer(x, "<u4") for x in rows["ids"][::copies]], piece_encoder(tokenizer), token_bytes(tokenizer))
        doc_id = rows["doc_id"].iloc[0]
        return finish([None if pd.isna(doc_id) else int(doc_id)] * copies, [ids] * copies).to_pandas()

    is_long = F.coalesce(F.length("text") > LONG_TEXT, F.lit(False))
    parts = (
        docs.where(is_long)
        .select("doc_id", F.xxhash64("text").alias("copy"), "text")
        .mapInArrow(cut, "doc_id long, copy long, at int, text string")
        .repartition("doc_id", "copy", "at")
        .mapInArrow(part, "doc_id long, copy long, at int, ids binary")
    )
    return docs.where(~is_long).mapInArrow(short, schema).unionByName(parts.groupBy("doc_id", "copy").applyInPandas(joined, schema))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of each text of docs(doc_id, text) and the text decoded from them.

    Null and empty texts give no ids and an empty text. Repeated rows each give
    a row; other columns are not read. `tokenizer` is the JSON text of a
    byte-level tokenizers file.
    """

    def finish(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        pieces = token_bytes(tokenizer)
        texts = [b"".join([pieces[i] for i in x.tolist()]).decode(errors="replace") for x in ids]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(texts, pa.string())],
            ["doc_id", "ids", "text"],
        )

    return _encoded_rows(docs, tokenizer, finish, ENCODED)


def encode_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """As `encode`, but with SHA-256 digests of the decimal ids and of the decoded text, to compare encodings cheaply."""

    def finish(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        pieces = token_bytes(tokenizer)
        decimals = [str(i).encode() for i in range(len(pieces))]
        rows = []
        for x in ids:
            x = x.tolist()
            decoded = b"".join([pieces[i] for i in x]).decode(errors="replace").encode()
            rows.append((len(x), hashlib.sha256(b",".join([decimals[i] for i in x])).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string())))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return _encoded_rows(docs, tokenizer, finish, DIGESTS)
