"""Exact tokenization of whole batches, with the tokenizer called once for each distinct piece of text.

A text is cut where no token can reach across: before a space that follows a
character other than white space, and between an ASCII letter and a following
full stop or comma. The pieces between such cuts repeat a lot (they are mostly
words), so each worker keeps the ids of those it has met.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from metagame.llm.text_arrays import Texts, span_hashes, spread

#: Pieces whose ids a worker keeps; beyond that it starts anew. About 50 bytes each.
KEPT_PIECES = 3_000_000

# Last bytes of the white space characters outside ASCII; in other characters
# they are as common, so the byte before decides for two-byte letters.
_SPACE_TAIL = np.zeros(256, bool)
_SPACE_TAIL[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON text, read by Spark so that any store serves; a few MB."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def piece_bounds(texts: Texts) -> np.ndarray:
    """Byte positions at which pieces start, the first of each text included."""
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before = ~_SPACE_TAIL[data[:-1]]
        before[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        cut[1:-1] = (data[1:] == 0x20) & before
        cut[1:-1] |= ((data[1:] == 0x2E) | (data[1:] == 0x2C)) & _LETTER[data[:-1]]
    cut[texts.bounds] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids by piece, kept in flat arrays sorted by the piece's hash."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def values_of(self, pieces: list[str]) -> list[list[int]]:
        """What is kept of each new piece: its ids."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each piece; pieces not met before are encoded by the tokenizer."""
        hashes, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_PIECES:
            self.clear()
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            ids = self.values_of([raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            slots = len(self.lengths) + np.arange(len(ids))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), np.uint32, lengths.sum()))
            self.slots = np.insert(self.slots, at[~known], slots)
            self.keys = np.insert(self.keys, at[~known], hashes[~known])
            at = np.searchsorted(self.keys, hashes)
        return self.slots[at][back]

    def piece_counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every piece: where it starts, its slot and its number of tokens."""
        starts = piece_bounds(texts)
        slots = self.encode_pieces(texts.data, starts, np.append(starts[1:], len(texts.data)))
        return starts, slots, self.lengths[slots] if len(slots) else np.zeros(0, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts on end, and where each text's ids start (one more at the end)."""
        starts, slots, lengths = self.piece_counts(texts)
        total = np.append(0, np.cumsum(lengths))
        return self.ids[spread(self.starts[slots], lengths)], total[np.searchsorted(starts, texts.bounds)]

    def encode_text(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        return self.encode(Texts(None, data, np.array([0, len(data)])))[0]


@lru_cache(maxsize=2)
def piece_encoder(spec: str) -> PieceEncoder:
    """The worker's encoder of a tokenizer, kept between its tasks."""
    return PieceEncoder(spec)
