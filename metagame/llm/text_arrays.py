"""Arrow text columns as byte arrays: word spans and 64-bit hashes of words and word sequences.

Everything here works on whole batches with numpy, so a task spends a few
nanoseconds a byte instead of a Python call a word. Hashes are polynomials
modulo 2**64 over random byte values, the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text still forms one slice.
SLICE_BYTES = 4 << 20
#: Bytes hashed at a time, which bounds the eight-byte temporaries.
HASH_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of the splitmix kind)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; kept for the worker's next batch."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


#: One random odd value a byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_lower = np.arange(256)
_lower[65:91] += 32
FOLDED_VALUES = BYTE_VALUES[_lower]

#: Bytes that belong to a word when words are separated by ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to a word when every ASCII character but letters and digits separates.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts(NamedTuple):
    """Some rows of a batch: their bytes on end, and where each row's text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into slices of about `size` bytes of text. A null text counts as empty."""
    for batch in batches:
        texts = batch.column(column)
        texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
            yield Texts(batch.slice(i, j - i), data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            i = j


class Words(NamedTuple):
    """Words of some texts: byte spans, and where each text's words start (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def word_spans(texts: Texts, word_bytes: np.ndarray = SPACED) -> Words:
    inside = word_bytes[texts.data]
    if not inside.any():
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts.bounds), np.int64))
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BYTES, "right")))
        low, high = starts[i], ends[j - 1]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers(_BASE, high - low), out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * powers(_INVERSE, high - low)[at]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive word hashes; empty when there are fewer than n."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=total[1:])
    return mix((total[n:] - total[:-n]) * powers(_INVERSE, len(hashes) - n + 1) + np.uint64(n))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, on end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
