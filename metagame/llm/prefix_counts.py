"""Token counts at every prefix of a text, for truncation and budget questions without encoding again."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metagame.llm.text_arrays import spread, text_slices
from metagame.llm.token_tables import PieceEncoder

SCHEMA = "doc_id long, n_bytes long, ends array<int>, counts array<int>"

_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


@lru_cache(maxsize=1)
def _composed() -> re.Pattern:
    """Matches a character with all that Unicode may compose or reorder with it."""
    joining = {*map(chr, range(0x1161, 0x1176)), *map(chr, range(0x11A8, 0x11C3))}
    for c in map(chr, range(0xC0, 0x1F000)):
        parts = unicodedata.decomposition(c).split()
        if unicodedata.combining(c):
            joining.add(c)
        if len(parts) == 2 and parts[0][0] != "<":
            joining.add(chr(int(parts[1], 16)))
    return re.compile(f"(?s).[{''.join(sorted(joining))}]*")


def _tails(tokens: Iterable[str]) -> dict[str, bool]:
    """Everything that a token can end with, and whether it is a whole token: a walk back from a place stops where none goes on."""
    tokens = set(tokens) - {""}
    return {t[i:]: t[i:] in tokens for t in tokens for i in range(len(t))}


class PrefixEncoder(PieceEncoder):
    """Keeps, in place of a piece's ids, the token counts of all its prefixes.

    The last token of a prefix is the one token that ends there and that no
    merge joins with the last token of the prefix before it. So each count is
    an earlier count plus one, and a word of any length takes one pass.
    """

    def __init__(self, spec: str):
        super().__init__(spec)
        told = json.loads(spec)
        model = told["model"]
        merges = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (i, a, b) for i, (a, b) in reversed([*enumerate(merges)])}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.stays_apart = lru_cache(1 << 19)(self._stays_apart)
        self.tokens = {t for t in model["vocab"] if t not in self.halves}
        for token, (rank, a, b) in sorted(self.halves.items(), key=lambda x: x[1][0]):
            if a in self.tokens and b in self.tokens and self._stays_apart(a, b, rank):
                self.tokens.add(token)
        self.tails, self.final_tails = _tails(self.tokens), _tails(t.removesuffix(self.suffix) for t in self.tokens if t.endswith(self.suffix))
        self.before, self.last, self.counts, self.out = "", [""], [0], []
        self.word_counts = lru_cache(1 << 15)(self._word_counts)
        self.form = lru_cache(1 << 16)(self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str)
        self.ascii = [self.form(chr(i)) for i in range(128)]
        self.ascii_alike = all(len(x) == 1 for x in self.ascii)
        self.normalized = Tokenizer.from_str(json.dumps(told | {"normalizer": None, "added_tokens": [], "padding": None, "truncation": None}))
        self.words = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.keeps_spaces = bool(self.words("  "))
        self.special = re.compile("|".join(re.escape(x["content"]) for x in told["added_tokens"]) or "(?!)")

    def _stays_apart(self, a: str, b: str, limit: float = float("inf")) -> bool:
        """Whether no merge of a rank below `limit` reaches across the place where two tokens meet."""
        while self.ranks.get((a, b), limit) >= limit:
            left, right = self.halves.get(a, (-1,)), self.halves.get(b, (-1,))
            if left[0] > right[0]:
                limit, a = left[0], left[2]
            elif right[0] >= 0:
                limit, b = right[0] + 1, right[1]
            else:
                return True
        return False

    def _word_counts(self, word: str) -> list[int]:
        """Tokens of word[:1], word[:2], ..., each as a word of its own.

        What holds for a beginning holds for every word that begins so: its last
        token and its tokens inside a word. So only what the word does not share
        with the one before is worked out, and words come in order.
        """
        same = len(commonprefix((word, self.before)))
        del self.last[same + 1 :], self.counts[same + 1 :], self.out[same:]
        last, counts, out, suffix = self.last, self.counts, self.out, self.suffix
        self.before, stays_apart = word, self.stays_apart

        def last_start(end: int, tails: dict[str, bool], suffix: str) -> int:
            starts, start = [], end - 1
            while start >= 0 and (whole := tails.get(word[start:end])) is not None:
                if whole:
                    starts.append(start)
                start -= 1
            for start in reversed(starts):
                if not start or stays_apart(last[start], word[start:end] + suffix):
                    return start
            raise ValueError(f"No token ends at {end} of {word!r}")

        for end in range(same + 1, len(word) + 1):
            start = last_start(end, self.tails, "")
            last.append(word[start:end])
            counts.append(counts[start] + 1)
            if suffix:
                start = last_start(end, self.final_tails, suffix)
            out.append(counts[start] + 1)
        return out.copy()

    def _plain_counts(self, text: str) -> list[int]:
        """Tokens at every character end of a text without special strings."""
        alike = self.ascii_alike and text.isascii()
        if alike:  # every character stays one
            whole = text.translate(self.ascii)
        else:
            units = text if not self.tokenizer.normalizer or unicodedata.is_normalized("NFC", text) else _composed().findall(text)
            forms = [self.form(x) for x in units]
            whole = "".join(forms)
        at, total, starts = [0], 0, [(0, 0)]
        for word, (a, b) in self.words(whole):
            at += [total] * (a + 1 - len(at))
            counts = self.word_counts(word)
            if len(word) == b - a:
                at += [total + n for n in counts] if total else counts
            else:
                at += [total + counts[i - 1] for i in np.cumsum([len(c.encode()) for c in whole[a:b]]).tolist()]
            if b - a == 3 and whole[a] == "'" and whole[a + 1].isalpha():  # 're, 've and 'll are words, their beginnings are not
                at[a + 2] = total + self._length(whole[a : a + 2])
            starts.append((a, total))
            total += counts[-1]
        at += [total] * (len(whole) + 1 - len(at))
        if self.keeps_spaces:  # the last space before a word belongs to the word only if the word has begun
            for run in _SPACES.finditer(whole):
                counts, i = self.word_counts(self.words(run[0])[0][0]), 0
                for k, c in enumerate(run[0], run.start()):
                    i += len(c.encode())
                    at[k + 1] = at[run.start()] + counts[i - 1]
        if alike:
            return at[1:]
        out, end, word = [], 0, 0
        for unit, form in zip(units, forms):
            if len(unit) > 1:  # a cut inside a composed character leaves another character
                while word + 1 < len(starts) and starts[word + 1][0] < end:
                    word += 1
                start, before = starts[max(0, word - 1)]
                out += [before + self._length(whole[start:end] + self.form(unit[:i])) for i in range(1, len(unit))]
            end += len(form)
            out.append(at[end])
        return out

    def _length(self, text: str) -> int:
        """Tokens of a normalized text."""
        return len(self.normalized.encode(text, add_special_tokens=False).ids)

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens at every character end."""
        out, start, before = [], 0, 0
        for found in self.special.finditer(text):
            counts = self._plain_counts(text[start : found.end() - 1])  # a cut special string is plain text
            out += [before + n for n in counts]
            before += (counts[found.start() - start - 1] if found.start() > start else 0) + 1
            out.append(before)
            start = found.end()
        return out + [before + n for n in self._plain_counts(text[start:])]

    def values_of(self, pieces: list[str]) -> list[list[int]]:
        """Of each piece: byte position and count, by turns, wherever the count changes after a character, and at the end."""
        out = [[]] * len(pieces)
        for i in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[i]
            counts, end, values = self.prefix_counts(piece), 0, []
            if piece.isascii():
                out[i] = [x for end, n, following in zip(range(1, len(piece) + 1), counts, [*counts[1:], None]) if n != following for x in (end, n)]
                continue
            for c, n, following in zip(piece, counts, [*counts[1:], None]):
                end += 1 if c < "\x80" else len(c.encode())
                if n != following:
                    values += (end, n)
            out[i] = values
        return out


@lru_cache(maxsize=2)
def prefix_encoder(spec: str) -> PrefixEncoder:
    """The worker's encoder of a tokenizer, kept between its tasks."""
    return PrefixEncoder(spec)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """For each row of docs(doc_id, text): the exact token count of every prefix.

    `ends` are byte positions in UTF-8, ascending; `counts` has the tokens of
    every prefix that is longer than the end before and no longer than its own.
    Counts can fall as a text goes on, where a longer token takes the place of
    shorter ones.

    A null or empty text has no ends and no tokens. Repeated rows each give a
    row; other columns are not read. `tokenizer` is the JSON text of a
    tokenizers file with a byte-level BPE model.
    """

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer)
        for texts in text_slices(batches):
            starts, slots, lengths = encoder.piece_counts(texts)
            values = encoder.ids[spread(encoder.starts[slots], lengths)].astype(np.int64).reshape(-1, 2)
            runs = np.append(0, np.cumsum(lengths // 2))
            tokens = np.append(0, np.cumsum(values[runs[1:] - 1, 1]))
            firsts = np.searchsorted(starts, texts.bounds)
            pieces = np.diff(firsts)
            ends = values[:, 0] + np.repeat(starts - np.repeat(texts.bounds[:-1], pieces), lengths // 2)
            counts = values[:, 1] + np.repeat(tokens[:-1] - np.repeat(tokens[firsts[:-1]], pieces), lengths // 2)
            lists = [pa.ListArray.from_arrays(runs[firsts].astype(np.int32), x.astype(np.int32)) for x in (ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [texts.rows["doc_id"].cast(pa.int64()), pa.array(np.diff(texts.bounds)), *lists],
                ["doc_id", "n_bytes", "ends", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(tables, SCHEMA)


def token_total(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(ends: Column, counts: Column, budget: int) -> Column:
    """Length in bytes of the longest prefix that has at most `budget` tokens."""
    fitting = F.zip_with(ends, counts, lambda end, n: F.when(n <= budget, end))
    return F.coalesce(F.array_max(fitting), F.lit(0)).cast("long")


def count_at(text: str, ends: list[int], counts: list[int], n_chars: int) -> int:
    """Tokens of text[:n_chars], read from the text's row."""
    cut = len(text[:n_chars].encode())
    return counts[int(np.searchsorted(ends, cut))] if cut else 0
