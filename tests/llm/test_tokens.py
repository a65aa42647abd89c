"""Encoding operators against the tokenizers library itself."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from metagame.llm import prefix_counts, token_files, tree_encoding
from metagame.llm.token_tables import PieceEncoder, read_tokenizer
from metagame.session import scratch_folder
from tests.llm.rows import TEXTS, by_id, documents


@pytest.fixture(scope="module")
def byte_level(spark):
    return read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def word_level(spark):
    return read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def random_texts(n, seed=1):
    rng = random.Random(seed)
    parts = [" ", "  ", "\n", "\t", ".", ",", "'s", "'", "a", "the", "Wort", "é", "è", "日", "12", "<|endoftext|>", " ", "!!", "é", "\x1c"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("level", ["byte_level", "word_level"])
def test_pieces_encode_as_the_whole_text(level, request):
    spec = request.getfixturevalue(level)
    library, encoder = Tokenizer.from_str(spec), PieceEncoder(spec)
    for text in [*filter(None, TEXTS), *random_texts(3000)]:
        assert encoder.encode_text(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_tree_joins_encode_as_the_whole_text(byte_level, monkeypatch):
    library = Tokenizer.from_str(byte_level)
    monkeypatch.setattr(tree_encoding, "PART", 50)
    monkeypatch.setattr(tree_encoding, "WINDOW", 18)
    unsplit = ["".join(random.Random(i).choices("abcdeinrst", k=400)) for i in range(50)]
    for text in [*filter(None, TEXTS), *map("".join, zip(*[iter(random_texts(6000, seed=2))] * 6)), *unsplit]:
        assert tree_encoding.encode_long(text, byte_level).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_addresses_of_cluster_stores():
    assert token_files.located("s3a://lake/x/y?region=eu-west-1")[1] == "lake/x/y"
    assert token_files.located("/shared/x:y")[1] == "/shared/x:y"
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        token_files.located("unknown://x/y")


def test_long_texts_of_any_characters_are_cut_and_joined(spark, byte_level):
    text = "a😀é " * 30_000
    row = tree_encoding.encode(documents(spark, [text]), byte_level).first()
    assert row.text == text and list(row.ids) == Tokenizer.from_str(byte_level).encode(text, add_special_tokens=False).ids


def test_digests_of_short_long_and_repeated_texts(spark, byte_level):
    long = "the nights are long; " * 5000 + "x" * 70_000
    docs = documents(spark, [*TEXTS, long])
    docs = docs.unionByName(docs.where("doc_id >= 12"))
    library = Tokenizer.from_str(byte_level)
    rows = tree_encoding.encode_digests(docs, byte_level).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(14), 12, 13])
    for row in rows:
        text = [*TEXTS, long][row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert {r.doc_id: r.text for r in tree_encoding.encode(docs, byte_level).collect()}[13] == long


def test_prefix_tables_answer_every_cut(spark, word_level):
    library = Tokenizer.from_str(word_level)
    rows = by_id(prefix_counts.prefix_counts(documents(spark), word_level))
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert rows[i]["n_bytes"] == len(text.encode())
        for n in range(0, len(text) + 1, 1 if len(text) < 80 else 37):
            expected = len(library.encode(text[:n], add_special_tokens=False).ids)
            assert prefix_counts.count_at(text, rows[i]["ends"], rows[i]["counts"], n) == expected


def test_longest_prefix_within_a_budget(spark, word_level):
    rows = prefix_counts.prefix_counts(documents(spark, ["one two three, four", "", None]), word_level)
    found = rows.select("doc_id", prefix_counts.bytes_within(rows["ends"], rows["counts"], 3).alias("n"), prefix_counts.token_total(rows["counts"]).alias("all"))
    assert sorted(map(tuple, found.collect())) == [(0, 13, 5), (1, 0, 0), (2, 0, 0)]


@pytest.mark.parametrize("level", ["byte_level", "word_level"])
def test_counts_inside_pieces_equal_those_of_cut_texts(level, request):
    spec = request.getfixturevalue(level)
    library, encoder = Tokenizer.from_str(spec), prefix_counts.PrefixEncoder(spec)
    parts = ["'re", "'ll", "r", "x", "e", "\u0301", "\u0323", "か", "\u3099", "İ", "Σ", " ", "\n", "\u1112\u1161\u11ab", "!", "'", "1", "<|endoftext|>", "=", "\u0338"]
    rng = random.Random(3)
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)]
    for text in [*random_texts(300), *mixed, *("".join(rng.choices("etaoinshr", k=40)) for _ in range(100))]:
        cut = library.encode_batch([text[: i + 1] for i in range(len(text))], add_special_tokens=False)
        assert encoder.prefix_counts(text) == [len(x.ids) for x in cut], repr(text)


def test_budget_cuts_a_text_without_spaces(spark, word_level):
    library = Tokenizer.from_str(word_level)
    texts = ["日本語のテキストと中文的文字。" * 30, "QmFzZTY0IHRleHQ" * 40, "some words before " + "ünïcödé" * 50]
    rows = prefix_counts.prefix_counts(documents(spark, texts), word_level)
    found = by_id(rows.select("doc_id", prefix_counts.bytes_within(rows["ends"], rows["counts"], 50).alias("n")))
    for i, text in enumerate(texts):
        fits = [n for n in range(len(text) + 1) if len(library.encode(text[:n], add_special_tokens=False).ids) <= 50]
        assert found[i]["n"] == len(text[: fits[-1]].encode()) > 50


def test_token_files_read_back(spark, byte_level):
    library = Tokenizer.from_str(byte_level)
    docs = documents(spark).repartition(3)
    index = token_files.write_token_files(docs, byte_level, scratch_folder(spark, "token-files"), length=16)
    rows, start = by_id(token_files.read_documents(index)), 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        assert rows[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        file = token_files.SequenceFile(rows[i]["file"])
        assert file.ids(rows[i]["position"], len(ids)).tolist() == ids
        start += len(ids)
    file = token_files.SequenceFile(rows[0]["file"])
    masks = np.concatenate([b["mask"].flatten().to_numpy(zero_copy_only=False) for b in file.batches])
    assert masks.sum() == sum(r["n_tokens"] for r in rows.values() if r["file"] == rows[0]["file"])
    assert np.shares_memory(file.flat[0], file.ids(0, 1))


def test_no_documents(spark, byte_level):
    none = documents(spark).limit(0)
    index = token_files.write_token_files(none, byte_level, scratch_folder(spark, "token-files"))
    assert token_files.read_documents(index).count() == 0
    assert tree_encoding.encode_digests(none, byte_level).count() == 0
    assert prefix_counts.prefix_counts(none, byte_level).count() == 0
