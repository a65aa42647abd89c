"""The corpus jobs over small tables that the tests write, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from metagame.llm import queries
from tests.llm.rows import TEXTS, by_id, documents
from tests.llm.test_corpus_models import tokens, without_repeats

ITEMS = {"b2": "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "b1": "Short item!", "b0": None, "b3": "found nowhere"}


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(30))
    filler = lambda n: " ".join(f"f{rng.randrange(500)}" for _ in range(n))
    return [*TEXTS, f"{filler(5)} {passage}", f"{passage}\n{filler(9)}", f"x {ITEMS['b2'].upper()} y, a short  item", f"{filler(300)} short item", filler(2500)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "https://a.net/x", None), (2, "https://b.com/y", '<link rel="canonical" href="https://a.net/x">'), (3, "https://b.com/z", ""), (4, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_texts_to_score_are_split_by_checksum(spark, folder, texts):
    rows = by_id(queries.language_model_scores(spark, folder))
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    assert any(held_out) and [rows[i]["held_out"] for i in range(len(texts))] == held_out
    assert {r["train_tokens"] for r in rows.values()} == {sum(len(tokens(t)) for t, held in zip(texts, held_out) if not held)}


def test_digest_of_the_words_that_stay(spark, folder, texts):
    rows = by_id(queries.repeat_removal(spark, folder))
    for i, (n_words, n_removed, kept) in enumerate(without_repeats(texts, 20)):
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept_sha256"]) == (n_words, n_removed, hashlib.sha256(" ".join(kept).encode()).hexdigest()), i


def test_benchmark_items_found_in_each_text(spark, folder, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    rows = by_id(queries.benchmark_contamination(spark, folder))
    for i, text in enumerate(texts):
        found, hit, items = words(text), set(), set()
        for item, wanted in ITEMS.items():
            wanted = words(wanted)
            n = min(13, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if wanted else set()
            for k in range(len(found) - n + 1):
                if tuple(found[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected = (len(found), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(found))
        assert tuple(rows[i][c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == expected, i


def test_fingerprints_as_hexadecimal_digits(spark, folder, texts):
    rows = by_id(queries.simhash_groups(spark, folder))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i]["fingerprint"] == f"{bits:016x}", i


def test_texts_over_the_token_limit(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rows = by_id(queries.token_counts(spark, folder))
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert max(counts) > 2048
    assert [(rows[i]["n_tokens"], rows[i]["over_limit"]) for i in range(len(texts))] == [(n, n > 2048) for n in counts]


def test_only_linked_pages_share_a_block(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {1: ("net/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow")}


def test_credentials_are_counted_by_kind(spark, tmp_path):
    # made up for the test
    access, digits = "AKIA" + "A1B2C3D4E5F6G7H8", "0123456789abcdef" * 2
    texts = [None, f"{digits} {access}", f"{access} {access} token = {digits}", f"{digits} {digits} {digits}", f"secret: {access}\npassword=not-a-short-one"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = by_id(queries.secret_spans(spark, str(tmp_path)))
    assert [tuple(rows[i][f"n_{k}"] for k in ("assign", "access", "hex")) for i in range(len(texts))] == [(0, 0, 0), (0, 1, 1), (1, 2, 1), (0, 0, 3), (2, 1, 0)]
