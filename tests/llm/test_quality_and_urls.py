"""Quality rules and url rules against plain Python."""

import random
import re
import struct
from collections import defaultdict

import xxhash

from metagame.llm import quality_lines, url_rules
from tests.llm.rows import TEXTS, by_id, documents


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_figures_of_odd_and_repetitive_texts(spark):
    rng = random.Random(5)
    texts = [*TEXTS, *("".join(rng.choice(["a ", "b ", "c ", "d\n", "e# "]) for _ in range(rng.randint(5, 400))) for _ in range(60))]
    rows = by_id(quality_lines.quality_rules(documents(spark, texts)))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = figures(text)
        assert {k: rows[i][k] for k in expected} == expected, repr(text)
        assert not (rows[i]["base_failed"] and rows[i]["kept"])


def test_template_lines_go_and_empty_shells_with_them(spark):
    notice = "All rights reserved by the owner of this site, 20{} edition"
    own = "\nthis document number {} has a line of its own that nobody else wrote today"
    texts = [notice.format(i) + own.format("x" * i) for i in range(12)] + [notice.format(99)] + ["a long text that is copied as it is, word by word\nall of it"] * 20
    docs = documents(spark, texts).withColumn("source", quality_lines.F.lit("one"))
    rows = by_id(quality_lines.quality_rules(docs, max_documents=10))
    assert all(rows[i]["kept"] and len(rows[i]["removed_lines"]) == 1 for i in range(12))
    assert not rows[12]["kept"] and not rows[12]["base_failed"]
    assert all(rows[i]["kept"] and not rows[i]["removed_lines"] for i in range(13, 33))
    kept = by_id(quality_lines.apply_quality_rules(docs, max_documents=10))
    assert set(kept) == set(rows) - {12}
    assert kept[3]["text"] == own.format("xxx").strip()
    assert quality_lines.quality_rules(docs.limit(0)).count() == 0


def test_long_notices_go_and_near_copies_stay(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(10**9):x}y" for _ in range(n))
    notice, article = words(40), [words(60) for _ in range(5)]
    texts = [f"{notice}\n{words(30)}" for _ in range(150)] + [notice] + ["\n".join([*article, f"copy {'x' * i}"]) for i in range(150)]
    docs = documents(spark, texts).withColumn("source", quality_lines.F.lit("one"))
    rows = by_id(quality_lines.quality_rules(docs))
    assert all(rows[i]["kept"] and len(rows[i]["removed_lines"]) == 1 for i in range(150))
    assert not rows[150]["kept"] and not rows[150]["base_failed"]
    assert all(rows[i]["kept"] and not rows[i]["removed_lines"] for i in range(151, 301))


def test_notices_of_any_length_go_from_short_pages(spark):
    rng = random.Random(10)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(n))
    notices = {400: words(400), 1000: words(1000)}
    texts = [f"{notice}\n{words(30)}" for notice in notices.values() for _ in range(60)] + [*notices.values()]
    docs = documents(spark, texts).withColumn("source", quality_lines.F.expr("if(doc_id < 60 or doc_id = 120, 'a', 'b')"))
    rows = by_id(quality_lines.quality_rules(docs))
    assert all(rows[i]["kept"] and len(rows[i]["removed_lines"]) == 1 for i in range(120))
    assert not rows[120]["kept"] and not rows[121]["kept"]


def chained_hash(*values):
    """Spark's xxhash64 of several values, as a signed number."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else struct.pack("<q", value), seed)
    return seed - (seed >> 63 << 64)


def removed_words(texts, hosts, max_documents, max_share):
    """Words that each document loses, by going through every line of every host."""
    key = lambda line: re.sub("[0-9]+", "0", " ".join(line.lower().split()))
    lines = {t: [x for x in t.split("\n") if x.split()] for t in texts}

    def sketch(line):
        words = [chained_hash(w) for w in line.split()]
        return chained_hash(*words) if len(words) < 5 else min(chained_hash(*words[i : i + 5]) for i in range(len(words) - 4))

    sketches = {x: sketch(x) for t in texts for x in lines[t]}
    holders = defaultdict(set)
    for text, host in zip(texts, hosts):
        for line in lines[text]:
            holders[host, key(line)].add(text)
    gone = set()
    for (host, k), found in holders.items():
        rests = {min((sketches[x] for x in lines[t] if key(x) != k), default=None) for t in found}
        n_texts = len({t for t, h in zip(texts, hosts) if h == host})
        if len(found) > 2 and len(rests) > 1 and 10 * len(rests) >= len(found) and (len(found) > max_documents or len(found) > max_share * n_texts):
            gone.add((host, k))
    return [sum(len(x.split()) for x in lines[t] if (h, key(x)) in gone) for t, h in zip(texts, hosts)]


def test_shared_lines_equal_the_plain_rule(spark):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = [words(n) for n in (1, 3, 4, 5, 6, 30, 200)]
    article = [words(50) for _ in range(4)]
    own = lambda: [words(rng.randint(1, 20)) for _ in range(rng.randint(0, 3))]
    texts = ["\n".join(rng.sample(shared, rng.randint(0, 3)) + own()) for _ in range(150)]
    texts += ["\n".join([*article, words(2), f"Page  {i}"]) for i in range(40)] + texts[:20] + ["", " \n "]
    hosts = [rng.choice("aaab") for _ in texts]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, hosts)), "doc_id long, text string, source string")
    for limits in ((20, 0.5), (5, 0.1)):
        rows = by_id(quality_lines.quality_rules(docs, max_documents=limits[0], max_share=limits[1]))
        expected = removed_words(texts, hosts, *limits)
        assert 0 < sum(n > 0 for n in expected) < len(texts)
        for i, (text, n) in enumerate(zip(texts, expected)):
            assert bool(rows[i]["removed_lines"]) == (n > 0), i
            assert rows[i]["kept"] == (not rows[i]["base_failed"] and len(text.split()) - n >= 10), i


def test_repeated_rows_each_give_a_row(spark):
    docs = documents(spark, ["the same row is given twice, and each of them counts as one"])
    assert quality_lines.quality_rules(docs.union(docs)).count() == 2
    assert quality_lines.apply_quality_rules(docs.union(docs)).count() == 2


def test_small_and_hot_hosts_lose_their_notices(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(n))
    notice = words(12)
    texts = [f"{notice}\n{words(30)}" for _ in range(38)] + [words(30) for _ in range(3000)]
    docs = documents(spark, texts).withColumn("source", quality_lines.F.expr("if(doc_id < 8, 'small', 'hot')"))
    rows = by_id(quality_lines.quality_rules(docs))
    assert [i for i in rows if rows[i]["removed_lines"]] == sorted(range(38), key=list(rows).index)


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_longest_rule_wins_and_aliases_share_a_block(spark):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr/1?x=/en/": ("a.example.net", "/fr/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://b.org/fr/2#top": ("b.org", "/fr/2", "org/fr/", "allow"),
        "https://b.org/de/2#top": ("b.org", "/de/2", None, "block"),
        "https://b.org/es/2": ("b.org", "/es/2", None, "allow"),
        "https://c.org/both": ("c.org", "/both", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    links = [
        ("https://b.org/de/2", "https://short.example/2"),
        ("https://short.example/2", "https://example.com/de/2"),
        ("https://c.org/both", "https://example.com/de/3"),
        ("https://c.org/both", "https://example.net/en/3"),
        ("https://b.org/es/2", None),
    ]
    frame = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "clash")], "page_id long, url string, host string")
    rows = url_rules.judge_urls(frame, spark.createDataFrame(RULES, "host string, path string, action string"), spark.createDataFrame(links, "source string, target string"))
    found = sorted((r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in rows.collect())
    assert found == sorted([*enumerate(urls.values()), (0, next(iter(urls.values())))])


def test_links_inside_pages(spark):
    html = """<head><link rel="canonical" href="https://a.org/1"><META HTTP-EQUIV=refresh content="0; url=https://b.org/2"></head>"""
    pages = spark.createDataFrame([("u", html), ("v", None), (None, "<link rel=canonical href=/x>")], "url string, html string")
    assert sorted(map(tuple, url_rules.page_links(pages).collect())) == [("u", "https://a.org/1"), ("u", "https://b.org/2")]


def test_relative_and_escaped_links_are_resolved(spark):
    page = "https://a.org/x/y.html?q=1#top"
    targets = {
        "/page?a=1&amp;b=2": "https://a.org/page?a=1&b=2",
        "//b.org/&#x2F;n&#111;te": "https://b.org//note",
        "z": "https://a.org/x/z",
        "../up/./z/..": "https://a.org/up/",
        "?p=2": "https://a.org/x/y.html?p=2",
        "HTTP://c.org/1": "HTTP://c.org/1",
        "mailto:me": None,
    }
    pages = [(page, f'<link rel="canonical" href="{t}">') for t in targets] + [(page, '<base href="/b/"><meta http-equiv="refresh" content="0;url=new">'), ("https://d.org", "<link rel=canonical href=e>")]
    found = url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted([*filter(None, targets.values()), "https://a.org/b/new", "https://d.org/e"])
