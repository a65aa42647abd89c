"""Main text of pages: reading blocks, the field's probabilities against all labelings, and accuracy on held-out pages."""

import random
from itertools import product

import numpy as np
import pytest

from metagame.llm.main_text import Block, Model, _marginals, extract, fit, fit_blocks, page_blocks


def texts(html):
    return [b.text for b in page_blocks(html)]


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        ("", []),
        (" \n ", []),
        ("just  text &amp; more", ["just text & more"]),
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<title>t</title><script>var t='</p>'</script><style>p{}</style><p>&eacute;&nbsp;x</p>tail", ["é x", "tail"]),
        ("<div><p>a</div>b</p></i>c<!-- no --><![weird[ x]]>d", ["a", "b", "cd"]),
        ("<ul><li>a<li><a href=/>b</a></ul>", ["a", "b"]),
    ],
)
def test_blocks(html, expected):
    assert texts(html) == expected


def test_probabilities_and_best_labels_equal_all_labelings():
    rng = np.random.default_rng(3)
    scores, steps, sizes = rng.normal(size=(3, 5)), rng.normal(size=(2, 2)), np.array([5, 1, 3])
    scores[np.arange(5) >= sizes[:, None]] = 0
    main, pairs = _marginals(scores, sizes, steps)
    expected = np.zeros((2, 2))
    for row, size in enumerate(sizes):
        ways = list(product((0, 1), repeat=int(size)))
        value = np.array([sum(scores[row, i] * y for i, y in enumerate(way)) + sum(steps[a, b] for a, b in zip(way, way[1:])) for way in ways])
        chance = np.exp(value) / np.exp(value).sum()
        assert main[row, :size] == pytest.approx(chance @ np.array(ways))
        for way, p in zip(ways, chance):
            for a, b in zip(way, way[1:]):
                expected[a, b] += p
        model = Model({str(i): float(scores[row, i]) for i in range(size)}, steps.tolist())
        assert model.labels([Block("x", (str(i),), None) for i in range(size)]) == [y == 1 for y in ways[value.argmax()]]
    assert pairs == pytest.approx(expected)


def page(seed):
    """A made-up page and its main text."""
    rng = random.Random(seed)
    text = lambda: " ".join(rng.choices("one two three four five six".split(), k=rng.randint(2, 30))) + "."
    story = [text() for _ in range(rng.randint(1, 5))]
    main = "".join(f"<p>{x}</p>" for x in story) + f"<div class=comments data-main=false><p>{text()}</p></div>" * rng.randint(0, 1)
    shell = rng.choice(["<main data-main=true>{}</main>", "<div class=content data-main=true>{}</div>"])
    return f"<body data-main=false><nav><a href=/>{text()}</a></nav>{shell.format(main)}<footer>{text()}</footer>", " ".join(story)


def test_held_out_pages(spark):
    labelled = spark.createDataFrame([(page(i)[0],) for i in range(80)] + [(None,)], "html string")
    model = fit(labelled)
    held_out = [page(i) for i in range(100, 200)]
    rows = [(i, html.replace("data-main", "data-x"), "mine", i) for i, (html, _) in enumerate(held_out)] + [(100, None, "mine", 0), (100, "", "mine", 0)]
    found = extract(spark.createDataFrame(rows, "page_id long, html string, text string, n_chars long"), model).collect()
    assert len(found) == 102 and found[0].asDict().keys() == {"page_id", "n_chars", "text"}
    text = {row["page_id"]: row["text"] for row in found}
    assert text[100] == ""
    assert sum(text[i] == main for i, (_, main) in enumerate(held_out)) >= 98


def test_without_labelled_text(spark):
    none = spark.createDataFrame([], "html string")
    assert fit_blocks([page_blocks("<p>a</p>")]) == fit(none)
    assert fit(none).main_text("<article><p>a</p></article>") == ""
    assert extract(none, fit(none)).count() == 0
