"""Near words by index against all changed spellings, and groups on small made-up texts."""

import random

import numpy as np
import pytest

from forum_analytics.llm import spelling_variants as sv
from forum_analytics.llm.common import stage


def changed(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i + (not more) :] for i in range(len(word) + 1) for c in letters for more in (0, 1)}
    return (cut | put) - {word}


def test_suffix_order():
    text = np.array([0, 2, 1, 2, 1, 0, 2, 1, 0])
    assert sv.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("size", [50, sv.INDEX_WORDS])
def test_all_near_words_are_found_once(spark, monkeypatch, size):
    # Few letters give many near words; the small index size splits every common ending.
    monkeypatch.setattr(sv, "INDEX_WORDS", size)
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(1500)} | {"x" * 3000, "x" * 3001})
    table = stage(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"), "test-words")
    found = [tuple(r) for r in sv.near_words(table).collect()]
    known = {w: i for i, w in enumerate(words)}
    pairs = {(w, x, known[x]) for w in words if len(w) < 10 for x in changed(w, "abé") if x in known}
    pairs |= {("x" * a, "x" * b, known["x" * b]) for a, b in ((3000, 3001), (3001, 3000))}
    assert len(found) == len(pairs) and set(found) == pairs


def test_forms_and_roots(spark):
    # Made-up spellings: "example" is common, "exampel" far, "exmple" and "exmples" form a chain.
    texts = ["Example " * 130, "exmple, " * 25, "exmples\n" * 5, "exampel " * 9, "rarely " * 4, "short " * 50, None, "", "example" + "é " * 3]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = {r["word"]: tuple(r)[1:] for r in sv.spelling_variants(docs).collect()}
    assert found == {
        "example": (None, "example", 130, 1, None),
        "exmple": ("example", "example", 25, 2, 130),
        "exmples": ("exmple", "example", 5, 1, 25),
        "exampel": (None, "exampel", 9, 0, None),
    }
    assert sv.spelling_variants(docs.limit(0)).count() == 0
