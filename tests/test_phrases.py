"""Repeated lines equal those found by trying every run of words of every text."""

import random

import pytest

from forum_analytics.operators.phrases import _shared_starts, repeated_lines
from forum_analytics.plans.sentiment_reports import line_moods

SCHEMA = "id string, author string, words array<string>"


def lines_by_trial(rows, top, shortest=4):
    held = {}
    for key, author, words in rows:
        for i in range(len(words)):
            for j in range(i + shortest, len(words) + 1):
                held.setdefault(tuple(words[i:j]), []).append((key, author))
    people = {line: len({a for _, a in h if a is not None}) for line, h in held.items()}
    inner = {(part, n) for line, n in people.items() for part in (line[1:], line[:-1])}
    found = [(-n, -len(set(held[line])), " ".join(line), {k for k, _ in held[line]}) for line, n in people.items()
             if n > 1 and (line, n) not in inner]
    return [(rank, text, len(text.split()), -n, -c, ids) for rank, (n, c, text, ids) in enumerate(sorted(found, key=lambda f: f[:3])[:top], 1)]


def made_up_texts(seed):
    """Texts of few words and a longer passage that is copied whole or in part."""
    rng = random.Random(seed)
    passage = [rng.choice("abcdefgh") for _ in range(30)]
    rows = [("empty", "u1", []), ("short", "u2", ["a", "b"])]
    for i in range(60):
        words = [rng.choice("abc") for _ in range(rng.randrange(12))]
        if i % 4 == 0:
            cut = sorted(rng.sample(range(31), 2)) if i % 8 else (0, 30)
            words += passage[cut[0]:cut[1]]
        rows.append((str(i), rng.choice([None, "u1", "u2", "u3", "u4", "u5"]), words))
    return rows


@pytest.mark.parametrize("seed, top, first_look", [(1, 10, 3), (2, 100, 20), (3, 5000, 2000)])
def test_lines_equal_those_found_by_trial(spark, seed, top, first_look):
    rows = made_up_texts(seed)
    lines, holders = repeated_lines(spark.createDataFrame(rows, SCHEMA), top, first_look=first_look)
    ids = {}
    for rank, key in holders.collect():
        ids.setdefault(rank, set()).add(key)
    assert [(*r, ids[r[0]]) for r in sorted(map(tuple, lines.collect()))] == lines_by_trial(rows, top)


def test_moods_of_texts_with_and_without_a_line(spark):
    quote = "we catch them all".split()
    rows = [("1", "u1", quote), ("2", "u2", ["so", *quote]), ("3", "u3", ["no"]), ("4", None, quote), ("5", "u1", [])]
    labels = [("1", "positive"), ("2", "negative"), ("3", "negative"), ("4", "positive"), ("5", "neutral")]
    moods = line_moods(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "id string, sentiment string"))
    assert [tuple(r) for r in moods.collect()] == [(1, "we catch them all", 4, 2, 3, 2 / 3, 0.0)]


def test_texts_without_repeated_lines(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_moods(empty, spark.createDataFrame([], "id string, sentiment string")).collect() == []


def test_starts_are_shuffled_once(spark):
    plan = _shared_starts(spark.createDataFrame(made_up_texts(1), SCHEMA), 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(start" in plan
