"""Sessionisation against a plain sort-and-scan, with a hot author and boundary gaps."""

from __future__ import annotations

import random

from forum_analytics.operators.sessions import sessionize


def _brute_force(rows, gap):
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    out = []
    for k, events in by_key.items():
        events.sort()
        start = end = events[0][0]
        ids = {events[0][1]}
        for t, i in events[1:]:
            if t - end > gap:
                out.append((k, start, end, len(ids)))
                start, ids = t, set()
            end = t
            ids.add(i)
        out.append((k, start, end, len(ids)))
    return sorted(out)


def test_sessions_match_a_sort_and_scan(spark):
    rng = random.Random(5)
    rows = []
    n = 0
    # One author holds most of the rows; repeated ids and equal times are included on purpose.
    for author, count in (("hot", 1500), ("a", 200), ("b", 50), ("c", 1)):
        t = 1_600_000_000
        for _ in range(count):
            t += rng.choice([0, 1, 60, 1799, 1800, 1801, 3600, 86_400])
            rows.append((author, t, f"c{n}"))
            if rng.random() < 0.05:
                rows.append((author, t, f"c{n}"))
            n += 1
    df = spark.createDataFrame(rows, "author string, t long, id string").repartition(7)
    got = sorted(tuple(r) for r in sessionize(df, "author", "t", "id", 1800).collect())
    assert got == _brute_force(rows, 1800)
