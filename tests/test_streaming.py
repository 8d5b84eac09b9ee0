"""Additive stream views: what a micro-batch changes when versions arrive late, anew or again."""

from __future__ import annotations

from forum_analytics.streaming.deltas import unit_changes
from forum_analytics.streaming.versions import VersionLog


def test_only_newer_versions_change_units(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path / "versions"))
    batches = [
        [("a", 5, ["x"]), ("b", 5, ["x", "y"]), ("c", 5, []), ("d", 5, ["z"])],
        # a moves on, b arrives late, c appears in a unit, d comes again, e is new and has two versions.
        [("a", 6, ["y"]), ("b", 4, ["z"]), ("c", 7, ["x"]), ("d", 5, ["z"]), ("e", 1, ["x"]), ("e", 2, ["w"])],
        [("a", 5, ["x"]), ("e", 3, [])],
    ]
    expected = [{"x": 2, "y": 1, "z": 1}, {"y": 1, "w": 1}, {"w": -1}]
    for batch, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "id string, retrieved_on long, units array<string>"), batch)
        assert {r.unit: r.delta for r in unit_changes(log, batch).collect()} == expected[batch]
    # A replayed batch finds the same changes.
    assert {r.unit: r.delta for r in unit_changes(log, 1).collect()} == expected[1]
