"""Repair of small made-up conversations, each with faults put in on purpose."""

import random

from forum_analytics.llm import conversation_repair as cr


def test_edits_and_what_they_leave(spark):
    turns = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", " \n")],
        3: [(5, "tool", "A result."), (6, "assistant", "So it is.")],
        4: [(None, None, None)],
        5: [(0, "user", "Tell me more"), (1, "user", "Now.")],
    }
    rows = [(conv, *turn, "clash") for conv, some in turns.items() for turn in some]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    found = cr.repair_conversations(table).collect()
    summaries = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for r in found if not r["place"]}
    assert summaries == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 1, 8, "KDDI"),
        3: (0, 0, 0, 0, 1, 2, "RK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 1, 1, 3, "KR"),
    }
    left = {conv: [(r["role"], r["text"]) for r in sorted(found, key=lambda r: r["place"]) if r["conv_id"] == conv and r["place"]] for conv in turns}
    assert left == {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")],
        2: [("user", "Hi."), ("assistant", "")],
        3: [("user", "A result."), ("assistant", "So it is.")],
        4: [],
        5: [("user", "Tell me more"), ("assistant", "Now.")],
    }
    assert cr.repair_conversations(table.limit(0)).count() == 0


def test_bounds_never_exceed_the_cost():
    rng = random.Random(7)
    for _ in range(500):
        rows = [(rng.choice("suua-a"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 9))]
        for before in cr.FOLLOWS:
            assert cr.cheapest_edits(rows, before)[0] >= cr.least_costs(rows)[0]
