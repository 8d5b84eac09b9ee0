"""Discussion trees, influence along replies and the title words of busy days, against plain recomputation."""

import random

import numpy as np
import pytest

from forum_analytics.operators.graphs import link_influence, tree_positions
from forum_analytics.plans import inputs, replies


def positions(spark, links):
    table = spark.createDataFrame(links, "id string, parent string")
    return {r["id"]: (r["top"], r["depth"]) for r in tree_positions(table).collect()}


def test_a_chain_of_ten_thousand_links(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(10_000)]
    found = positions(spark, random.Random(1).sample(chain, len(chain)))
    assert found == {f"n{i}": ("n0", i + 1) for i in range(10_000)}


def test_circles_and_what_hangs_on_them_have_no_place(spark):
    links = [("a", "c"), ("b", "a"), ("c", "b"), ("d", "a"), ("e", "d"), ("self", "self"), ("top", "absent"), ("x", "top"), ("y", None)]
    lost = dict.fromkeys(["a", "b", "c", "d", "e", "self"], (None, None))
    assert positions(spark, links) == lost | {"top": ("top", 1), "x": ("top", 2), "y": ("y", 1)}
    assert positions(spark, []) == {}


def test_influence_matches_matrix_iteration(spark):
    rng = random.Random(2)
    pairs = {(rng.randrange(30), rng.randrange(40)) for _ in range(90)}
    links = [(f"a{g}", f"a{r}", rng.randint(1, 9)) for g, r in pairs if g != r]
    found = {r["node"]: r for r in link_influence(spark.createDataFrame(links, "giver string, receiver string, weight long")).collect()}
    names = sorted({n for g, r, _ in links for n in (g, r)})
    weights = np.zeros((len(names), len(names)))
    for giver, receiver, weight in links:
        weights[names.index(giver), names.index(receiver)] = weight
    given = weights.sum(1)
    shares = np.divide(weights, given[:, None], out=np.full_like(weights, 1 / len(names)), where=given[:, None] > 0)
    state = np.full(len(names), 1 / len(names))
    for _ in range(20):
        state = 0.15 / len(names) + 0.85 * state @ shares
    assert [found[n]["influence"] for n in names] == pytest.approx(state.tolist(), abs=1e-12)
    assert [found[n]["received"] for n in names] == weights.sum(0).tolist()


def test_only_replies_between_two_known_authors_count(spark, sf_small):
    # Made-up comments: b and c answer a; d is deleted, e answers themself, f answers something absent.
    rows = [("1", "t3_s", "a", "In"), ("2", "t1_1", "b", "In"), ("3", "t1_1", "c", "Out"), ("4", "t1_2", "[deleted]", "In"),
            ("5", "t1_5", "e", "In"), ("6", "t1_9", "f", "In"), ("7", "t1_4", "a", "In"), ("8", "t1_3", None, "In"), ("9x", "t1_3", "b", "In")]
    comments = spark.createDataFrame(rows, "id string, parent_id string, author string, subreddit string")
    links = replies.author_replies(comments, spark.createDataFrame([("In",)], "subreddit string"),
                                   spark.createDataFrame([("s", "z")], "id string, author string"))
    assert sorted(map(tuple, links.collect())) == [("a", "z", 1), ("b", "a", 1), ("b", "c", 1)]
    found = replies.author_reply_influence(spark, sf_small).toPandas()
    assert abs(found["influence"].sum() - 1) < 1e-9 and not found["author"].duplicated().any()
    assert found["replies"].sum() < inputs.comments(spark, sf_small).count()


def test_rounds_move_no_names(spark, monkeypatch):
    from forum_analytics.operators import graphs

    tables = []
    stage = graphs.stage_table
    monkeypatch.setattr(graphs, "stage_table", lambda df, job: tables.append(df.dtypes) or stage(df, job))
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "giver string, receiver string, weight long")
    assert graphs.link_influence(links, rounds=2).count() == 3
    # Only the first table, written before the rounds, holds names.
    assert [any(kind == "string" for _, kind in table) for table in tables] == [True, False, False, False]
