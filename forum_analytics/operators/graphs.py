"""Graph operators for discussions: the tree each reply hangs in, and influence along replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_analytics.sources.stages import drop_stages, stage_table


def tree_positions(links: DataFrame, job: str = "tree_positions") -> DataFrame:
    """``(id, top, depth)`` of every node in ``links`` (id, parent), whose ids are all different.

    A node whose parent is null or absent is the top of its own tree, at depth
    1.  Nodes whose chain of parents runs into a circle get nulls.

    Every open node points to an ancestor, at first its parent.  In each pass
    it takes over that ancestor's pointer, which doubles the distance, so a
    chain of n links takes about log2(n) passes.  Each pass settles at least
    one node until only those that lead into a circle are left.
    """
    present = links.select(F.col("id").alias("parent"), F.lit(True).alias("_present"))
    start = links.select("id", "parent").join(present, "parent", "left")
    is_top = F.col("_present").isNull()
    nodes = stage_table(start.select(
        "id", F.when(is_top, F.col("id")).otherwise(F.col("parent")).alias("up"),
        F.when(is_top, 0).otherwise(1).cast("bigint").alias("steps"), is_top.alias("settled")), job)
    settled = nodes.filter("settled")
    unsettled = nodes.filter("not settled")
    while True:
        ahead = settled.unionByName(unsettled).select(
            F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("settled").alias("_settled"))
        moved = stage_table(unsettled.join(ahead, "up").select(
            "id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_settled").alias("settled")), job)
        if not moved.filter("settled").limit(1).count():
            break
        settled, unsettled = settled.unionByName(moved.filter("settled")), moved.filter("not settled")
    drop_stages(moved)
    found = settled.select("id", F.col("up").alias("top"), (F.col("steps") + 1).cast("int").alias("depth"))
    return found.unionByName(unsettled.select("id", F.lit(None).cast("string").alias("top"), F.lit(None).cast("int").alias("depth")))


def link_influence(links: DataFrame, rounds: int = 20, damping: float = 0.85, job: str = "influence") -> DataFrame:
    """``(node, received, influence)`` of every node in ``links`` (giver, receiver, weight), whose pairs are all different.

    All nodes start alike.  In each round a node passes its influence on to
    those it links to, by weight; the influence of nodes that link to nobody
    is spread evenly, and so is the share ``1 - damping`` of the whole, which
    always sums to 1.
    """
    ends = links.select(F.col("receiver").alias("node"), "weight", F.lit(False).alias("gives")).unionByName(
        links.select(F.col("giver").alias("node"), F.lit(0).cast("bigint").alias("weight"), F.lit(True).alias("gives")))
    # The rounds move numbers instead of names.
    nodes = stage_table(ends.groupBy("node").agg(F.sum("weight").alias("received"), F.max("gives").alias("gives")).withColumn(
        "number", F.monotonically_increasing_id()), job)
    count = max(nodes.count(), 1)
    totals = links.groupBy("giver").agg(F.sum("weight").alias("_total"))
    shares = stage_table(
        links.join(totals, "giver")
        .join(nodes.select(F.col("node").alias("giver"), F.col("number").alias("from")), "giver")
        .join(nodes.select(F.col("node").alias("receiver"), F.col("number").alias("to")), "receiver")
        .select("from", "to", (F.col("weight") / F.col("_total")).alias("share")), job)
    table, state = None, nodes.select("number", "gives", F.lit(1.0 / count).alias("influence"))
    for _ in range(rounds):
        silent = state.filter("not gives").agg(F.sum("influence")).first()[0] or 0.0
        giving = state.filter("gives").select(F.col("number").alias("from"), "influence")
        passed = shares.join(giving, "from").groupBy(F.col("to").alias("number")).agg(
            F.sum(F.col("influence") * F.col("share")).alias("_passed"))
        even = F.lit((1 - damping + damping * silent) / count)
        state = state.join(passed, "number", "left").withColumn(
            "influence", even + damping * F.coalesce("_passed", F.lit(0.0))).drop("_passed")
        state = stage_table(state, job)
        if table is not None:
            drop_stages(table)
        table = state
    drop_stages(shares)
    return nodes.join(state.select("number", "influence"), "number").select("node", "received", "influence")
