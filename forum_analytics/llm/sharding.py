"""Even shards that keep linked documents together, by balanced label propagation.

A document's label is its shard.  In each pass, documents apart from most of
their group ask to move to the shard where most of it is.  Shards stay full,
so moves are granted in matched numbers: against documents that want to go the
other way, or against documents without links.  Passes end when no fewer links
are cut.

The first labels come from packing whole groups, largest first: groups of one
size are interchangeable, so how many of each size a shard takes is settled
from the counts per size alone.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.llm.common import read_table, stage, with_position

SHARDS = 16


def pack(stock: dict[int, int], quotas: list[int]) -> tuple[dict[int, list[int]], list[int]]:
    """How many of the ``stock`` (size: count) each shard takes whole, by size, and the room that stays in each shard.

    What is left over is larger than the room of any shard, so it is fewer
    groups than there are shards.
    """
    left = dict(sorted(stock.items(), reverse=True))
    taken, rooms = {size: [0] * len(quotas) for size in left}, []
    for shard, room in enumerate(quotas):
        for size in [size for size in left if size <= room]:
            count = min(left[size], room // size)
            taken[size][shard] = count
            room -= count * size
            left[size] -= count
            if not left[size]:
                del left[size]
        rooms.append(room)
    return taken, rooms


def passed(ends: Column, place: Column) -> Column:
    """How many of the rising ``ends`` lie at or before ``place``."""
    return F.size(F.filter(ends, lambda end: end <= place))


def cut_links(held: DataFrame) -> int:
    """Pairs of linked documents in different shards, from the rows of ``held`` (_group, shard, count)."""
    apart = F.col("count") * (F.sum("count").over(Window.partitionBy("_group")) - F.col("count"))
    return int(held.select(apart.cast("decimal(38,0)").alias("apart")).agg(F.sum("apart")).first()[0] or 0) // 2


def grants(asked: dict[tuple[int, int], int], free: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Which of the documents that ask to move may, as ``(shard, wish, from, to, new shard)`` with ranks among equal wishes.

    ``asked`` counts the wishes by shard and wished shard, ``free`` the
    documents without links by shard, whose wish is -1.  As many documents
    enter a shard as leave it.
    """
    moves, used = [], dict.fromkeys(free, 0)
    for (shard, wish), count in sorted(asked.items()):
        matched = min(count, asked.get((wish, shard), 0))
        swapped = min(count - matched, free.get(wish, 0) - used.get(wish, 0))
        if matched + swapped:
            moves.append((shard, wish, 0, matched + swapped, wish))
        if swapped:
            moves.append((wish, -1, used[wish], used[wish] + swapped, shard))
            used[wish] += swapped
    return moves


def propagate(placed: DataFrame) -> DataFrame:
    """Move the rows of the written table ``placed`` (_row, _group, shard) until no fewer links are cut; shard sizes stay.

    What reaches the driver is one number per pair of shards.
    """
    before, cut = placed, None
    while True:
        held = stage(placed.groupBy("_group", "shard").count(), "shard-groups")
        now = cut_links(held)
        if cut is not None and now >= cut:
            return before
        if not now:
            return placed
        group = Window.partitionBy("_group")
        # Where two shards hold as much of a group, a hash decides, so that wishes go both ways.
        most = F.max(F.struct("count", F.xxhash64("_group", "shard", F.lit(now)), "shard")).over(group)["shard"]
        wishes = held.select("_group", "shard", "count", F.when(F.sum("count").over(group) == 1, -1).otherwise(most).alias("_wish"))
        wishes = stage(wishes.where("_wish != shard"), "shard-wishes")
        asked = {(r["shard"], r["_wish"]): r["n"] for r in wishes.groupBy("shard", "_wish").agg(F.sum("count").alias("n")).collect()}
        free = {shard: asked.pop((shard, wish)) for shard, wish in list(asked) if wish == -1}
        moves = grants(asked, free)
        if not moves:
            return placed
        asking = stage(placed.join(wishes.drop("count"), ["_group", "shard"]).select("_row", "shard", "_wish"), "shard-asking")
        table = placed.sparkSession.createDataFrame(moves, "shard int, _wish int, _from long, _to long, _new int")
        ranked = with_position(asking, ["shard", "_wish"], ["_row"], "_rank").join(F.broadcast(table), ["shard", "_wish"])
        moved = ranked.where("_rank >= _from and _rank < _to").select("_row", "_new")
        columns = [F.coalesce("_new", "shard").alias("shard") if c == "shard" else c for c in placed.columns]
        before, cut = placed, now
        placed = stage(placed.join(moved, "_row", "left").select(*columns), "shard-rows")


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in it) to a written table with a ``_group``.

    The numbers of rows of any two shards differ by at most one.  Rows of one
    group share a shard, but for fewer than ``shards`` groups that fit nowhere
    whole; a group larger than a shard is packed as full shards and a rest.
    Needs a unique ``_row``.
    """
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    # Fewer groups than shards can be larger than a shard.
    large = [r["_group"] for r in rows.groupBy("_group").count().where(F.col("count") > quotas[0]).collect()]
    full = F.lit(max(1, quotas[-1]))
    numbered = with_position(rows, ["_group"], ["_row"], "_member")
    piece = F.when(F.col("_group").isin(large), F.floor(F.col("_member") / full)).otherwise(F.lit(0)).cast("long")
    members = stage(numbered.withColumn("_piece", piece), "shard-members")
    pieces = stage(members.groupBy("_group", "_piece").agg(F.count("*").alias("_size")), "shard-pieces")
    stock = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}
    taken, rooms = pack(stock, quotas)

    # Pieces that fit nowhere whole are laid row by row into the room that stays, the largest first.
    plan, line = [], 0
    for size, counts in taken.items():
        plan.append((size, list(accumulate(counts)), line))
        line += (stock[size] - sum(counts)) * size
    order = sorted(range(shards), key=lambda shard: -rooms[shard])
    room_ends = F.array(*(F.lit(end).cast("long") for end in accumulate(rooms[shard] for shard in order)))
    table = rows.sparkSession.createDataFrame(plan, "_size long, _ends array<long>, _line long")
    ranked = with_position(pieces, ["_size"], ["_group", "_piece"], "_place").join(F.broadcast(table), "_size")
    over = F.col("_place") - F.element_at("_ends", -1)
    homes = ranked.select(
        "_group",
        "_piece",
        F.when(over < 0, passed(F.col("_ends"), F.col("_place"))).alias("_home"),
        (F.col("_line") + over * F.col("_size")).alias("_line"),
    )
    in_piece = F.when(F.col("_group").isin(large), F.col("_member") % full).otherwise(F.col("_member"))
    rest = F.get(F.array(*map(F.lit, order)), passed(room_ends, F.col("_line") + in_piece))
    placed = members.join(homes, ["_group", "_piece"]).select(*rows.columns, F.coalesce("_home", rest).alias("shard"))
    return with_position(propagate(stage(placed, "shard-rows")), ["shard"], ["_row"], "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 16 shards of equal row counts, equal texts together; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        F.monotonically_increasing_id().alias("_row"),
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("_group"),
    )
    return balanced_shards(stage(rows, "shard-documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
