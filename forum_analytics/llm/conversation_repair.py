"""Cheapest repair of conversations that lost their form, by depth-first branch-and-bound.

A well-formed conversation is empty or has an optional system turn followed by
user and assistant turns in pairs.  Rows may be kept, given another role,
deleted or preceded by new empty turns, each at a cost; the search finds the
cheapest edits, and among those of equal cost the ones whose initials come
first in ASCII order.

A conversation may hold any share of all rows, so it is searched in runs of at
most ``RUN_ROWS`` rows, spread over the cluster: for every turn that may stand
before a run and every one that may end it, the cheapest edits between.  The
runs are then joined in order while the rows stream past, never held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from forum_analytics.llm.common import slices, stage

# Roles that edits give, by initial; the initials that may follow each initial, '' standing for the start.
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# A repaired conversation is empty or ends with an assistant turn.
ENDS = ("", "a")
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# Faults of a row, by severity; blank and duplicate rows must go.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
RUN_ROWS = 32

WHITE = " \t\n\x0b\x0c\r"


def least_costs(rows: list[tuple[str, int]]) -> list[int]:
    """For each place, a cost that the rows from there on need at least.

    Rows that must go cost a deletion and cut-off ones their surcharge.  Each
    two neighbours that may not follow each other need an edit of their own,
    where one edit mends at most as many of them as it costs.
    """
    least, after = [0], ""
    for role, fault in reversed(rows):
        if fault >= BLANK:
            least.append(least[-1] + DELETE)
            continue
        apart = after and after not in FOLLOWS.get(role, "")
        least.append(least[-1] + CUT_OFF * (fault == TRUNCATED) + bool(apart))
        after = role
    return least[::-1]


def cheapest_edits(rows: list[tuple[str, int]], before: str = "", ends: tuple[str, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and initials of the best edits of ``rows`` (role initial, fault), or None if no edits lead there.

    ``before`` is the initial of the turn that precedes them, and the last
    turn left must be one of ``ends``.  The initials are K(eep), R(elabel),
    D(elete) and I(nsert).  A prefix is dropped when its cost with the lower
    bound of the rest cannot beat the best repair found, or when a better
    prefix has reached the same row after the same turn.
    """
    least = least_costs(rows)
    best, reached = None, {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, edits, at, last = stack.pop()
        if best and (cost + least[at], edits) > (best[0], best[1][: len(edits)]):
            continue
        if reached.get((at, last), (cost + 1,)) <= (cost, edits):
            continue
        reached[at, last] = (cost, edits)
        if at == len(rows) and last in ends:
            best = min(best or (cost, edits), (cost, edits))
            continue
        given = "a" if last == "u" else "u"
        moves = [(cost + INSERT, edits + "I", at, given)]
        if at < len(rows):
            role, fault = rows[at]
            moves.append((cost + DELETE, edits + "D", at + 1, last))
            if fault < BLANK:
                kept = cost + CUT_OFF * (fault == TRUNCATED)
                if role in FOLLOWS[last]:
                    moves.append((kept, edits + "K", at + 1, role))
                if role != given:
                    moves.append((kept + RELABEL, edits + "R", at + 1, given))
        moves.sort(key=lambda move: (move[0] + least[move[2]], move[1]), reverse=True)
        stack += moves
    return best


def initial(role: Column) -> Column:
    """The first letter of a role that a conversation may hold, else '-'."""
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("-")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, role, text, repeat)``: written turns, numbered in order over all conversations.

    The order is that of ``turn``, nulls first, then role and text.  A null
    role or text counts as one space.  Ranges of turns are sorted in parallel,
    so a long conversation may span several tasks.  ``repeat`` is a digest by
    which equal turns are found.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    digest = F.unhex(F.md5(F.concat("role", F.lit("\0"), "text")))
    return stage(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("repeat", digest), "ordered-turns")


def runs(rows: DataFrame) -> DataFrame:
    """``(conv_id, at, codes, turns, first_turn, last_turn, opens, closes)`` of each run of a conversation.

    ``codes`` has the role's initial and the fault of each row; ``opens`` and
    ``closes`` mark the first and last run of a conversation.
    """
    firsts = rows.groupBy("conv_id", "repeat").agg(F.min("at").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    firsts = firsts.select(F.col("conv_id").alias("_conv"), F.col("repeat").alias("_repeat"), "_first")
    known = rows.select("conv_id", "at", "turn", "role", "repeat", F.rtrim("text", F.lit(WHITE)).alias("body")).select(
        "conv_id", "at", "turn", "repeat", initial(F.col("role")).alias("_role"), F.right("body", F.lit(1)).alias("_end"))
    joined = known.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("repeat") == F.col("_repeat")), "left")
    fault = (
        F.when(F.col("_end") == "", BLANK)
        .when(F.col("at") > F.col("_first"), DUPLICATE)
        .when(F.col("_end").isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    coded = joined.select("conv_id", "at", "turn", F.concat("_role", fault.cast("string")).alias("_code"))
    grouped = coded.groupBy("conv_id", F.floor(F.col("at") / RUN_ROWS).alias("_run")).agg(
        F.array_sort(F.collect_list(F.struct("at", "_code"))).alias("_rows"),
        F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
    )
    every = Window.partitionBy("conv_id")
    return grouped.select(
        "conv_id", F.col("_run").alias("at"), F.array_join(F.transform("_rows", lambda row: row["_code"]), "").alias("codes"),
        "turns", "first_turn", "last_turn",
        (F.min("_run").over(every) == F.col("_run")).alias("opens"), (F.max("_run").over(every) == F.col("_run")).alias("closes"),
    )


def decoded(codes: str) -> list[tuple[str, int]]:
    return [(codes[i], int(codes[i + 1])) for i in range(0, len(codes), 2)]


def ways(codes: str, opens: bool, closes: bool) -> str:
    """The best edits of a run between each two turns that may stand before and at its end, as ``before,end,cost,edits;...``."""
    rows, found = decoded(codes), []
    for before in [""] if opens else FOLLOWS:
        for ends in [ENDS] if closes else [(end,) for end in FOLLOWS]:
            if best := cheapest_edits(rows, before, ends):
                found.append(f"{before},{'' if closes else ends[0]},{best[0]},{best[1]}")
    return ";".join(found)


def search_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(map(ways, *(batch.column(name).to_pylist() for name in ("codes", "opens", "closes"))))
        yield batch.append_column("ways", pa.array(found, pa.string()))


class Conversation:
    """What is known of one conversation while its runs, then its rows, stream past."""

    def __init__(self) -> None:
        self.edits, self.tails = [], {"": (0, "")}
        self.counts = [0] * 4
        self.illegal = self.turns = 0
        self.last_role = self.first_turn = self.last_turn = None

    def add_run(self, codes: str, turns: int, first_turn: int | None, last_turn: int | None, found: str) -> None:
        """Join the next run's best edits to those so far; what all ways share is settled and put aside."""
        for role, fault in decoded(codes):
            self.counts[fault] += 1
            self.illegal += self.last_role is not None and self.last_role + role not in ("su", "ua", "au")
            self.last_role = role
        if turns:
            self.turns += turns - (self.last_turn == first_turn)
            self.first_turn = first_turn if self.first_turn is None else self.first_turn
            self.last_turn = last_turn
        tails = {}
        for way in found.split(";"):
            before, end, cost, edits = way.split(",")
            if before in self.tails:
                spent, tail = self.tails[before]
                tails[end] = min(tails.get(end, (spent + int(cost) + 1,)), (spent + int(cost), tail + edits))
        shared = len(commonprefix([tail for _, tail in tails.values()]))
        self.edits.append(next(iter(tails.values()))[1][:shared])
        self.tails = {end: (cost, tail[shared:]) for end, (cost, tail) in tails.items()}

    def summary(self) -> dict:
        cost, tail = self.tails[""]
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, "blank": self.counts[BLANK], "duplicate": self.counts[DUPLICATE], "truncated": self.counts[TRUNCATED],
                "illegal": self.illegal, "cost": cost, "audit": "".join([*self.edits, tail])}


# Columns of the repaired turns after ``conv_id``; those from ``gaps`` on are the summary.
REPAIRED = [
    ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
]
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edited(rows: Iterator[dict]) -> Iterator[dict]:
    """The repaired turns of sorted conversations, each after a row that has the summary."""
    state, conv, place, edit, last = None, None, 0, 0, ""

    def given() -> dict:
        nonlocal place, last
        place, last = place + 1, "a" if last == "u" else "u"
        return {"conv_id": conv, "place": place, "role": ROLES[last]}

    def inserted() -> Iterator[dict]:
        nonlocal edit
        while audit[edit : edit + 1] == "I":
            edit += 1
            yield given() | {"text": ""}

    audit = ""
    for row in rows:
        if row["codes"] is not None:
            if row["opens"]:
                yield from inserted()
                state, conv, audit, edit = Conversation(), row["conv_id"], "", 0
            state.add_run(row["codes"], row["turns"], row["first_turn"], row["last_turn"], row["ways"])
            if row["closes"]:
                summary = state.summary()
                audit, place, last = summary["audit"], 0, ""
                yield {"conv_id": conv, "place": 0} | summary
            continue
        yield from inserted()
        done, edit = audit[edit], edit + 1
        if done == "R":
            yield given() | {"text": row["text"]}
        elif done == "K":
            place, last = place + 1, row["role"][0]
            yield {"conv_id": conv, "place": place, "role": row["role"], "text": row["text"]}
    yield from inserted()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest well-formed version of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``(conv_id, place, role, text)`` with a row per repaired turn from
    place 1 on, and one at place 0 that has instead the summary: missing turn
    numbers (``gaps``), rows by fault, neighbours in the wrong order
    (``illegal``), and the edits' ``cost`` and initials (``audit``).  The rows
    of a conversation lie in one partition, in order.

    A row's fault is the first that holds: blank (no character but white
    space), duplicate (role and text seen earlier) or truncated (no full stop,
    exclamation or question mark at the end).  A null ``conv_id`` is a
    conversation of its own; other columns are ignored; an empty table gives
    no rows.
    """
    rows = ordered_turns(turns)
    kind = rows.schema["conv_id"].dataType.simpleString()
    number = rows.schema["turn"].dataType.simpleString()
    found = runs(rows).repartition("conv_id", "at")
    columns = f"conv_id {kind}, at long, codes string, turns int, first_turn {number}, last_turn {number}, opens boolean, closes boolean, ways string"
    searched = found.mapInArrow(search_runs, columns)
    texts = rows.select("conv_id", "at", "role", "text")
    id_type = to_arrow_type(rows.schema["conv_id"].dataType)
    stream = searched.unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("codes").isNull(), "at")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = edited(row for batch in slices(batches) for row in batch.to_pylist())
        for first in rows:
            held, size = [first], 0
            while len(held) < 4096 and size < 8_000_000 and (row := next(rows, None)):
                held.append(row)
                size += len(row.get("text") or row.get("audit") or "")
            yield pa.RecordBatch.from_pylist(held, pa.schema([("conv_id", id_type), *REPAIRED]))

    return stream.mapInArrow(run, f"conv_id {kind}, place long, role string, text string, {SUMMARY}")


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: the summary of its repair and the digest of what is left.

    ``repaired_sha256`` is the hash of the repaired turns as ``role:text``,
    joined by newlines; it is taken while they stream past.
    """
    repaired = repair_conversations(turns)
    names = ["conv_id", *(name for name, _ in REPAIRED[3:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = report = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if report:
                        done.append(report | {"repaired_sha256": digest.hexdigest()})
                    report, digest = {name: row[name] for name in names}, sha256()
                else:
                    digest.update(f"{chr(10) * (row['place'] > 1)}{row['role']}:{row['text']}".encode())
            yield reports(done, batch)
        if report:
            yield reports([report | {"repaired_sha256": digest.hexdigest()}], batch)

    def reports(rows: list[dict], like: pa.RecordBatch) -> pa.RecordBatch:
        fields = [like.schema.field(name) for name in names]
        return pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("repaired_sha256", pa.string())]))

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, {SUMMARY}, repaired_sha256 string")
