"""Lines that many authors repeat word for word, of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forum_analytics.sources.stages import drop_stages, stage_table


def _runs(words: str, length, place=None):
    """The ``length`` words of an array column that start at ``place``, joined by spaces."""
    return F.array_join(F.slice(words, place, length), " ")


def _shared_starts(texts: DataFrame, shortest: int) -> DataFrame:
    """``(start, authors)``: hash of each run of ``shortest`` words with two authors or more."""
    places = F.sequence(F.lit(1), F.size("words") - shortest + 1)
    starts = F.array_distinct(F.transform(places, lambda p: F.xxhash64(_runs("words", shortest, p))))
    pairs = texts.filter(F.col("author").isNotNull() & (F.size("words") >= shortest)).select(
        F.xxhash64("author").alias("author"), F.explode(starts).alias("start"))
    # Dealt out by start, the pairs are shuffled once for both the distinct authors and their number.
    distinct = pairs.repartition("start").distinct()
    return distinct.groupBy("start").agg(F.count(F.lit(1)).alias("authors")).filter("authors > 1")


def _shared_stretches(texts: DataFrame, starts: DataFrame, shortest: int) -> DataFrame:
    """``(id, author, words)``: the longest stretches of each text made only of the given starts."""
    places = F.sequence(F.lit(1), F.size("words") - shortest + 1)
    found = texts.filter(F.size("words") >= shortest).select(
        "id", F.posexplode(F.transform(places, lambda p: F.xxhash64(_runs("words", shortest, p)))).alias("place", "start"))
    found = found.join(starts, "start", "left_semi")
    # Neighbouring places keep the same distance to their rank within the text.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    ends = found.withColumn("stretch", F.col("place") - rank).groupBy("id", "stretch").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    cut = F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + shortest)
    return ends.join(texts, "id").select("id", "author", cut.alias("words"))


def _lines_of(stretches: DataFrame, shortest: int) -> DataFrame:
    """``(stretch, line, inner, words)``: every line of every stretch once, with the two lines one word shorter."""
    size = F.size("words")
    firsts = stretches.select("stretch", "words", F.explode(F.sequence(F.lit(1), size - shortest + 1)).alias("place"))
    lines = firsts.select("stretch", "words", "place", F.explode(
        F.sequence(F.lit(shortest), size - F.col("place") + 1)).alias("length"))
    place, length = F.col("place"), F.col("length")
    shorter = F.when(length > shortest, F.array(
        F.md5(_runs("words", length - 1, place)), F.md5(_runs("words", length - 1, place + 1))))
    return lines.select("stretch", F.md5(_runs("words", length, place)).alias("line"), shorter.alias("inner"),
                        "place", "length").dropDuplicates(["stretch", "line"])


def _closed_lines(held: DataFrame, lines: DataFrame, least: int) -> DataFrame:
    """Lines with ``least`` authors or more that no longer line with as many authors contains.

    Authors are counted once per set of stretches: all lines inside a passage
    that is only ever copied whole share one set, so a long copied text costs
    its lines once and not once per copy.
    """
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("stretch")).alias("a"),
                    F.bit_xor(F.xxhash64(F.reverse("stretch"))).alias("b"))
    one = F.min(F.struct("stretch", "place", "length", "inner")).alias("at")
    sets = stage_table(lines.groupBy("line").agg(mark.alias("set"), one), "line_sets")
    chosen = sets.groupBy("set").agg(F.min("line").alias("line"))
    holders = chosen.join(lines.select("line", "stretch"), "line").join(held, "stretch")
    counts = holders.groupBy("set").agg(F.count_distinct("author").alias("authors"), F.count_distinct("id").alias("comments"))
    counted = sets.join(counts.filter(F.col("authors") >= least), "set")
    # A line is part of a longer one with as many authors if it is part of one that is a single word longer.
    covered = counted.select(F.explode("at.inner").alias("line"), "authors").distinct()
    closed = counted.join(covered, ["line", "authors"], "left_anti")
    found = stage_table(closed.select("line", "authors", "comments", "at.stretch", "at.place", "at.length"), "closed_lines")
    drop_stages(sets)
    return found


def repeated_lines(texts: DataFrame, top: int = 100, shortest: int = 4, first_look: int = 2_000) -> tuple[DataFrame, DataFrame]:
    """The ``top`` lines with most authors, and who holds them.

    ``texts`` has ``(id, author, words)``, one row per id; a null author counts
    for no one.  A line is a run of ``shortest`` words or more of one text.
    Lines of a single author drop out, as does a line within a longer one that
    has as many authors.  Ties go to the line in more texts, then the smaller.

    Lines with many authors are made of starts with at least as many, so the
    search begins with the ``first_look`` most shared starts and takes in rarer
    ones only while fewer than ``top`` lines are found.

    Returns ``(rank, line, words, authors, comments)`` and ``(rank, id)``.
    """
    texts = stage_table(texts.select("id", "author", "words"), "line_texts")
    starts = stage_table(_shared_starts(texts, shortest), "line_starts")
    by_authors = Window.orderBy(F.col("authors").desc())
    # One row per number of authors that occurs.
    levels = starts.groupBy("authors").agg(F.count(F.lit(1)).alias("starts")).withColumn("reached", F.sum("starts").over(by_authors))
    look = first_look
    while True:
        least = levels.agg(F.coalesce(F.max(F.when(F.col("reached") >= look, F.col("authors"))), F.lit(2))).first()[0]
        common = stage_table(starts.filter(F.col("authors") >= least).select("start"), "common_starts")
        held = stage_table(_shared_stretches(texts, common, shortest).withColumn(
            "stretch", F.md5(F.array_join("words", " "))), "held_stretches")
        stretches = stage_table(held.groupBy("stretch").agg(F.min("words").alias("words")), "stretches")
        lines = stage_table(_lines_of(stretches, shortest), "stretch_lines")
        closed = _closed_lines(held.select("stretch", "id", "author"), lines, least)
        if least == 2 or closed.count() >= top:
            break
        drop_stages(common, held, stretches, lines, closed)
        look *= 8

    # All ties with the last place stay until their texts decide.
    last = closed.orderBy(F.col("authors").desc(), F.col("comments").desc()).limit(top).agg(
        F.min(F.struct("authors", "comments")).alias("last"))
    near = closed.join(F.broadcast(last), F.struct("authors", "comments") >= F.col("last")).join(stretches, "stretch")
    named = near.select("line", _runs("words", F.col("length"), F.col("place")).alias("text"), F.col("length").alias("words"),
                        "authors", "comments")
    order = [F.col("authors").desc(), F.col("comments").desc(), F.col("text").asc()]
    ranked = stage_table(named.orderBy(*order).limit(top).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")), "top_lines")
    hits = ranked.select("rank", "line").join(lines.select("line", "stretch"), "line").join(held.select("stretch", "id"), "stretch")
    return (ranked.select("rank", F.col("text").alias("line"), "words", "authors", "comments"),
            hits.select("rank", "id").distinct())
