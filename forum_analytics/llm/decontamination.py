"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

A passage can only be present if its rarest shingle is.  So the shingles of
the benchmark are ordered by how rare they are in the documents, only the
rarest one of each window proposes places, places where the window would stick
out of the document are dropped, and the rest are verified shingle by shingle
over the whole item.  All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.llm.common import read_table, sized_broadcast, stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def shingles(array: str, size: int) -> Column:
    """For each word of the column ``array`` the ``size`` words from there on, or null where the text ends earlier."""

    def joined(word: Column, at: Column) -> Column:
        return F.concat_ws(" ", word, *(F.get(array, at + i) for i in range(1, size)))

    whole = F.size(array) - (size - 1)
    return F.transform(array, lambda word, at: F.when(at < whole, joined(word, at)))


def benchmark_shingles(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item, item_id, at, shingle, size, window)`` for each distinct item that has words.

    ``size`` is the number of words in the shingle and ``window`` the number
    that must match in a row; both are the item's length where it is shorter.
    """
    items = benchmark.select("item_id", "text").distinct().withColumn("_words", words(F.col("text"))).where("size(_words) > 0")
    items = items.select(
        F.col("item_id").cast("string"),
        F.xxhash64("item_id", "text").alias("item"),
        "_words",
        F.least(F.size("_words"), F.lit(window)).alias("window"),
        F.least(F.size("_words"), F.lit(SHINGLE_WORDS)).alias("size"),
    )
    by_size = F.coalesce(*(F.when(F.col("size") == n, shingles("_words", n)) for n in range(1, SHINGLE_WORDS + 1)))
    exploded = items.select("item", "item_id", "size", "window", F.posexplode(by_size).alias("at", "shingle"))
    return exploded.where("shingle is not null")


def shared_shingles(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(row, doc_id, at, shingle)`` where a document has a benchmark shingle.

    Each row of ``docs`` also has one row with an empty shingle, whose ``at``
    is its number of words; this saves another pass over the texts.
    """
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())  # 1 to SHINGLE_WORDS
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("_words"))
    end = F.array(F.lit(""))
    wanted = sized_broadcast(stage(known.select("shingle").distinct().unionByName(texts.sparkSession.sql("select '' shingle")), "benchmark-shingles"))
    found = None
    for size in {SHINGLE_WORDS, *sizes}:
        listed = shingles("_words", size)
        listed = F.concat(listed, end) if size == SHINGLE_WORDS else listed
        part = texts.select("row", "doc_id", F.posexplode(listed).alias("at", "shingle")).join(wanted, "shingle")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` its number of words, of words inside benchmark passages, and the items found.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  Returns doc_id, n_words, n_hit and items (sorted ids as strings).
    Null texts have no words and items without words are never found.  Items
    without an id hit words but are not listed.  Repeated rows stay repeated;
    other columns are not read.
    """
    known = stage(benchmark_shingles(benchmark, window), "benchmark-items")
    found = stage(shared_shingles(docs, known), "shared-shingles")
    lengths = found.where("shingle = ''").select("row", "doc_id", F.col("at").cast("long").alias("n_words"))
    hits = found.where("shingle != ''").select("row", "at", "shingle")

    # The rarest shingle of each window, with the first and last window that relies on it.
    rarity = hits.groupBy("shingle").count()
    starts = F.explode(F.expr("sequence(greatest(0, at - window + size), at)"))
    last = F.max("at").over(Window.partitionBy("item"))
    windows = (
        known.join(rarity, "shingle", "left")
        .withColumn("last", last)
        .select("*", starts.alias("start"))
        .where("start + window - size <= last")
    )
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "at")
    rarest = windows.groupBy("item", "start", "window").agg(F.min(order).alias("rarest")).where("rarest.count > 0")
    prefix = rarest.groupBy("item", "window", F.col("rarest.at").alias("_at"), F.col("rarest.shingle").alias("shingle")).agg(
        F.min("start").alias("first"), F.max("start").alias("final")
    )

    place = F.col("at") - F.col("_at")
    proposed = (
        hits.join(sized_broadcast(stage(prefix, "rarest-shingles")), "shingle")
        .join(lengths.select("row", "n_words"), "row")
        .where((place + F.col("final") >= 0) & (place + F.col("first") + F.col("window") <= F.col("n_words")))
        .select("row", "item", place.alias("place"))
        .distinct()
    )
    expected = proposed.join(known, "item").withColumn("at", F.col("place") + F.col("at"))
    same = expected.join(hits, ["row", "at", "shingle"])

    runs = Window.partitionBy("row", "item", "place", "size").orderBy("at")
    matched = (
        same.withColumn("run", F.col("at") - F.row_number().over(runs))
        .groupBy("row", "item", "item_id", "place", "size", "window", "run")
        .agg(F.min("at").alias("from"), (F.max("at") + F.col("size")).alias("to"))
        .where("to - from >= window")
    )
    covered = F.max("to").over(Window.partitionBy("row").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1))
    per_row = (
        matched.withColumn("fresh", F.greatest(F.lit(0), F.col("to") - F.greatest("from", F.coalesce(covered, F.lit(0)))))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return lengths.join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def contaminated(hit: Column, total: Column) -> Column:
    """Whether hit words make up the share of a document from which it counts as contaminated."""
    return (hit > 0) & (HIT_SHARE * hit >= total)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and whether that contaminates it."""
    hits = benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
