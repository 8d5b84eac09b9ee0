"""Rare spellings grouped under the common word that they differ from by one character.

Two words at edit distance 1 share the first or the second half of either of
them.  So every word is looked up twice in indexes of suffix ranks over the
delimited vocabulary: one half must match exactly, then the match grows across
the other half and may differ once.  One index holds the words as they are and
grows matches to the left, one holds them reversed and grows them to the right.

Words that share a half also share their last three characters (first three,
when reversed), which decide where they meet.  Common endings are split into
parts of bounded size, and every word with that ending asks all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_analytics.llm.common import sized_broadcast, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LEAST_COUNT, TIMES = 6, 5, 5
# Words in an index, and words looked up at once.
INDEX_WORDS, BATCH = 8192, 4096
# Characters that a half has at least, by which words meet.
ENDING = SHORTEST // 2


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in lexicographic order, by doubling the compared length."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        pairs = rank * (len(text) + 1) + after
        order = np.argsort(pairs, kind="stable")
        new = np.r_[True, np.diff(pairs[order]) > 0]
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        width *= 2


class WordIndex:
    """Intervals of suffix ranks over different words, each between delimiters (code 0)."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        self.order = suffix_order(text)
        self.before = text[self.order - 1]
        self.codes = np.unique(text)[1:]
        self.scale = len(text) + 1
        # Sorted by character, then rank: where a character's place among these is the rank that extending a match by it leads to.
        self.steps = np.sort(self.before * self.scale + np.arange(len(text)))
        self.starts = np.flatnonzero(text == 0)

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the matches with one more character before them; empty ones have equal ends."""
        return np.searchsorted(self.steps, codes * self.scale + low), np.searchsorted(self.steps, codes * self.scale + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that stands before a match, with the number of the match."""
        wide = high - low > len(self.codes)
        at = np.flatnonzero(wide)
        many, all_codes = np.repeat(at, len(self.codes)), np.tile(self.codes, len(at))
        sizes = np.where(wide, 0, high - low)
        few = np.repeat(np.arange(len(low)), sizes)
        ranks = np.arange(len(few)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[few]
        few, codes = np.divmod(np.unique(few * (1 << 21) + self.before[ranks]), 1 << 21)
        return np.r_[many, few[codes > 0]], np.r_[all_codes, codes[codes > 0]]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number of an indexed word) that differ by one character before the last ``exact`` ones."""
        length = np.array([len(w) for w in words])
        text = np.zeros((len(words), length.max() + 1), np.int64)
        text[np.arange(text.shape[1]) < length[:, None]] = np.frombuffer("".join(w[::-1] for w in words).encode("utf-32-le"), "<u4")
        word = np.arange(len(words))
        low, high = np.zeros_like(word), np.full_like(word, len(self.starts))
        for at in range(exact.max()):
            more = at < exact[word]
            low[more], high[more] = self.extend(text[word[more], at], low[more], high[more])
            word, low, high = (a[low < high] for a in (word, low, high))
        at, changed = exact[word], []
        while len(word):
            inside = at < length[word]
            changed.append((word[inside], at[inside] + 1, low[inside], high[inside]))
            match, codes = self.extensions(low, high)
            new_low, new_high = self.extend(codes, low[match], high[match])
            changed.append((word[match], at[match], new_low, new_high))
            other = codes != text[word[match], at[match]]
            other &= inside[match]
            match, new_low, new_high = match[other], new_low[other], new_high[other]
            changed.append((word[match], at[match] + 1, new_low, new_high))
            word, at, low, high = (a[inside] for a in (word, at, low, high))
            low, high = self.extend(text[word, at], low, high)
            word, at, low, high = (a[low < high] for a in (word, at + 1, low, high))
        if not changed:
            return word, word
        word, at, low, high = map(np.concatenate, zip(*changed))
        ends = np.zeros(len(word), bool)
        while not ends.all():
            # After its first character each word has a 0, which matches the delimiter.
            open_ = ~ends
            ends[open_] = at[open_] == length[word[open_]]
            low[open_], high[open_] = self.extend(text[word[open_], at[open_]], low[open_], high[open_])
            at = at + 1
            word, at, low, high, ends = (a[low < high] for a in (word, at, low, high, ends))
        return word, np.searchsorted(self.starts, self.order[low])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: letter runs of ``text`` of at least 6 characters that occur at least 5 times; only A-Z are lower-cased."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{SHORTEST},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of different words in the written table ``words`` (word, n) at edit distance 1."""
    half = F.floor(F.length("word") / 2).cast("int")
    sides = F.array(F.struct(F.lit("r").alias("side"), F.reverse("word").alias("turned"), half.alias("exact")),
                    F.struct(F.lit("w").alias("side"), F.col("word").alias("turned"), (F.length("word") - half).alias("exact")))
    turned = words.select("n", F.inline(sides)).withColumn("ending", F.right("turned", F.lit(ENDING)))
    common = turned.groupBy("side", "ending").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    split = turned.join(sized_broadcast(stage(common, "common-endings")), ["side", "ending"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    indexes = max(1, -(-2 * words.count() // INDEX_WORDS))

    def rows(part, asks):
        place = F.pmod(F.xxhash64("side", "ending", "part"), F.lit(indexes)).alias("place")
        return split.select("*", part.alias("part")).select(place, F.lit(asks).alias("asks"), "side", "turned", "exact", "n")

    held = rows(F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int"), False)
    asked = rows(F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), True)
    met = held.unionByName(asked).repartition(indexes, "place", "side").sortWithinPartitions("place", "side", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, words, counts, index = None, [], [], None
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
            asks, exact = batch.column(1).to_pylist(), batch.column(4).to_numpy()
            texts, ns = batch.column(3).to_pylist(), batch.column(5).to_pylist()
            start = 0
            while start < len(keys):
                end = start + 1
                while end < len(keys) and end - start < BATCH and (keys[end], asks[end]) == (keys[start], asks[start]):
                    end += 1
                if keys[start] != place:
                    place, words, counts, index = keys[start], [], [], None
                if not asks[start]:
                    words += texts[start:end]
                    counts += ns[start:end]
                elif words:
                    index = index or WordIndex(words)
                    word, near = index.near(texts[start:end], exact[start:end])
                    turn = -1 if place[1] == "r" else 1
                    columns = [[texts[start + w][::turn] for w in word], [words[k][::turn] for k in near], [counts[k] for k in near]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])
                start = end

    return met.mapInArrow(run, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent word of ``docs`` (text) with the far more common word that it may be a misspelling of.

    Returns ``(word, form, root, n, n_near, form_n)``.  Near words differ by
    one inserted, deleted or replaced character.  ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs at
    least five times as often, else null; ``root`` is where following the
    forms ends.  Null texts have no words; repeated rows count each; other
    columns are ignored; an empty table gives no rows.
    """
    words = stage(word_counts(docs), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    common = -F.col("_best.less") >= TIMES * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("_best.less")).alias("form_n")), "spellings")
    # Each form is more frequent than its word, so there are no circles; every pass doubles the steps that a root lies ahead.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("_moved").limit(1).count():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
