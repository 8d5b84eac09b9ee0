"""Removal of passages that occur more than once, by level-wise doubling.

Windows are compared by hash at a quarter of the wanted length first.  Only
where one of those occurs twice are windows of twice the length compared, and
so on up to the full length.  Below the full length it is enough to compare
anchors, the few windows that equal passages agree on, so most of the text
never leaves the task that reads it.  Full windows are first compared in whole
runs, and one by one only where runs differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from forum_analytics.llm.common import discard, read_table, slices, stage
from forum_analytics.llm.windows import anchors, spread, widen, window_hashes

WINDOW_WORDS = 35
SHORTEST_WORDS = 9
KEY = ["_doc", "_text"]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a key that tells rows apart unless id and text are equal.

    Long ids are kept as they are, since they take less room in a shuffle than hashes.
    """
    text = F.coalesce("text", F.lit(""))
    number = F.col("doc_id") if docs.schema["doc_id"].dataType == LongType() else F.xxhash64("doc_id")
    return docs.select(
        "doc_id", text.alias("text"), F.coalesce(number, F.lit(-1)).cast("long").alias("_doc"), F.xxhash64(text).alias("_text")
    )


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def level_windows(text: str, window: int, length: int, before: int, places: list[int] | None) -> tuple[np.ndarray, ...]:
    """Starts and hashes of the windows of ``length`` words to compare in one text.

    ``places`` holds the starts of its windows of ``before`` words that occur
    twice; only full windows around those are still candidates.
    """
    words = text.encode().split()
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, span = window_hashes(word_hashes(words), length), window - length + 1
    chosen = anchors(hashes, span)
    if places is not None:
        alive = spread(np.array(places), window - before, 0, len(words) - window + 1)
        chosen &= spread(np.flatnonzero(alive), 0, span - 1, len(hashes))
    at = np.flatnonzero(chosen)
    return at, hashes[at]


def compared(texts: DataFrame, window: int, length: int, before: int) -> DataFrame:
    """The windows to compare of all ``texts`` (key, text and maybe places), one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            texts = batch.column(2).to_pylist()
            places = batch.column(3).to_pylist() if batch.num_columns > 3 else [None] * len(texts)
            found = [level_windows(t, window, length, before, p) for t, p in zip(texts, places, strict=True)]
            keys = [np.repeat(batch.column(i).to_numpy(), [len(f[0]) for f in found]) for i in (0, 1)]
            at, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [*keys, at.astype(np.int32), hashes.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "at", "hash"])

    return texts.mapInArrow(run, "_doc long, _text long, at int, hash long")


def runs_of_windows(texts: DataFrame, window: int, shortest: int, before: int) -> DataFrame:
    """Runs of candidate full windows that share their smallest short hash, ``anchor``: equal windows lie in such runs.

    ``content`` is a 128-bit hash of a run's words, and ``recurs`` tells
    whether one of its windows occurred earlier in the text.
    """

    def of_text(text: str, places: list[int]) -> Iterator[tuple]:
        words = text.encode().split()
        units = word_hashes(words)
        smallest = widen(window_hashes(units, shortest), window - shortest + 1, np.minimum)
        alive = spread(np.array(places), window - before, 0, len(smallest))
        whole = window_hashes(units, window)
        again = np.setdiff1d(np.arange(len(whole)), np.unique(whole, return_index=True)[1], assume_unique=True)
        starts = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (alive[1:] != alive[:-1])])
        ends = np.r_[starts[1:], len(smallest)]
        recurs = np.searchsorted(again, ends) > np.searchsorted(again, starts)
        for anchor, start, end, twice in zip(smallest[starts].view(np.int64).tolist(), starts.tolist(), ends.tolist(), recurs.tolist(), strict=True):
            if alive[start]:
                yield anchor, start, end, twice, xxhash.xxh3_128_digest(b" ".join(words[start : end + window - 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
        for batch in slices(batches, 64):
            lists = (c.to_pylist() for c in batch.columns)
            rows = [(doc, key, *found) for doc, key, text, places in zip(*lists, strict=True) for found in of_text(text, places)]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, [*KEY, "anchor", "start", "end", "recurs", "content"])

    schema = "_doc long, _text long, anchor long, start int, end int, recurs boolean, content binary"
    return texts.mapInArrow(run, schema)


def single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Every full window in the runs listed in ``places``, with a hash of 128 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            found = []
            for text, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                units = word_hashes(text.encode().split())
                at = np.unique(np.concatenate([np.arange(p["start"], p["end"]) for p in places]))
                found.append((at, window_hashes(units, window)[at], window_hashes(~units, window)[at]))
            keys = [np.repeat(batch.column(i).to_numpy(), [len(f[0]) for f in found]) for i in (0, 1)]
            at, first, second = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [*keys, at.astype(np.int32), first.view(np.int64), second.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "at", "hash", "check"])

    return texts.mapInArrow(run, "_doc long, _text long, at int, hash long, check long")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each text with windows that occur twice, its key and in ``places`` the runs of their starts."""
    lengths = [window]
    while lengths[0] > SHORTEST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    texts, before, done = docs.select(*KEY, "text"), 0, []
    for length in lengths[:-1]:
        rows = stage(compared(texts, window, length, before), "passage-windows")
        # Written first: joined to the aggregate itself, all rows of a frequent hash would meet in one task.
        twice = stage(rows.groupBy("hash").count().where("count > 1").select("hash"), "passage-hashes")
        places = rows.join(twice, "hash", "left_semi").groupBy(*KEY).agg(F.collect_set("at").alias("places"))
        # Repeated rows have equal keys and the same places, and stay as many.
        texts = stage(texts.select(*KEY, "text").join(places, KEY), "passage-candidates")
        discard(rows, twice, *done)
        before, done = length, [texts]

    # Runs that are equal as a whole are settled by one row each.
    runs = stage(runs_of_windows(texts, window, lengths[0], before), "passage-runs")
    first = F.min(F.struct(*KEY, "start", "end")).alias("first")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("rows"), F.max("recurs").alias("recurs"), first)
    contents = stage(contents, "passage-contents")
    equal = runs.join(contents.where("rows > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    # Windows of runs that only overlap others are compared one by one, in one copy of each run.
    several = contents.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("several"))
    open_runs = contents.join(several, "anchor", "left").where("several or recurs")
    open_runs = open_runs.select("first._doc", "first._text", F.struct("first.start", "first.end").alias("place"))
    open_runs = open_runs.groupBy(*KEY).agg(F.collect_set("place").alias("places"))
    singles = single_windows(texts.select(*KEY, "text").dropDuplicates(KEY).join(open_runs, KEY), window)
    singles = stage(singles, "passage-singles")
    twice = stage(singles.groupBy("hash", "check").count().where("count > 1").select("hash", "check"), "passage-hashes")
    overlapping = singles.join(twice, ["hash", "check"], "left_semi").select(*KEY, F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
    spans = equal.select(*KEY, "start", "end").unionByName(overlapping)
    found = stage(spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("places")), "passages")
    discard(texts, runs, contents, singles, twice)
    return found


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words in any ``window`` words that also occur elsewhere, in the same or another row.

    Returns doc_id, n_words, n_removed and the kept text, its words joined by
    one space.  All occurrences go, the first too, and windows are judged on
    the given texts, not on what is left.  Null texts have no words, repeated
    rows remove each other's windows, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.encode().split()
                kept = words
                if places:
                    starts = np.concatenate([np.arange(p["start"], p["end"]) for p in places])
                    gone = spread(starts, 0, window - 1, len(words))
                    kept = [words[i] for i in np.flatnonzero(~gone)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            counts, removed, texts = zip(*rows, strict=True)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    rows = keyed(docs)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    joined = rows.join(repeated_windows(rows, window), KEY, "left").select("doc_id", "text", "places")
    return joined.mapInArrow(run, f"doc_id {doc_type}, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, with a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
