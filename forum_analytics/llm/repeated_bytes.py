"""Removal of byte strings that occurred earlier, found in suffix order.

Texts are cut where the smallest hash within reach changes, so that equal
strings lie in pieces with the same hash, and each hash's pieces form a shard
of their own.  Hashes that occur once and all but the first of equal pieces
need no sorting.  The suffixes of what remains are ordered by induced sorting,
and neighbours that share enough bytes are repetitions.  Where too much text shares
one hash to be sorted in memory, it is cut anew by hashes of longer strings,
which tell more of it apart.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import discard, read_table, slices, stage
from forum_analytics.llm.repeated_passages import KEY, keyed
from forum_analytics.llm.suffix_sort import suffix_order
from forum_analytics.llm.windows import anchors, widen, window_hashes

WINDOW_BYTES = 100
ANCHOR_BYTES = 20
# Bytes of pieces after which a shard takes no further hash.
SHARD_BYTES = 1 << 21
# Bytes that the pieces of one hash may have and still be sorted in the memory of one task.
GROUP_BYTES = 1 << 22
BYTE_HASHES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def pieces(data: bytes, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each run of windows whose smallest hash of ``anchor`` bytes is the same, and if that hash recurs in it.

    Anchors as long as the window give every window a piece of its own.
    """
    if len(data) < window:
        return (np.empty(0, np.int64),) * 4
    hashes = window_hashes(BYTE_HASHES[np.frombuffer(data, np.uint8)], anchor)
    if anchor == window:
        starts = np.arange(len(hashes))
        return hashes.view(np.int64), starts, starts + window, np.zeros(len(hashes), bool)
    smallest = widen(hashes, window - anchor + 1, np.minimum)
    starts = np.r_[0, np.flatnonzero(smallest[1:] != smallest[:-1]) + 1]
    ends = np.r_[starts[1:], len(smallest)] + window - 1
    # Places of hashes that an earlier place had; only a piece with one can repeat itself.
    least = np.flatnonzero(anchors(hashes, window - anchor + 1, smallest))
    order = np.argsort(hashes[least], kind="stable")
    again = np.sort(least[order[1:]][hashes[least][order][1:] == hashes[least][order][:-1]])
    recurs = np.searchsorted(again, ends - anchor, "right") > np.searchsorted(again, starts)
    return smallest[starts].view(np.int64), starts, ends, recurs


def cut_pieces(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """The pieces of the listed ``places`` of all texts: hash, start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            found, rows = [], []
            for number, (text, places) in enumerate(zip(*(batch.column(i).to_pylist() for i in (2, 3)), strict=True)):
                data = text.encode()
                for place in places:
                    anchor_hashes, start, end, recurs = pieces(data[place["start"] : place["end"]], window, anchor)
                    found.append((anchor_hashes, start + place["start"], end + place["start"], recurs))
                    rows.append(np.full(len(start), number))
            if not found:
                continue
            keys = [batch.column(i).take(pa.array(np.concatenate(rows))) for i in (0, 1)]
            hashes, start, end, recurs = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [hashes, start.astype(np.int32), end.astype(np.int32), recurs.astype(bool)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], [*KEY, "anchor", "start", "end", "recurs"])

    return texts.select(*KEY, "text", "places").mapInArrow(run, "_doc long, _text long, anchor long, start int, end int, recurs boolean")


def contents(texts: DataFrame, doc_type: str, whole: bool) -> DataFrame:
    """A row for each of the listed ``places`` of a text: with its bytes if ``whole``, else with their 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            places = batch.column(4)
            sizes = pc.list_value_length(places).to_numpy()
            columns = places.flatten().flatten()
            cuts = zip(*(c.to_pylist() for c in columns[1:3]), strict=True)
            values = []
            for text, size in zip(batch.column(3).to_pylist(), sizes.tolist(), strict=True):
                data = text.encode()
                parts = (data[start:end] for start, end in itertools.islice(cuts, size))
                values += parts if whole else map(xxhash.xxh3_128_digest, parts)
            keys = [batch.column(i).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))) for i in (0, 1, 2)]
            yield pa.RecordBatch.from_arrays([*keys, *columns, pa.array(values, pa.binary())], [*KEY, "doc_id", "anchor", "start", "end", "recurs", "content"])

    schema = f"_doc long, _text long, doc_id {doc_type}, anchor long, start int, end int, recurs boolean, content binary"
    return texts.select(*KEY, "doc_id", "text", "places").mapInArrow(run, schema)


def repeated_starts(parts: list[bytes], window: int) -> list[np.ndarray]:
    """For each part, in order of appearance, the starts of its windows that occur earlier in it or in a part before it."""
    sizes = np.array([len(p) for p in parts])
    offsets = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    # Letters from 2 on, with a 1 after each part and the only 0 at the end.
    text = np.concatenate([x for p in parts for x in (np.frombuffer(p, np.uint8).astype(np.int32) + 2, [1])] + [[0]])
    order = suffix_order(text, window)
    room = np.repeat(offsets + sizes, sizes + 1) - np.arange(len(text) - 1)
    order = order[1:]
    order = order[room[order] >= window]
    # Neighbours with the same first ``window`` letters form a group; its first place is the one to keep.
    same = np.zeros(len(order), bool)
    letters = np.lib.stride_tricks.sliding_window_view(text, window)
    for at in range(1, len(order), 1 << 16):
        upper = order[at : at + (1 << 16)]
        same[at : at + len(upper)] = (letters[order[at - 1 : at - 1 + len(upper)]] == letters[upper]).all(axis=1)
    if not len(order):
        return [np.empty(0, np.int64)] * len(parts)
    groups = np.flatnonzero(~same)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.r_[groups, len(order)]))
    later = np.sort(order[order != first])
    cuts = np.searchsorted(later, offsets)
    return [part - offset for part, offset in zip(np.split(later, cuts[1:]), offsets, strict=True)]


def recurring_parts(parts: list[bytes], window: int) -> list[tuple[int, int, bytes]]:
    """The stretches of ``parts`` worth sorting: number of the part, start in it and bytes.

    A window can only recur if every shorter string in it does, so windows
    with a string of ``(ANCHOR_BYTES + window) // 2`` bytes that occurs once
    are left out.
    """
    length = (ANCHOR_BYTES + window) // 2
    hashes = window_hashes(BYTE_HASHES[np.frombuffer(b"".join(parts), np.uint8)], length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    recurs = np.zeros(len(hashes), bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    alive = widen(recurs, window - length + 1, np.logical_and)
    # No window reaches from one part into the next.
    ends = np.cumsum([len(part) for part in parts])
    for back in range(1, window):
        alive[ends[ends - back < len(alive)] - back] = False
    marks = np.flatnonzero(np.diff(alive, prepend=False, append=False)).reshape(-1, 2)
    numbers = np.searchsorted(ends, marks[:, 0], "right")
    marks -= np.r_[0, ends][numbers][:, None]
    return [(number, start, parts[number][start : end + window - 1]) for number, (start, end) in zip(numbers.tolist(), marks.tolist(), strict=True)]


def sorted_shards(rows: DataFrame, window: int) -> DataFrame:
    """Spans of the pieces in ``rows`` that repeat an earlier piece of the same hash; a hash's pieces are sorted together."""

    def solve(group: list[tuple]) -> Iterator[tuple]:
        parts = recurring_parts([row[4] for row in group], window)
        if not parts:
            return
        for (number, at, _), found in zip(parts, repeated_starts([part for *_, part in parts], window), strict=True):
            doc, text, start = group[number][0], group[number][1], group[number][3] + at
            cuts = np.flatnonzero(np.diff(found) > 1) + 1
            for run in np.split(found, cuts) if len(found) else ():
                yield doc, text, start + int(run[0]), start + int(run[-1]) + window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: Iterator[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*KEY, "start", "end"])

        group, held = [], 0
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > SHARD_BYTES and row[2] != group[-1][2]:
                    yield batch_of(solve(group))
                    group, held = [], 0
                group.append(row)
                held += len(row[4])
        if group:
            yield batch_of(solve(group))

    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "_text", "start")
    return ordered.select(*KEY, "anchor", "start", "content").mapInArrow(run, "_doc long, _text long, start int, end int")


def at_places(docs: DataFrame, rows: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """The texts that ``rows`` lists places of, each once with its ``places``, and the stage table of the places.

    Repeated rows are one text here, and lose the same bytes.
    """
    place = F.struct("anchor", "start", "end", "recurs")
    places = stage(rows.groupBy(*KEY).agg(F.collect_set(place).alias("places")), job)
    return docs.join(places, KEY).dropDuplicates(KEY), places


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """For each text with strings of ``window`` bytes that occur earlier, its key and the ``spans`` they cover.

    Each stage table goes as soon as the next one is written, so that the
    largest of them never lie on disk together.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end")))
    texts, waiting, spans = docs.withColumn("places", whole), [], []
    for anchor in (ANCHOR_BYTES, (ANCHOR_BYTES + window) // 2, window):
        cut = stage(cut_pieces(texts, window, anchor), "byte-pieces")
        discard(*waiting)
        shared = stage(cut.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("shared")), "byte-shared")
        texts, places = at_places(docs, cut.join(shared, "anchor", "left").where("shared or recurs"), "byte-places")
        discard(cut, shared)
        found = stage(contents(texts, doc_type, whole=False), "byte-contents")
        discard(places)

        rank = F.struct("doc_id", "_text", "start")
        firsts = found.groupBy("anchor", "content").agg(F.min(F.struct(rank.alias("rank"), "_doc", "end", "recurs")).alias("first"))
        firsts = stage(firsts, "byte-firsts")
        copies = found.join(firsts, ["anchor", "content"]).where(
            ~(F.col("first.rank.start").eqNullSafe(F.col("start")) & (F.col("first._doc") == F.col("_doc")) & (F.col("first.rank._text") == F.col("_text")))
        )
        spans.append(stage(copies.select(*KEY, "start", "end"), "byte-copies"))
        discard(found)

        # Pieces that differ from others of their hash, or may repeat themselves, are left to sort.
        size = F.sum(F.expr("first.end - first.rank.start"))
        groups = firsts.groupBy("anchor").agg((F.count("*") > 1).alias("several"), (size > group_bytes).alias("large"))
        groups = stage(groups.where("several or large"), "byte-groups")
        left = firsts.join(groups, "anchor", "left").where("several or first.recurs").select(
            "first._doc", "first.rank._text", "anchor", "first.rank.start", "first.end", "first.recurs", F.coalesce("large", F.lit(False)).alias("large"))
        small, small_places = at_places(docs, left.where("not large"), "byte-places")
        texts, large_places = at_places(docs, left.where("large"), "byte-places")
        discard(firsts, groups)
        spans.append(stage(sorted_shards(contents(small, doc_type, whole=True), window), "byte-spans"))
        discard(small_places)
        waiting = [large_places]
        if large_places.isEmpty():
            break
    found = functools.reduce(DataFrame.unionByName, spans)
    repeated = stage(found.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-bytes")
    discard(*waiting, *spans)
    return repeated


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``docs`` without the bytes in any ``window`` bytes that also start earlier.

    Earlier means in a row with a smaller doc_id, or before in the same text.
    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and the kept
    bytes, which need not be valid text any more.  A null text is empty, a
    null doc_id comes first, rows that repeat id and text count as one, and
    other columns are not read.  Pieces of one hash with more than
    ``group_bytes`` are cut by longer strings before they are sorted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, runs, kept = text.encode(), 0, [b""]
                end = 0
                for start, stop in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > end or not runs:
                        runs += 1
                        kept.append(data[end:start])
                    end = max(end, stop)
                left = b"".join(kept) + data[end:]
                rows.append((len(data), len(data) - len(left), runs, left))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = keyed(docs)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    joined = rows.join(repeated_spans(rows, window, group_bytes), KEY, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, with a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
