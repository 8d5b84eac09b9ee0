"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``max_bits`` bits share a value that
lies within half that distance of both.  Every distinct fingerprint emits all
such values, a shuffle brings equal values together, and each fingerprint is
linked to one hub of its value after their distance is checked.  Fingerprints
are distinct, so a value is shared by at most 65 close and 992 farther ones
however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import connected_components, read_table, slices, stage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set when
    more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, fingerprint long")


def flips(positions: range, count: int) -> Column:
    """A literal array of masks that each flip ``count`` of the bit ``positions``."""
    masks = [sum(1 << bit for bit in chosen) for chosen in combinations(positions, count)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks)).cast("array<long>")


def shared_values(distinct: DataFrame, max_bits: int, half: range) -> DataFrame:
    """Values within half of ``max_bits`` of each fingerprint, as ``(value, fingerprint)``, equal values in one partition.

    An odd distance has no middle: one side must go a bit farther.  As the two
    sides then differ in parity, only fingerprints with an even number of ones
    do.  Of three differing bits two lie in the same half of the word, so the
    farther values flip bits of one ``half`` only, and both halves are run.
    The shuffle goes by the other half's bits; the flips in ``half`` are made
    after it, which moves a tenth of the rows.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: farther values are too many to emit")
    other = range(32, 64) if half.start == 0 else range(32)
    none = flips(half, 0)
    near = F.concat(none, flips(half, 1)) if max_bits > 1 else none
    far = F.concat(near, flips(half, 2 if max_bits == 3 else 1)) if max_bits % 2 else near
    moved = distinct.select("fingerprint", F.explode(F.concat(none, flips(other, 1)) if max_bits > 1 else none).alias("mask"))
    moved = moved.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    moved = moved.repartition(F.shiftrightunsigned("value", 32) if half.start == 0 else F.col("value").bitwiseAND(0xFFFFFFFF))
    masks = (
        F.when(F.col("value") != F.col("fingerprint"), none)
        .when(F.expr("bit_count(fingerprint) % 2 = 0"), far)
        .otherwise(near)
    )
    flipped = moved.select("fingerprint", "value", F.explode(masks).alias("mask"))
    return flipped.select(F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "fingerprint")


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all within ``max_bits`` of each other.

    Fingerprints at one value are each linked to its closest one, not to each
    other.  Two that are near a value are always close enough; the distance of
    the others to the hub is checked.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, hub = np.empty(0, np.int64), np.empty(0, np.int64)  # of the group that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.concatenate([value, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([hub, batch.column(1).to_numpy(zero_copy_only=False)])
            starts = np.r_[True, values[1:] != values[:-1]]
            hubs = prints[np.maximum.accumulate(np.where(starts, np.arange(len(values)), 0))]
            value, hub = values[-1:], hubs[-1:]
            found = (prints != hubs) & (np.bitwise_count((prints ^ hubs).view(np.uint64)) <= max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(hubs[found])], ["a", "b"])

    def linked(half: range) -> DataFrame:
        ordered = shared_values(distinct, max_bits, half).sortWithinPartitions(
            "value", F.expr("bit_count(value ^ fingerprint)"), "fingerprint"
        )
        return ordered.mapInArrow(link, "a long, b long")

    return linked(range(32)).unionByName(linked(range(32, 64))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of fingerprints at
    most ``max_bits`` apart leads to.  Texts without words share fingerprint 0
    and are linked like any others.  Repeated rows stay repeated; rows without
    a doc_id take part, but never name a group.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash-prints")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    pairs = stage(close_pairs(firsts.select("fingerprint"), max_bits), "simhash-pairs")
    groups = connected_components(pairs, "simhash-groups")
    joined = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
