"""Near-duplicate groups, repeated passages and repeated bytes against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forum_analytics.llm import repeated_bytes
from forum_analytics.llm.repeated_bytes import GROUP_BYTES, remove_repeated_bytes
from forum_analytics.llm.repeated_passages import KEY, keyed, remove_repeated_passages
from forum_analytics.llm.simhash import close_pairs, near_duplicate_groups, simhash
from forum_analytics.llm.suffix_sort import LetterQueues, suffix_order


def test_simhash_counts_the_bits_of_every_shingle():
    words = "A b c d b c d".lower().split()
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(5)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 5)
    assert simhash("A b  c\nd b c d") % (1 << 64) == expected
    assert simhash(None) == simhash(" ") == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, bits):
    rng = np.random.default_rng(bits)
    values = {0, -1}
    for base in rng.integers(-(1 << 62), 1 << 62, 6).tolist():
        values |= {base}
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            masked = (base % (1 << 64)) ^ sum(1 << int(f) for f in flips)
            values.add(masked - (1 << 64) if masked >> 63 else masked)
    values = sorted(values)
    links = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()
    prints = np.array(values)
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= bits

    def groups(pairs):
        label = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups([(values[i], values[j]) for i, j in zip(*np.nonzero(near), strict=True)])


def test_groups_of_documents(docs, texts):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert len(found) == len(texts)
    assert found[30] == found[31] == found[32] == found[1] == 1
    empty = [i for i, t in enumerate(texts) if not (t or "").split()]
    assert {found[i] for i in empty} == {min(empty)}


def test_keys_tell_many_texts_without_an_id_apart(spark):
    docs = spark.range(400_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert keyed(docs).select(KEY).distinct().count() == 400_000


def test_repeated_passages_match_brute_force(docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    for number, own in enumerate(words):
        gone = {i + k for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for k in range(35)}
        row = found[number]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["text"] == " ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 0, 300])
def test_repeated_bytes_match_brute_force(docs, texts, group_bytes):
    found = {r["doc_id"]: r for r in remove_repeated_bytes(docs, group_bytes=group_bytes).collect()}
    seen = set()
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        row = found[number]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(gone))
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_a_phrase_in_every_text_is_not_sorted_in_one_task(spark, monkeypatch):
    phrase = "the same phrase stands in every one of these texts, whatever is written before it and after it. " * 2
    docs = spark.createDataFrame([(i, f"{i * 7919:040d}{phrase}{i * 104729:040d}") for i in range(200)], "doc_id long, text string")
    sort, largest = repeated_bytes.sorted_shards, []

    def watched(rows, window):
        largest.append(rows.groupBy("anchor").agg(F.sum(F.length("content")).alias("bytes")).agg(F.max("bytes")).first()[0] or 0)
        return sort(rows, window)

    monkeypatch.setattr(repeated_bytes, "sorted_shards", watched)
    assert remove_repeated_bytes(docs, group_bytes=4000).where(f"n_removed >= {len(phrase)}").count() == 199
    assert max(largest) <= 4000


def test_only_text_that_may_recur_is_sorted():
    rng = np.random.default_rng(3)
    long, other, single = (bytes(rng.integers(97, 123, size).astype(np.uint8)) for size in (300, 150, 200))
    parts = [long, single, other + long[50:200], b"a" * 250]
    kept = repeated_bytes.recurring_parts(parts, 100)
    assert kept == [(0, 50, long[50:200]), (2, 150, long[50:200]), (3, 0, parts[3])]
    everything = repeated_bytes.repeated_starts(parts, 100)
    found = repeated_bytes.repeated_starts([part for *_, part in kept], 100)
    assert {(n, p) for n, e in enumerate(everything) for p in e} == {(n, at + p) for (n, at, _), f in zip(kept, found) for p in f}
    assert repeated_bytes.recurring_parts([single], 100) == []


def test_empty_tables(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
    assert remove_repeated_bytes(no_docs).count() == 0


def test_suffix_order_sorts_any_text():
    rng = np.random.default_rng(5)
    for _ in range(300):
        text = np.r_[rng.integers(1, rng.integers(2, 6), rng.integers(0, 50)), 0]
        letters = text.tolist()
        assert suffix_order(text, 100).tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])


def test_queues_keep_their_order_on_disk():
    queues = LetterQueues(limit=4)
    for start in range(0, 30, 3):
        queues.push(np.arange(start, start + 3), np.array([1, 2, 1]))
    assert queues.pop(2).tolist() == list(range(1, 30, 3))
    assert queues.pop(1).tolist() == [i for i in range(30) if i % 3 != 1]
    assert queues.pop(9).tolist() == []
