"""Packing, sharding, quality, language, benchmark and personal-data operators on small made-up tables."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forum_analytics.llm import decontamination, language, packing, personal_data, quality_classifier, quality_rules, sharding
from forum_analytics.llm.common import fold, stage


def test_packing_round_trip(docs, texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_pieces(stage(packing.cut_documents(docs, packing.tokenizer_path(), 64), "test-pieces"), 64).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(ids[row["doc_id"]])
        ids[row["doc_id"]] += np.frombuffer(row["tokens"], "<u4").tolist()
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert {k: v for k, v in ids.items()} == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert sorted(places) == list(range(len(places)))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_long_white_space_is_packed(spark):
    path = packing.tokenizer_path()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_500_000 + "b", "x" + "\n" * 1_200_000, "word " * 400_000]
    cut = packing.cut_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    found = defaultdict(list)
    for row in sorted(cut.collect(), key=lambda r: (r["doc_id"], r["start"])):
        found[row["doc_id"]] += np.frombuffer(row["tokens"], "<u4").tolist()
    assert found == {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_patterns_use_every_piece_and_waste_little():
    rng = np.random.default_rng(0)
    histogram = {length: int(rng.integers(1, 4000)) for length in range(1, 1025)}
    patterns = packing.packing_patterns(histogram, 1024)
    used = Counter()
    for pattern, count in patterns:
        assert sum(length * times for length, times in pattern) <= 1024
        used.update({length: times * count for length, times in pattern})
    assert used == histogram
    assert sum(c for _, c in patterns) * 1024 < 1.01 * sum(k * v for k, v in histogram.items())


def test_shards_are_even_and_keep_groups_together(spark):
    groups = [0] * 50 + [1 + i // 3 for i in range(60)] + list(range(1000, 1050))
    rows = stage(spark.createDataFrame(list(enumerate(groups)), "_row long, _group long"), "test-rows")
    placed = sharding.balanced_shards(rows, 8).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert {len(s) for s in slots.values()} == {20} and all(sorted(s) == list(range(20)) for s in slots.values())
    homes = defaultdict(set)
    for row in placed:
        homes[row["_group"]].add(row["shard"])
    assert len(homes[0]) <= 4  # 50 rows fill two and a half shards
    assert sum(len(homes[g]) > 1 for g in range(1, 21)) <= 2


@pytest.mark.parametrize(
    ("sizes", "shards", "cut"),
    [
        ([2] * 160, 16, 0),  # every text twice, so that no lone row leaves room
        ([2] * 168, 16, 8),  # 21 rows a shard, so that each has one row of a pair
        ([300] + [2] * 80 + [1] * 20, 24, 0),  # a group that fills 15 of 24 shards
        ([2] + [1] * 15, 16, 0),
        ([1] * 5, 16, 0),
        ([7] * 9 + [3] * 30, 4, 3),
    ],
)
def test_shards_cut_no_more_groups_than_they_must(spark, sizes, shards, cut):
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    rows = stage(spark.createDataFrame(list(enumerate(groups)), "_row long, _group long"), "test-rows")
    placed = sharding.balanced_shards(rows, shards).collect()
    assert sorted(r["_row"] for r in placed) == list(range(len(groups)))
    held, homes = Counter(r["shard"] for r in placed), defaultdict(set)
    assert {held[shard] for shard in range(shards)} <= {len(groups) // shards, -(-len(groups) // shards)}
    for row in placed:
        homes[row["_group"]].add(row["shard"])
    fewest = {group: -(-size // max(1, len(groups) // shards)) if size > -(-len(groups) // shards) else 1 for group, size in enumerate(sizes)}
    assert sum(len(homes[group]) > fewest[group] for group in fewest) <= cut


@pytest.mark.parametrize(("sizes", "left"), [([2] * 160, 0.5), ([5] * 30 + [1] * 40, 0.5), ([90, 40] + [3] * 50 + [1] * 7, 0.9)])
def test_propagation_cuts_fewer_links_at_each_pass(spark, monkeypatch, sizes, left):
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    dealt = spark.createDataFrame([(i, g, i % 8) for i, g in enumerate(groups)], "_row long, _group long, shard int")
    cuts, measure = [], sharding.cut_links
    monkeypatch.setattr(sharding, "cut_links", lambda held: cuts.append(measure(held)) or cuts[-1])
    placed = sharding.propagate(stage(dealt, "test-rows")).collect()
    assert sorted((r["_row"], r["_group"]) for r in placed) == list(enumerate(groups))
    assert Counter(r["shard"] for r in placed) == Counter(i % 8 for i in range(len(groups)))
    assert all(later < earlier for earlier, later in zip(cuts[:-1], cuts[1:-1]))
    end = measure(spark.createDataFrame(placed).groupBy("_group", "shard").count())
    assert end == min(cuts) < left * cuts[0]


def test_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(7, item), (8, "Short item"), (9, ""), (None, None), (7, item)], "item_id long, text string")
    texts = {
        1: "a " + item.upper() + " b",
        2: " ".join(f"w{i}" for i in range(3, 15)),
        3: "x w4-w5 " + " ".join(f"w{i}" for i in range(6, 17)) + " short, item!",
        4: None,
    }
    docs = spark.createDataFrame(list(texts.items()) + [(4, "")], "doc_id long, text string")
    found = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.benchmark_hits(docs, benchmark).collect()]
    assert sorted(found) == [(1, 22, 20, ["7"]), (2, 12, 0, []), (3, 16, 15, ["7", "8"]), (4, 0, 0, []), (4, 0, 0, [])]


def test_rule_measures(spark):
    rows = [(1, "a b c d a b c\n\n# x\n# x"), (2, None), (3, "a a a a")]
    found = {r["doc_id"]: tuple(r)[2:] for r in quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (11, 11, 2, 1, 6), 2: (0, 0, 0, 0, 0), 3: (4, 4, 0, 0, 4)}


def test_rule_order_does_not_change_the_outcome(docs):
    rows = quality_rules.measured(docs)
    names = quality_rules.cascade(rows, quality_rules.RULES)
    assert sorted(names) == sorted(quality_rules.RULES)
    one, other = (quality_rules.passes(quality_rules.RULES, order) for order in (names, names[::-1]))
    assert rows.where(one != other).count() == 0


def test_personal_data_spans():
    # All of these are invented.
    text = "Write to a.b@mail.example.org or call +1 (212) 555-0188, 10.0.0.256 is no address but 10.0.0.25 is; 4111 1111 1111 1111."
    spans = personal_data.pattern_spans(text)
    assert [(kind, text[s:e]) for kind, s, e in spans] == [
        ("email", "a.b@mail.example.org"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0188"),
    ]
    assert personal_data.mask("call +1 212 555 0188.", [("phone", 5, 20)]) == "call [phone]."


def test_personal_data_counts_and_digest(spark, tmp_path):
    # Invented addresses and numbers.
    rows = [(1, "a@b.org and c@d.example, +1 (212) 555-0188"), (2, "10.0.0.1 or 4111 1111 1111 1111, e@f.org"), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    counts = {i: [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] for i, r in found.items()}
    assert counts == {1: [2, 0, 0, 1], 2: [1, 1, 1, 0], 3: [0] * 4, 4: [0] * 4}
    known = {1: "email:0:7,email:12:23,phone:25:42", 2: "email:33:40,ip:0:8,card:12:31", 3: "", 4: ""}
    assert {i: r["base_sha256"] for i, r in found.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in known.items()}


def test_personal_data_model_learns_spans_that_the_patterns_miss(spark):
    # Invented numbers and addresses; two texts have a number in a national style, one of them right after an address.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or see page {i} of {3 * i}") for i in range(300)]
    rows += [(900, "ring (212) 555-0188 now"), (901, None), (902, "chapter 12 of 30")]
    rows += [(903, "bob@example.org,(212)555-0188")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.personal_spans(docs, personal_data.learn_spans(docs)).collect()}
    assert all(len(found[i]["known"]) == 1 and not found[i]["added"] for i in range(300))
    assert not found[901]["known"] and not found[902]["added"]
    assert found[900]["added"] == ["phone:5:19"]
    assert (found[903]["known"], found[903]["added"]) == (["email:0:15"], ["phone:16:29"])


def test_best_spans_of_long_unbroken_text(monkeypatch):
    # Made-up numbers in one word; the weights are drawn at random.
    rng = np.random.default_rng(5)
    text = ",".join(f"x{i % 7}({200 + i})555-{1000 + i}" for i in range(60)) + "," + "0" * 5000 + ".0.0.1"
    weights = rng.normal(0, 2, (personal_data.FEATURES, len(personal_data.KINDS)))
    cuts = [m.start() for m in personal_data.ATOM.finditer(text)] + [len(text)]
    lattice = personal_data.Lattice(text, cuts)
    scores = (lattice.features @ weights).max(axis=1)
    best = [0.0] * len(cuts)
    for end in range(1, len(cuts)):
        ways = [best[left] + score for (left, right), score in zip(lattice.spans, scores, strict=True) if right == end]
        best[end] = max([best[end - 1], *ways])
    monkeypatch.setattr(personal_data, "MIN_ODDS", 0)
    worth = {(lattice.cuts[left], lattice.cuts[right]): score for (left, right), score in zip(lattice.spans, scores, strict=True)}
    for block in (1, 7, 512):
        monkeypatch.setattr(personal_data, "BLOCK_ATOMS", block)
        spans = sorted(span[1:] for span in personal_data.best_spans(text, 0, len(text), weights))
        assert all(end <= start for (_, end), (start, _) in pairwise(spans))
        assert sum(worth[span] for span in spans) == pytest.approx(best[-1])
    assert ("ip", len(text) - 5006, len(text)) in personal_data.pattern_spans(text)


def test_held_out_language_and_quality(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    held = docs.where(fold("doc_id", 3) == 1)
    found = language.identify_languages(held, language.learn_languages(docs.where(fold("doc_id", 3) != 1)))
    assert found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scores = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels.where(fold("doc_id", 5) != 0)))
    known = scores.join(labels.where(fold("doc_id", 5) == 0), "doc_id")
    assert known.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("table", ["docs", "no_docs"])
def test_models_take_odd_and_empty_tables(spark, request, table):
    rows = request.getfixturevalue(table)
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    count = rows.count()
    assert language.identify_languages(rows, language.learn_languages(rows)).count() == count
    assert quality_classifier.score_quality(rows, quality_classifier.learn_quality(rows, labels)).count() == count
    assert personal_data.personal_spans(rows, personal_data.learn_spans(rows)).count() == count
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(rows, benchmark).count() == count
    assert quality_rules.measured(rows).count() == count


def test_a_text_too_short_for_ngrams_may_have_any_language():
    weights = np.zeros((1 << language.BUCKET_BITS, 1), np.float32)
    model = language.LanguageModel(["de", "en"], np.array([[-1], [1]]), weights, np.ones(1))
    for text in ("a", "42 a", "# A", "\u00e9"):
        assert language.decode(model, text) == ("de", 0.5, True)
    for text in (None, "", " 42 #"):
        assert language.decode(model, text) == (language.UNDETERMINED, 0.0, True)
    assert language.decode(model, "ab")[1] == 0.5


def test_codewords_stay_apart():
    for count in (2, 4, 7, 12):
        codes = language.codewords(count)
        assert len({tuple(c) for c in codes.tolist()}) == count
