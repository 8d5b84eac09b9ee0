"""The five stages on documents with odd rows."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, base)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.where("text rlike '[a-z]@[a-z]+[.]com'").isEmpty()


def test_packed_pieces_hold_every_token_once(docs, texts, spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    ids, ends = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids[row["doc_id"]] = ids.get(row["doc_id"], b"") + row["tokens"]
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 1024
    assert {k: np.frombuffer(v, "<u2").tolist() for k, v in ids.items()} == {
        i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_stages_take_an_empty_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, base)
    assert docs.count() == 0
