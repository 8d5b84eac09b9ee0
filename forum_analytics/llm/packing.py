"""Packing of tokenised documents into fixed-length training sequences, shortest pack first.

Documents are cut into full sequences and one shorter rest.  The number of
pieces of each length, at most one count per possible length, is all that the
placement needs: lengths are placed longest first, always into the packs that
are shortest so far, and whole groups of equal packs are updated at once.  The
resulting packing patterns are joined back to the pieces by their rank among
pieces of the same length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forum_analytics.llm.common import read_table, slices, stage, with_position

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# The vocabulary of byte_bpe_50k.json, as ranks, for an encoder several times as fast with the same ids.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
PLAIN_TOKENIZER_FILE = "byte_bpe_50k.json"

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one string of a text that is a token of its own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranked vocabulary is the file ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(encoder: tiktoken.Encoding, plain: Callable[[], Tokenizer], text: str) -> np.ndarray:
    """The ids of a text.  The faster encoder gives up on very long runs of white space; those texts go to the plain one."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(plain().encode(text, add_special_tokens=False).ids, "<u4")


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_bytes: int = 4) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each document into pieces of at most ``size`` tokens.

    Every document ends with one end token, so a null or empty text is one
    piece of length 1.  Repeated rows are packed as often as they come.
    Returns doc_id, start, length, tokens (little-endian ids of ``id_bytes``
    bytes; 2 are enough for this vocabulary) and doc_tokens; other columns of
    ``docs`` are not read.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, width = load_encoder(tokenizer), END_OF_DOCUMENT.to_bytes(id_bytes, "little"), id_bytes * size
        plain = cache(lambda: Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer), PLAIN_TOKENIZER_FILE)))
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = token_ids(encoder, plain, text or "").astype(f"<u{id_bytes}").tobytes() + end
                rows += [(doc, at // id_bytes, ids[at : at + width], len(ids) // id_bytes) for at in range(0, len(ids), width)]
            doc, start, tokens, total = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, batch.schema.field(0).type),
                    pa.array(start, pa.int64()),
                    pa.array([len(t) // id_bytes for t in tokens], pa.int64()),
                    pa.array(tokens, pa.binary()),
                    pa.array(total, pa.int64()),
                ],
                ["doc_id", "start", "length", "tokens", "doc_tokens"],
            )

    schema = f"doc_id {doc_type}, start long, length long, tokens binary, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Patterns ``((length, times), ...)`` with the number of packs that follow each.

    Each step fills up one group of equal packs or uses up one length, so the
    patterns number at most a few per possible length, however many pieces
    there are.
    """
    packs: dict[int, list[list]] = defaultdict(list)  # by free room: [pattern, number of packs]
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, group in packs.items() if group), default=0)
            if room >= length:
                pattern, count = packs[room].pop()
                times = min(room // length, -(-left // count))
                used = min(count, left // times)
                if used < count:
                    packs[room].append([pattern, count - used])
            else:
                pattern, room = (), size
                times = min(size // length, left)
                used = left // times
            packs[room - times * length].append([(*pattern, (length, times)), used])
            left -= used * times
    return [(tuple(pattern), count) for group in packs.values() for pattern, count in group]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of a written table a ``sequence_id`` and an ``offset`` in that sequence.

    Needs columns doc_id, start and length (1 to ``size``); keeps the others.
    Offsets in a sequence are gapless from 0.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, first, ranks = [], 0, defaultdict(int)
    for pattern, count in packing_patterns(histogram, size):
        offset = 0
        for length, times in pattern:
            slots.append((length, ranks[length], ranks[length] + count * times, times, first, offset))
            ranks[length] += count * times
            offset += length * times
        first += count
    table = pieces.sparkSession.createDataFrame(
        slots, "length long, _from long, _to long, _times long, _first long, _offset long"
    )
    order = [c for c in ("doc_id", "start", "piece") if c in pieces.columns]
    ranked = with_position(pieces, ["length"], order, "_position")
    at = F.col("_position") - F.col("_from")
    # The slots are bounded by the possible lengths, never by the number of documents.
    return (
        ranked.join(F.broadcast(table), "length")
        .where("_position >= _from and _position < _to")
        .select(
            *pieces.columns,
            (F.col("_first") + F.floor(at / F.col("_times"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + at % F.col("_times") * F.col("length")).cast("long").alias("offset"),
        )
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder``, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every token of ``documents`` in a training sequence; one row per piece, with a checksum of its ids."""
    pieces = cut_documents(read_table(spark, base_dir, "documents"), tokenizer_path())
    narrow = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(stage(narrow, "token-pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
