"""Token-level operators: lemmatising, word vectors and lexicon scores.

Documents are exploded once to one row per token occurrence (``id``, ``pos``,
``token``), joined to the dictionary tables and grouped once by document.
The joins are plain: Spark sends a dictionary to every executor when its files
are small and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tokens(docs: DataFrame, id_col: str, tokens_col: str, keep_empty: bool = False) -> DataFrame:
    """``(id, pos, token)`` per occurrence.

    Documents with no tokens give no rows, or, with ``keep_empty``, one row
    with null ``pos`` and ``token`` so that a later grouping still sees them.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return docs.select(id_col, explode(tokens_col).alias("pos", "token"))


def lemma_table(lemmas: DataFrame) -> DataFrame:
    """One lemma per form: the smallest by code point when a form has several."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def with_lemmas(occurrences: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Each ``token`` replaced by the lemma of its lowercase form; unknown tokens stay as they are."""
    lem = lemma_table(lemmas).select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma"))
    joined = occurrences.join(lem, F.lower(occurrences["token"]) == F.col("_form"), "left")
    return joined.withColumn("token", F.coalesce("_lemma", "token")).drop("_form", "_lemma")


def lemmatize(docs: DataFrame, lemmas: DataFrame, id_col: str = "id", tokens_col: str = "tokens",
              out_col: str = "lemmas") -> DataFrame:
    """The lemmas of each document's tokens, in order and with repeats; no tokens give an empty array."""
    mapped = with_lemmas(explode_tokens(docs, id_col, tokens_col, keep_empty=True), lemmas)
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", "token"))
    regrouped = mapped.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("_pw"))
    return regrouped.select(id_col, F.transform("_pw", lambda x: x["token"]).alias(out_col))


def vector_lookup(occurrences: DataFrame, vectors: DataFrame) -> DataFrame:
    """Attach the word vector (as doubles) of each token's lowercase form; null when absent."""
    vec = vectors.select(F.col("word").alias("_word"), F.col("vector").cast("array<double>").alias("vector"))
    return occurrences.join(vec, F.lower(occurrences["token"]) == F.col("_word"), "left").drop("_word")


def mean_vectors(occurrences_with_vectors: DataFrame, size: int, id_col: str = "id") -> DataFrame:
    """Element-wise mean of the found vectors (of ``size`` numbers) per document, with the number found.

    ``occurrences_with_vectors`` must hold a row for every document (empty
    documents with a null token).  Every element is summed in one aggregate
    with partial sums, so a document leaves each task as a single row; a
    document with nothing found gets a null embedding.
    """
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"_s{i}") for i in range(size)]
    per_doc = occurrences_with_vectors.groupBy(id_col).agg(F.count("vector").alias("found"), *sums)
    mean = F.array(*[F.col(f"_s{i}") / F.col("found") for i in range(size)])
    return per_doc.select(id_col, F.when(F.col("found") > 0, mean).alias("embedding"), "found")


def lexicon_scores(occurrences: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("id",),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Sum of lexicon weights over the token occurrences of each group, and the label its sign gives.

    ``occurrences`` must hold a row for every group (empty ones with a null
    token), so every group gets a score; no join back is needed.  A column in
    ``keep`` has a value on one row of each group and null on the others.
    Weights are summed as decimals, so that opposite ones cancel to exactly 0.
    """
    lex = lexicon.select(F.col("word").alias("_word"), F.col("weight").cast("decimal(20,10)").alias("_weight"))
    scored = occurrences.join(lex, F.lower(occurrences["token"]) == F.col("_word"), "left")
    total = F.coalesce(F.sum("_weight").cast("double"), F.lit(0.0)).alias("score")
    sums = scored.groupBy(*keys).agg(*[F.max(c).alias(c) for c in keep], total)
    label = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")
    return sums.withColumn("sentiment", label)


def encode_documents(df: DataFrame, text_col: str, make_encoder, dim: int, out_col: str = "embedding",
                     batch_size: int = 256) -> DataFrame:
    """One vector per row from a caller's batch encoder, run with Arrow batches on the executors.

    ``make_encoder()`` is called once per Python worker and returns a
    function from a NumPy array of strings to an ``(n, dim)`` float array,
    for example a loaded sentence-embedding model.
    """
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    def load():
        encode = make_encoder()

        def predict(texts: np.ndarray) -> np.ndarray:
            return np.asarray(encode(texts), dtype=np.float64).reshape(len(texts), dim)

        return predict

    udf = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=None)
    return df.withColumn(out_col, udf(F.coalesce(F.col(text_col), F.lit(""))))
