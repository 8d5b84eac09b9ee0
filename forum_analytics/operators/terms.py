"""Term statistics: word counts, document lengths, vocabularies and TF-IDF rows."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_analytics.operators.ranking import ranked_top


def term_counts(docs: DataFrame, tokens: F.Column, out_col: str = "token") -> DataFrame:
    """Occurrences of each distinct token over all documents (partial aggregates per partition)."""
    return docs.select(F.explode(tokens).alias(out_col)).groupBy(out_col).agg(F.count(F.lit(1)).alias("occurrences"))


def document_term_counts(docs: DataFrame, id_col: str, tokens: F.Column) -> DataFrame:
    """``(id, term, term_count)`` for every term of every document."""
    return docs.select(id_col, F.explode(tokens).alias("term")).groupBy(id_col, "term").agg(
        F.count(F.lit(1)).alias("term_count"))


def counted_terms(tokens: F.Column) -> F.Column:
    """The different terms of one token array with their ``term_count``, as an array of structs.

    Equal tokens meet by sorting within the row, so whole documents are
    counted where they are, without a shuffle.
    """
    def with_value(value, make):
        # A lambda's argument is computed once, however often it is used.
        return F.transform(F.array(value), make)[0]

    def runs(words):
        places = F.sequence(F.lit(0), F.size(words) - 1)
        starts = F.filter(places, lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        return with_value(starts, lambda firsts: F.transform(firsts, lambda first, nth: F.struct(
            F.get(words, first).alias("term"),
            (F.coalesce(F.get(firsts, nth + 1), F.size(words)) - first).cast("bigint").alias("term_count"))))

    return F.when(F.size(tokens) > 0, with_value(F.array_sort(tokens), runs))


def vocabulary(doc_terms: DataFrame, vocab_size: int = 10_000, min_df: int = 5) -> DataFrame:
    """The ``vocab_size`` most frequent terms among those in at least ``min_df`` documents.

    Ties go to the smaller term.  Returns ``(term, df, total, rank)`` with at
    most ``vocab_size`` rows, so the result is safe to broadcast.
    """
    stats = doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("term_count").alias("total"))
    stats = stats.filter(F.col("df") >= min_df)
    return ranked_top(stats, [F.col("total").desc(), F.col("term").asc()], vocab_size)


def inverse_frequency(n_docs: int) -> F.Column:
    """``ln((N + 1) / (df + 1))`` of a vocabulary term."""
    return F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))


def tfidf(doc_terms: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term_count * ln((N + 1) / (df + 1))`` for the vocabulary terms of each document, unnormalised."""
    rows = doc_terms.join(F.broadcast(vocab.select("term", "df")), "term")
    weight = F.col("term_count") * inverse_frequency(n_docs)
    return rows.select(F.col(doc_terms.columns[0]), "term", "term_count", weight.alias("weight"))


def top_weighted(docs: DataFrame, vocab: DataFrame, n_docs: int, k: int) -> DataFrame:
    """``(id, term_rank, term, weight)``: the ``k`` terms of each document of ``docs`` (id, tokens) that weigh most.

    Weights are those of ``tfidf``; ties go to the smaller term.  The
    vocabulary, bounded by its size, is brought to the driver to build the
    vectors.  Nothing is shuffled: each row yields its own terms.
    """
    # In term order, so that the smaller of two positions is the smaller term.
    known = vocab.select("term", inverse_frequency(n_docs).alias("idf")).orderBy("term").collect()
    if not known:
        return docs.select("id", F.lit(0).alias("term_rank"), F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    counts = CountVectorizerModel.from_vocabulary([r["term"] for r in known], inputCol="tokens", outputCol="counts")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in known]), inputCol="counts", outputCol="weights")
    vectors = weigh.transform(counts.transform(docs)).select("id", F.unwrap_udt("weights").alias("v"))
    entries = F.zip_with("v.values", "v.indices", lambda w, i: F.struct((-w).alias("less"), i.alias("position")))
    best = vectors.select("id", F.posexplode(F.slice(F.array_sort(entries), 1, k)).alias("nth", "best"))
    names = docs.sparkSession.createDataFrame([(i, r["term"]) for i, r in enumerate(known)], "position int, term string")
    return best.select("id", (F.col("nth") + 1).alias("term_rank"), F.col("best.position").alias("position"),
                       (-F.col("best.less")).alias("weight")).join(F.broadcast(names), "position").select(
        "id", "term_rank", "term", "weight")
