"""Text jobs: word counts, lengths, TF-IDF, the annotation chain and the lexicon labelling job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.functions.text import (
    JUNK_TOKENS,
    clean_text,
    letters_only_tokens,
    remove_stop_words,
    sentences,
    split_spaces,
    whitespace_tokens,
)
from forum_analytics.functions.time import utc_day
from forum_analytics.operators import terms, tokens
from forum_analytics.operators.corpus import SENTIMENTS
from forum_analytics.operators.reports import explode_fields
from forum_analytics.plans import inputs
from forum_analytics.session import run_folder
from forum_analytics.sources import read_table, write_stage

log = logging.getLogger(__name__)

SCORER_NOTE = "lexicon scorer: sum of sentiment_lexicon weights over lemmatised, stop-word-free tokens"


def raw_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive counts of the pieces between single spaces, empty pieces included."""
    clean = inputs.clean_comments(spark, base_dir).select("body")
    return terms.term_counts(clean, split_spaces("body"))


def clean_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of lowercased whitespace tokens without stop words and separator junk."""
    clean = inputs.clean_comments(spark, base_dir).select("body")
    toks = F.filter(remove_stop_words(whitespace_tokens("body")), lambda x: ~x.isin(list(JUNK_TOKENS)))
    return terms.term_counts(clean, toks)


def comment_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per length in single-space-separated pieces ('' has length 1)."""
    clean = inputs.clean_comments(spark, base_dir).select("body")
    return clean.groupBy(F.size(split_spaces("body")).cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("documents"))


def tfidf_rows(clean: DataFrame, vocab_size: int = 10_000, min_df: int = 5) -> DataFrame:
    """TF-IDF rows of the cleaned comments.

    ``clean`` has one row per id.  The documents' term counts are materialised
    once: the document count, the vocabulary and the weights all read that
    stage instead of deduplicating the comment archive again.
    """
    tokenised = clean.select("id", whitespace_tokens("body").alias("tokens"))
    docs = inputs.staged(tokenised.select("id", terms.counted_terms(F.col("tokens")).alias("terms")))
    doc_terms = docs.select("id", F.inline("terms"))
    vocab = terms.vocabulary(doc_terms, vocab_size, min_df)
    return terms.tfidf(doc_terms, vocab, docs.count())


def tfidf_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each cleaned topical comment."""
    return tfidf_rows(inputs.clean_comments(spark, base_dir))


def top_tfidf_terms(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-weighted terms present in each cleaned topical comment.

    The weights are those of ``tfidf_rows``.  They stand in one sparse vector
    per comment, so its best terms are chosen within the row.
    """
    clean = inputs.clean_comments(spark, base_dir)
    docs = inputs.staged(clean.select("id", whitespace_tokens("body").alias("tokens")))
    doc_terms = docs.select(F.inline(terms.counted_terms(F.col("tokens"))))
    return terms.top_weighted(docs, terms.vocabulary(doc_terms), docs.count(), k)


# The annotation chain: clean text -> letter tokens -> stop words out, lemmas in -> vectors or lexicon.

def cleaned_text(clean: DataFrame) -> DataFrame:
    """``(id, body_clean)`` of the cleaned comments."""
    return clean.select("id", clean_text("body").alias("body_clean"))


def normalised(clean: DataFrame) -> DataFrame:
    """``(id, tokens)``: letters-only tokens of the cleaned text."""
    return cleaned_text(clean).select("id", letters_only_tokens("body_clean").alias("tokens"))


def lemmatised(spark: SparkSession, base_dir: str, clean: DataFrame) -> DataFrame:
    """``(id, lemmas)``: normalised tokens without stop words, mapped to lemmas."""
    return tokens.lemmatize(content_words(clean), read_table(spark, base_dir, "lemmas"))


def content_words(clean: DataFrame) -> DataFrame:
    """``(id, tokens)``: normalised tokens without stop words."""
    return normalised(clean).select("id", remove_stop_words("tokens").alias("tokens"))


def lemma_occurrences(spark: SparkSession, base_dir: str, clean: DataFrame) -> DataFrame:
    """``(id, pos, token)`` per lemma; a comment without any has one row with nulls."""
    occ = tokens.explode_tokens(content_words(clean), "id", "tokens", keep_empty=True)
    return tokens.with_lemmas(occ, read_table(spark, base_dir, "lemmas"))


def clean_comment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment bodies with URLs, clitic endings and separators removed and whitespace collapsed."""
    return cleaned_text(inputs.clean_comments(spark, base_dir))


def normalized_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-separated tokens of the cleaned text, letters only, case kept."""
    return normalised(inputs.clean_comments(spark, base_dir))


def lemmatized_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised tokens without stop words, each mapped to its dictionary lemma."""
    return lemmatised(spark, base_dir, inputs.clean_comments(spark, base_dir))


def token_vector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lemmatised token occurrence with its word vector (null when unknown)."""
    occ = lemma_occurrences(spark, base_dir, inputs.clean_comments(spark, base_dir)).filter(F.col("pos").isNotNull())
    out = tokens.vector_lookup(occ, read_table(spark, base_dir, "word_vectors"))
    return out.select("id", F.col("pos").cast("int").alias("position"), "token", "vector")


def document_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean word vector of each comment's lemmatised tokens, with the number of tokens found."""
    occ = lemma_occurrences(spark, base_dir, inputs.clean_comments(spark, base_dir))
    vectors = read_table(spark, base_dir, "word_vectors")
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    return tokens.mean_vectors(tokens.vector_lookup(occ, vectors), max(size or 0, 0))


def lexicon_labels(spark: SparkSession, base_dir: str, clean: DataFrame) -> DataFrame:
    """Lexicon score and label of each cleaned comment."""
    occ = lemma_occurrences(spark, base_dir, clean)
    return tokens.lexicon_scores(occ, read_table(spark, base_dir, "sentiment_lexicon"))


def lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and label of each cleaned topical comment."""
    return lexicon_labels(spark, base_dir, inputs.clean_comments(spark, base_dir))


def sentence_records(texts: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(id, sentences)``: one record per text (id, body_clean) that lists its labelled sentences in order.

    Each sentence is exploded to a row that carries it and one row per content
    word, all grouped again by text, so the sentences travel once.
    """
    none = F.lit(None).cast("string")

    def rows(sentence, place):
        words = remove_stop_words(letters_only_tokens(sentence))
        position = (place + 1).cast("int").alias("position")
        head = F.struct(position, sentence.alias("sentence"), none.alias("token"))
        return F.concat(F.array(head), F.transform(words, lambda word: F.struct(position, none.alias("sentence"), word.alias("token"))))

    occ = texts.select("id", F.inline(F.flatten(F.transform(sentences("body_clean"), rows))))
    labelled = tokens.lexicon_scores(tokens.with_lemmas(occ, lemmas), lexicon, ["id", "position"], ["sentence"])
    entry = F.struct("position", "sentence", "score", "sentiment")
    return labelled.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("sentences"))


def sentence_sentiment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lexicon score and label of every sentence, so that a comment with mixed feelings shows both.

    The comments' records are written as one nested table, which is then
    flattened to a row per sentence.
    """
    texts = cleaned_text(inputs.clean_comments(spark, base_dir))
    records = sentence_records(texts, read_table(spark, base_dir, "lemmas"), read_table(spark, base_dir, "sentiment_lexicon"))
    path = out_dir or run_folder(spark, "labelled_sentences")
    write_stage(records, path)
    stored = spark.read.schema(records.schema).parquet(path)
    return explode_fields(stored, "sentences", ["position", "sentence", "score", "sentiment"])


def sentiment_labelling_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, annotate and label the topical comments, writing the labelled stage table as Parquet.

    The labels come from the lexicon scorer (see ``SCORER_NOTE``); the note is
    stored beside the table in ``_scorer``.
    """
    clean = inputs.clean_comments(spark, base_dir)
    labels = lexicon_labels(spark, base_dir, clean).select("id", "sentiment")
    out = clean.select("id", "subreddit", "body", clean_text("body").alias("body_clean"), "created_utc", "score")
    out = out.join(labels, "id", "left").withColumn("sentiment", F.coalesce("sentiment", F.lit("neutral")))
    path = out_dir or run_folder(spark, "labelled_comments")
    write_stage(out, path)
    spark.createDataFrame([(SCORER_NOTE,)], "scorer string").write.json(f"{path}/_scorer")
    log.info("labelled comments written to %s by the %s", path, SCORER_NOTE)
    return spark.read.parquet(path)


def sentiment_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the lexicon's label agrees with the outside annotator's, per community.

    Every pair of labels has a row; ``share`` is the pair's part of the
    comments with that annotated label.
    """
    clean = inputs.staged(inputs.clean_comments(spark, base_dir).select("id", "subreddit", "body"))
    annotated = read_table(spark, base_dir, "comment_labels").filter(F.col("sentiment").isin(list(SENTIMENTS))).select(
        F.col("comment_id").alias("id"), F.col("sentiment").alias("annotated"), "confidence")
    lexicon = lexicon_labels(spark, base_dir, clean).select("id", F.col("sentiment").alias("lexicon"))
    pairs = clean.select("id", "subreddit").join(annotated, "id").join(lexicon, "id")
    cells = [(a, b) for a in SENTIMENTS for b in SENTIMENTS]
    here = {cell: (F.col("annotated") == cell[0]) & (F.col("lexicon") == cell[1]) for cell in cells}
    counted = pairs.groupBy("subreddit").agg(*[
        F.struct(F.lit(a).alias("annotated"), F.lit(b).alias("lexicon"), F.count_if(here[a, b]).alias("comments"),
                 F.count_if(F.col("annotated") == a).alias("_of"),
                 F.avg(F.when(here[a, b], F.col("confidence"))).alias("mean_confidence")).alias(f"{a}_{b}") for a, b in cells])
    rows = counted.select("subreddit", F.inline(F.array(*[f"{a}_{b}" for a, b in cells])))
    share = F.try_divide(F.col("comments").cast("double"), F.col("_of").cast("double"))
    return rows.select("subreddit", "annotated", "lexicon", "comments", share.alias("share"), "mean_confidence")


def approx_distinct_authors_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct commenting authors per UTC day and topical community."""
    comm = inputs.topical_comments(spark, base_dir).select("created_utc", "subreddit", "author")
    return comm.groupBy(utc_day("created_utc").alias("day"), "subreddit").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("authors"))


def approx_comment_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment length (code points) per community."""
    comm = inputs.topical_comments(spark, base_dir).filter(F.col("body").isNotNull())
    q = F.percentile_approx(F.length("body"), [0.5, 0.9, 0.99], accuracy)
    out = comm.groupBy("subreddit").agg(q.alias("q"))
    return out.select("subreddit", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_frequent_terms(spark: SparkSession, base_dir: str, support: float = 0.0075, tracked: int = 8192) -> DataFrame:
    """Heavy-hitter words per topical community: terms above ``support`` of the community's tokens.

    One pass fills a frequent-items sketch of ``tracked`` terms per community,
    whose size does not depend on the vocabulary; only sketches are shuffled.
    A count errs by at most 3.5 / ``tracked`` of the tokens (0.043 %).
    """
    comm = inputs.topical_comments(spark, base_dir).select("subreddit", "body")
    toks = F.filter(remove_stop_words(whitespace_tokens("body")), lambda x: x != "")
    words = comm.select("subreddit", F.explode(toks).alias("term"))
    most = int(1 / support) + 1
    found = words.groupBy("subreddit").agg(F.count(F.lit(1)).alias("_w"),
                                           F.expr(f"approx_top_k(term, {most}, {tracked})").alias("_top"))
    listed = found.select("subreddit", "_w", F.inline("_top").alias("term", "occurrences"))
    return listed.filter(F.col("occurrences") > F.col("_w") * support).select("subreddit", "term", "occurrences")
