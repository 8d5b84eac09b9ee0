"""Rule-based quality filter, run as a short-circuit cascade of DataFrame expressions.

A document is kept when no rule rejects it.  The rules' costs and rejection
rates are estimated on a sample, and those that reject most for their cost run
first, so that most bad documents never reach the expensive ones.  The order
changes the time taken, never the outcome.
"""

from __future__ import annotations

import string
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import read_table, stage

# Rows on which the rules are timed; about as many are drawn at random.
SAMPLE_ROWS = 2000
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3

# Rules of document_quality_rules: SQL conditions that reject, over the measures and the text.
RULES = {
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > size(split(text, '\\n'))",
    "capitals": f"2 * (length(text) - length(translate(text, '{string.ascii_uppercase}', ''))) > word_chars",
    "exclamations": "2 * (length(text) - length(replace(text, '!', ''))) > n_words",
    "no_sentence": "NOT text RLIKE '[.!?\\u3002]'",
}


def without(characters: str) -> Column:
    """Length of the text without the given characters."""
    return F.length(F.translate("text", characters, ""))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the measures that the rules use; a null text has no words.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that an
    earlier line equals) and n_repeat_words (words in windows of three that
    the text has at least twice).  Other columns are not read.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = text.withColumn("_words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("_lines", lines).withColumn(
        "_windows",
        F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - (REPEAT_WORDS - 1), F.lit(0))),
            lambda word, at: F.xxhash64(word, *(F.get("_words", at + i) for i in range(1, REPEAT_WORDS))),
        ),
    )
    # Only texts that have a window twice sort theirs, to see which ones meet an equal one.
    numbered = F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(numbered)))

    def repeated(entry: Column, at: Column) -> Column:
        near = [F.get("_sorted", at + step)["window"] == entry["window"] for step in (-1, 1)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda entry: entry["at"])))
    step = F.transform(
        "_places", lambda place, at: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("_places", at + 1) - place, F.lit(REPEAT_WORDS)))
    )
    return rows.select(
        "doc_id",
        "text",
        F.size("_words").cast("long").alias("n_words"),
        without(SPACE).cast("long").alias("word_chars"),
        (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(step, F.lit(0), lambda total, words: total + words), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def cascade(rows: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of ``rules``, ordered by rejected rows per second on a sample of ``rows``."""
    total = rows.count()
    if not total:
        return list(rules)
    sample = stage(rows.sample(min(1.0, sample_rows / total), seed=0), "rule-sample")
    counts = sample.agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())).first()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        sample.select(F.expr(rule).alias("rejected")).write.format("noop").mode("overwrite").save()
        worth[name] = counts[name] / (time.perf_counter() - began)
    return sorted(rules, key=worth.get, reverse=True)


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """Whether no rule rejects a row; later rules are not evaluated once one does.  A rule that yields null accepts."""
    return ~reduce(Column.__or__, (F.coalesce(F.expr(rules[name]), F.lit(False)) for name in order), F.lit(False))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the basic ones, and whether all rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    total = docs.count()
    sample = docs.select("doc_id", "text").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=0)
    order = cascade(stage(measured(sample), "measured-sample"), RULES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(RULES, order)).alias("kept"),
    )
