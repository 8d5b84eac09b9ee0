"""Column helpers on small hand-made rows, including the odd ones."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from forum_analytics.functions import text
from forum_analytics.functions.time import utc_day, utc_month, utc_year


def _one(spark, value, expr, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_calendar_buckets_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1609459199,), (1609459200,)], "t long")
        days = [r[0] for r in df.select(utc_day("t")).orderBy(F.col("t")).collect()]
        months = [r[0] for r in df.select(utc_month("t")).orderBy(F.col("t")).collect()]
        years = [r[0] for r in df.select(utc_year("t")).orderBy(F.col("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [datetime.date(2020, 12, 31), datetime.date(2021, 1, 1)]
    assert months == ["2020-12", "2021-01"]
    assert years == [2020, 2021]


def test_clean_text_example(spark):
    assert _one(spark, "It's a-b https://ex.com/p don't!", text.clean_text("t")) == "It a b don't!"


def test_clean_text_keeps_curly_apostrophes_and_other_clitics(spark):
    src = "We’re here, I'd go, can't\tstop*now @you/me www.site.org/x ok they're"
    assert _one(spark, src, text.clean_text("t")) == "We’re here, I'd go, can't stop now you me ok they"


def test_clitics_need_a_word_end(spark):
    assert _one(spark, "it's x's 'sand she'llx", text.strip_clitics("t")) == "it x 'sand she'llx"


def test_url_needs_a_dot_and_two_characters(spark):
    assert _one(spark, "see http://a.bc and http://a.b and www.x", text.strip_urls("t")) == "see  and http://a.b and www.x"


def test_whitespace_tokens_match_mllib_tokenizer(spark):
    # Made-up texts that exercise empty, leading, inner and trailing separators.
    texts = ["", " ", "a", " a", "a ", "a  b ", "\tA\nb\r\x0bc\x0c", "Ünïcode WORDS  ", "x \t "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(text.whitespace_tokens("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == theirs


def test_word_tokens_match_regex_tokenizer(spark):
    texts = ["Café au lait", "re-use__it 2x!", "", "ÀÉ ok"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(text.word_tokens("t")).collect()]
    tok = RegexTokenizer(inputCol="t", outputCol="o", pattern="[^A-Za-z0-9_]", gaps=True, toLowercase=True)
    theirs = [r[0] for r in tok.transform(df).select("o").collect()]
    assert ours == theirs
    assert ours[0] == ["caf", "au", "lait"]


def test_stop_words_match_stop_words_remover(spark):
    df = spark.createDataFrame([(["The", "cat", "IS", "on", "a", "Mat", "the"],)], "t array<string>")
    ours = df.select(text.remove_stop_words("t")).first()[0]
    theirs = StopWordsRemover(inputCol="t", outputCol="o").transform(df).first()["o"]
    assert ours == theirs == ["cat", "Mat"]
    assert len(text.english_stop_words()) == 181


def test_space_pieces_and_lengths(spark):
    df = spark.createDataFrame([("",), ("a  b ",)], "t string")
    assert [r[0] for r in df.select(F.size(text.split_spaces("t"))).collect()] == [1, 4]


def test_letters_only_tokens_example(spark):
    assert _one(spark, "Café au lait x2 🔥", text.letters_only_tokens("t")) == ["Café", "au", "lait", "x"]
