"""Topic dictionaries turned into 0/1 mention flags.

A dictionary maps each topic to literal keywords.  A row mentions a topic
when its text contains one of the keywords, compared without case under
Unicode simple case mapping; repeats count once.  Each topic becomes one
native expression, so tagging is a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regex metacharacters escaped so keywords match as literal text.
_META = set("\\.[]{}()<>*+-=!?^$|&#~ ")
# A mention in whole-word mode may not touch a letter, digit or underscore.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def literal_pattern(keyword: str) -> str:
    """A keyword as a regular expression that matches it literally."""
    return "".join("\\" + ch if ch in _META else ch for ch in keyword)


def topic_pattern(keywords: Sequence[str], whole_word: bool = False) -> str:
    """Case-insensitive (Unicode) alternation of a topic's keywords, optionally whole-word."""
    alternatives = "|".join(literal_pattern(k) for k in sorted(set(keywords), key=lambda k: (-len(k), k)))
    body = f"(?:{alternatives})"
    if whole_word:
        body = f"(?<!{_WORD_CHAR}){body}(?!{_WORD_CHAR})"
    return "(?iu)" + body


def load_dictionary(keywords: DataFrame, dictionary: str) -> dict[str, list[str]]:
    """Topic -> keywords of one dictionary of a ``(dictionary, topic, keyword)`` table.

    The dictionary is configuration, not data: it does not grow with the
    archive, and is brought to the driver to build expressions.
    """
    rows = (
        keywords.filter(F.col("dictionary") == dictionary)
        .select("topic", "keyword")
        .distinct()
        .collect()
    )
    topics: dict[str, list[str]] = {}
    for r in rows:
        topics.setdefault(r["topic"], []).append(r["keyword"])
    return dict(sorted(topics.items()))


def mention_flag(text: str | Column, keywords: Sequence[str], whole_word: bool = False,
                 null_as_zero: bool = True, regex: bool = False) -> Column:
    """1 when the text mentions any keyword, else 0; null text gives 0 (or null).

    With ``regex`` the keywords are Java regular expressions used as given.
    """
    c = F.col(text) if isinstance(text, str) else text
    pattern = "(?:" + "|".join(keywords) + ")" if regex else topic_pattern(keywords, whole_word)
    hit = c.rlike(pattern)
    if keywords and not regex and not whole_word and "".join(keywords).isascii():
        # In an ASCII text only A to Z have two cases; searching it for each keyword is faster than the pattern.
        found = reduce(or_, [F.lower(c).contains(k.lower()) for k in keywords])
        hit = F.when(F.octet_length(c) == F.char_length(c), found).otherwise(hit)
    flag = hit.cast("int")
    return F.coalesce(flag, F.lit(0)) if null_as_zero else flag


def tag_topics(df: DataFrame, text: str, topics: Mapping[str, Sequence[str]], prefix: str = "",
               whole_word: bool = False, null_as_zero: bool = True, regex: bool = False) -> DataFrame:
    """Add one 0/1 column per topic, named ``prefix + topic``, in one projection."""
    return df.withColumns(
        {prefix + t: mention_flag(text, kws, whole_word, null_as_zero, regex) for t, kws in topics.items()}
    )


def topic_long(df: DataFrame, ids: Sequence[str], topics: Sequence[str], prefix: str = "",
               topic_col: str = "topic", value_col: str = "value") -> DataFrame:
    """Wide topic columns to ``(ids..., topic, value)`` rows, one per topic."""
    pairs = F.array(*[F.struct(F.lit(t).alias(topic_col), F.col(prefix + t).alias(value_col)) for t in topics])
    return df.select(*ids, F.inline(pairs))
