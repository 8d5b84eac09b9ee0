"""Text cleaning and tokenising as native Column expressions.

Everything here stays inside whole-stage code generation: regular
expressions, ``translate``, ``split`` and higher-order array functions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL: scheme or 'www.', one host label of ASCII letters, digits or hyphens,
# a dot, then at least two non-whitespace characters up to the next whitespace.
URL_PATTERN = r"(?:https?://|www\.)[A-Za-z0-9-]+\.\S{2,}"
# Clitic endings with a straight apostrophe, when no letter, digit or underscore follows.
CLITIC_PATTERN = r"'(?:s|ll|ve|m|re)(?![\p{L}\p{Nd}_])"
# Characters turned into spaces before whitespace is collapsed.
SEPARATORS = "\t\n\r*@-/"
# Tokens dropped from lowercased word counts as separator junk.
JUNK_TOKENS = ("", " ", "-", "*")
# Whitespace characters that split tokens: space, tab, LF, CR, FF and VT.
WHITESPACE_CLASS = r"[ \t\n\r\f\u000B]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: str | Column) -> Column:
    """Delete URLs (see ``URL_PATTERN``) up to the next whitespace."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_clitics(c: str | Column) -> Column:
    """Delete 's, 'll, 've, 'm and 're at a word end (straight apostrophe, exact case)."""
    return F.regexp_replace(_col(c), CLITIC_PATTERN, "")


def replace_separators(c: str | Column) -> Column:
    """Turn tab, LF, CR, '*', '@', '-' and '/' into spaces."""
    return F.translate(_col(c), SEPARATORS, " " * len(SEPARATORS))


def collapse_whitespace(c: str | Column) -> Column:
    """Turn each run of whitespace into one space."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def clean_text(c: str | Column) -> Column:
    """URLs, clitics and separators removed, whitespace collapsed; no trim, no lowercasing."""
    return collapse_whitespace(replace_separators(strip_clitics(strip_urls(c))))


def split_spaces(c: str | Column) -> Column:
    """Pieces between single U+0020 spaces, empty pieces included ('' gives [''])."""
    return F.split(_col(c), " ", -1)


def whitespace_tokens(c: str | Column) -> Column:
    """Lowercase and split at each whitespace character.

    Leading and inner empty pieces stay, trailing empty pieces go and '' gives
    a single empty token, which is how MLlib's ``Tokenizer`` behaves.
    """
    text = _col(c)
    pieces = F.split(F.lower(text), WHITESPACE_CLASS, -1)
    # Drop the run of trailing empty pieces; '' alone keeps its one empty piece.
    keep = F.when(text == "", F.lit(1)).otherwise(_last_non_empty(pieces))
    return F.when(keep > 0, F.slice(pieces, 1, keep)).otherwise(F.array().cast("array<string>"))


def _last_non_empty(arr: Column) -> Column:
    """1-based position of the last non-empty element, 0 when all are empty."""
    positions = F.transform(arr, lambda x, i: F.when(x != "", i + 1).otherwise(0))
    return F.coalesce(F.array_max(positions), F.lit(0))


def sentences(c: str | Column) -> Column:
    """The sentences of a text in order, without spaces at either end; empty ones are dropped.

    A sentence ends after '.', '!' or '?' when a space or the end of the text
    follows, so 'v1.2' stays whole and an abbreviation ends a sentence.
    """
    return F.filter(F.transform(F.split(_col(c), "(?<=[.!?]) ", -1), lambda x: F.trim(x)), lambda x: x != "")


# Split pattern of ``word_tokens``: any character that is not an ASCII letter, digit or underscore.
ASCII_NON_WORD = r"[^A-Za-z0-9_]"


def word_tokens(c: str | Column, pattern: str = ASCII_NON_WORD) -> Column:
    """Lowercase, split at every match of ``pattern`` and drop empty pieces.

    With the default pattern 'Café' gives 'caf'; pass ``[^\\p{L}\\p{Nd}_]`` to keep
    accented letters.
    """
    return F.filter(F.split(F.lower(_col(c)), pattern, -1), lambda x: x != "")


def letters_only_tokens(c: str | Column) -> Column:
    """Split at spaces, keep only Unicode letters of each piece, drop pieces left empty."""
    cleaned = F.transform(split_spaces(c), lambda x: F.regexp_replace(x, r"[^\p{L}]", ""))
    return F.filter(cleaned, lambda x: x != "")


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """The standard English stop-word list that MLlib's ``StopWordsRemover`` uses by default."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: str | Column, words: tuple[str, ...] | None = None) -> Column:
    """Remove stop words, compared ignoring case; order and repeats of the rest are kept."""
    words = english_stop_words() if words is None else words
    lowered = sorted({w.lower() for w in words})
    # A long IN list becomes a hash-set lookup (InSet) in the optimised plan.
    return F.filter(_col(tokens), lambda x: ~F.lower(x).isin(lowered))
