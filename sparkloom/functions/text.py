"""Tokenizers and normalizers for text jobs, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the word count: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Java's \s: the word-count separators plus vertical tab.
JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"
# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = "[!-/:-@\\[-`{-~]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(line) -> Column:
    """Maximal runs of characters other than the five separators; never empty."""
    return F.array_remove(F.split(_col(line), WORD_SEPARATORS), "")


def java_split_tokens(line) -> Column:
    """Tokens of Java's ``line.split("\\\\s+")``.

    A leading separator gives a leading empty token, trailing empty pieces are
    dropped, and a line with no separator (the empty line included) is one
    piece. A whitespace-only line therefore gives no tokens.
    """
    line = _col(line)
    pieces = F.split(line, JAVA_WHITESPACE)
    trimmed = F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""),
                     F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    only_space = line.rlike("^" + JAVA_WHITESPACE + "$")
    return F.when(only_space, F.array().cast("array<string>")).otherwise(trimmed)


def strip_ascii_punctuation_lower(line) -> Column:
    """Delete ASCII punctuation (not replace it), then lower-case."""
    return F.lower(F.regexp_replace(_col(line), ASCII_PUNCTUATION, ""))


def space_tokens(line) -> Column:
    """Split on the space character only, dropping empty pieces; tabs stay in tokens."""
    return F.array_remove(F.split(_col(line), " "), "")


def adjacent_pairs(tokens, sep: str = " ") -> Column:
    """Each two consecutive tokens joined by ``sep``: n tokens give n-1 pairs."""
    tokens = _col(tokens)
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n),
                      lambda a, b: F.concat(a, F.lit(sep), b))


def first_code_point(s) -> Column:
    """The first character (Unicode code point) of a string."""
    return F.substring(_col(s), 1, 1)
