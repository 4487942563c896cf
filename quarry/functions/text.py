"""Column expressions for the two tokenizers and for cutting file bodies into lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-count separators: space, tab, line feed, carriage return and form feed. Vertical tab,
# no-break, ideographic and zero-width spaces are not separators and stay inside tokens.
WHITESPACE_PATTERN = "[ \\t\\n\\r\\f]+"

# Line ends: CRLF, lone CR or lone LF.
LINE_END_PATTERN = "\\r\\n|\\r|\\n"

# The 32 ASCII punctuation characters, deleted by the index tokenizer:
# ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION_PATTERN = "\\p{Punct}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_split(text: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters; never holds an empty string."""
    parts = F.split(_col(text), WHITESPACE_PATTERN, -1)
    return F.filter(parts, lambda w: w != F.lit(""))


def body_lines(body: Column | str) -> Column:
    """Array of a body's lines, line ends excluded.

    A final line end adds no line and an empty body has none; an empty line elsewhere is ''.
    """
    b = _col(body)
    without_final_end = F.regexp_replace(b, "(\\r\\n|\\r|\\n)\\z", "")
    return F.when(b == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(without_final_end, LINE_END_PATTERN, -1)
    )


def strip_ascii_punctuation(text: Column | str) -> Column:
    """Delete (not replace) ASCII punctuation; other scripts' marks stay."""
    return F.regexp_replace(_col(text), ASCII_PUNCTUATION_PATTERN, "")


def space_split(text: Column | str) -> Column:
    """Cut at every single space the way the index tokenizer does.

    An empty string gives one empty word, a string of spaces gives none, and otherwise
    trailing spaces go first while leading and inner empty pieces stay words. ``rtrim``
    removes only U+0020, so tabs and other spaces stay inside words.
    """
    s = _col(text)
    trimmed = F.rtrim(s)
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def index_words(line: Column | str) -> Column:
    """Words of one line under the index rules: punctuation deleted, then single-space cuts."""
    return space_split(strip_ascii_punctuation(line))
