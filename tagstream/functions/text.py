"""Column expressions over post text. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All but ASCII letters and space, TAB, LF, VT, FF and CR. These named classes match
# several times faster than the ranges a-z and A-Z do.
_CLEAN_KEEP = "[^\\p{Alpha}\\s]"
# Characters removed from both ends after deletion: everything up to U+0020.
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"
# Separators for the plain word count: space, CR and LF (tabs stay inside tokens).
_WORD_COUNT_SPLIT = "[ \\r\\n]"
# Separators for words of cleaned content: any run of the six white space characters.
_CONTENT_SPLIT = "[ \\t\\n\\x0B\\f\\r]+"


def normalize_text(text: Column) -> Column:
    """Clean raw status text the way the posts table stores it.

    In order: delete every character other than ASCII letters and the six white
    space characters, strip characters up to U+0020 from both ends, lower-case,
    turn each CRLF into one space, then each remaining CR or LF into one space.
    Inner tabs, VTs and repeated spaces are kept; null stays null.
    """
    kept = F.regexp_replace(text, _CLEAN_KEEP, "")
    trimmed = F.regexp_replace(kept, _EDGE_CONTROL, "")
    lowered = F.lower(trimmed)
    crlf = F.regexp_replace(lowered, "\\r\\n", " ")
    return F.regexp_replace(crlf, "[\\r\\n]", " ")


def word_count_tokens(line: Column) -> Column:
    """Tokens of a plain text line: split at space, CR and LF, empty tokens dropped.

    Case, punctuation, tabs and non-ASCII characters stay inside tokens."""
    return F.filter(F.split(line, _WORD_COUNT_SPLIT), lambda t: t != F.lit(""))


def content_words(content: Column) -> Column:
    """Words of cleaned content: split at runs of white space, empty tokens dropped."""
    return F.filter(F.split(content, _CONTENT_SPLIT), lambda t: t != F.lit(""))


def normalize_term(term: Column) -> Column:
    """A watched keyword as matched: white space trimmed from both ends, lower-cased."""
    return F.lower(F.regexp_replace(term, "^\\s+|\\s+$", ""))


def shorten(value: Column, width: int = 20) -> Column:
    """Console-style cell: values longer than ``width`` characters become their
    first ``width - 3`` characters followed by '...'."""
    return F.when(
        F.char_length(value) > width,
        F.concat(F.substring(value, 1, width - 3), F.lit("...")),
    ).otherwise(value)
