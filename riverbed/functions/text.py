"""Tokenizers as Column expressions (JVM-side, inside whole-stage codegen).

Four modes, which give different token counts on the same line:

``words``       runs of non-word characters separate; empty pieces dropped;
                lower-cased.
``raw``         same separators, case kept; trailing empty pieces dropped, a
                leading one kept; an empty line gives one ``''``.
``fields``      as ``raw``, but an empty or blank line gives nothing.
``whitespace``  every single white-space character separates; trailing empty
                pieces dropped, leading and inner ones kept; an empty line
                gives one ``''``.

A word character is an ASCII letter, digit or underscore, so accented and CJK
letters act as separators (``café`` gives ``caf``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A maximal run of characters other than ASCII letters, digits and underscore.
WORD_SEPARATORS = "[^A-Za-z0-9_]+"
#: One white-space character: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHAR = "[ \\t\\n\\x0B\\f\\r]"

MODES = ("words", "raw", "fields", "whitespace")


def empty_strings() -> Column:
    """An empty ``ARRAY<STRING>``."""
    return F.array().cast("array<string>")


def _split_drop_trailing(line: Column, piece_sep: str, run_sep: str) -> Column:
    """Split like a split that drops trailing empty pieces.

    Trailing separators are removed first, so a line made only of separators
    yields no piece at all.
    """
    stripped = F.regexp_replace(line, run_sep + "\\z", "")
    return F.when(stripped == "", empty_strings()).otherwise(F.split(stripped, piece_sep, -1))


def tokens(line: Column | str, mode: str = "fields") -> Column:
    """``ARRAY<STRING>`` of the line's tokens under ``mode``."""
    if isinstance(line, str):
        line = F.col(line)
    if mode == "words":
        pieces = F.split(line, WORD_SEPARATORS, -1)
        return F.transform(F.filter(pieces, lambda p: p != ""), F.lower)
    if mode == "raw":
        return F.when(line == "", F.array(F.lit(""))).otherwise(
            _split_drop_trailing(line, WORD_SEPARATORS, WORD_SEPARATORS)
        )
    if mode == "fields":
        return _split_drop_trailing(line, WORD_SEPARATORS, WORD_SEPARATORS)
    if mode == "whitespace":
        return F.when(line == "", F.array(F.lit(""))).otherwise(
            _split_drop_trailing(line, SPACE_CHAR, SPACE_CHAR + "+")
        )
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def ascii_int(token: Column) -> Column:
    """INT of a token of ASCII digits in INT range, else null."""
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("int"))
