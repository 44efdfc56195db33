"""Parsing of numeric text as it arrives in intake files.

A value parses when, trimmed of spaces, it is a signed decimal number with an
optional fraction and exponent, or an infinity. Everything else is null:
``n/a``, ``NaN``, ``23,4`` (decimal comma), the empty string, words. A bare
cast is not enough, because Spark also accepts ``1d``, ``1f`` and ``NaN``,
so the text is checked against a pattern first. The patterns end in ``\\z``,
since ``$`` would also accept a line break at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal with optional fraction and exponent: 72, -3, 72.0, .5, 1e2.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Signed infinity, any case.
INFINITY_PATTERN = r"^[+-]?(?i:inf|infinity)\z"
# Optionally signed run of digits: the only text that may load as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def parses_as_number(text: Column) -> Column:
    """True when the text parses as a number; null stays null."""
    t = _trimmed(text)
    return t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN)


def parse_numeric(text: Column) -> Column:
    """The double nearest to the parsed value, or null when it does not parse."""
    t = _trimmed(text)
    return F.when(parses_as_number(text), t.try_cast("double"))


def is_integer_literal(text: Column) -> Column:
    """True when the trimmed text is an optionally signed run of digits.

    Null input gives null; callers deciding a column type treat null as
    "not an integer".
    """
    return _trimmed(text).rlike(INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse integer text straight to a 64-bit integer, never through a double."""
    return F.when(is_integer_literal(text), _trimmed(text).try_cast("long"))
