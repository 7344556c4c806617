"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional sign and ASCII digits; leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

SPACE_OR_TAB = " \t"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(SPACE_OR_TAB))


def is_number(text: Column) -> Column:
    """True when ``text`` is a decimal number; false (never null) otherwise."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The nearest double to a validated number; null for anything else.

    The pattern check comes first because the cast alone would also accept
    forms such as ``NaN``, ``Infinity`` or a trailing ``d``.
    """
    return F.when(is_number(text), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """A validated integer as BIGINT; null when it is not an integer or overflows."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)),
                  text.try_cast("bigint"))
