"""Small column expressions shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Inside functions over arrays Spark does not share repeated expressions, so
    an array that each element looks into would be rebuilt for each element.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def blank_separated(text: Column) -> Column:
    """The words of ``text`` between blanks, tabs and line ends; none for null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BLANK_PATTERN), "")
