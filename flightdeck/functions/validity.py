"""Checks that a text field holds a value of a given kind.

Patterns end in ``\\z`` rather than ``$``: Java's ``$`` also matches before a
trailing line terminator, which would let ``"1999\\r"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(value: str | Column) -> Column:
    """An optional ``-`` followed by ASCII digits only (no spaces, not empty)."""
    return _col(value).rlike(r"^-?[0-9]+\z")


def four_digit_year(value: str | Column) -> Column:
    """Exactly four ASCII digits."""
    return _col(value).rlike(r"^[0-9]{4}\z")


def bigint_text(value: str | Column) -> Column:
    """The value as bigint when it is ASCII digits that fit, else null."""
    v = _col(value)
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint"))


def small_int_text(value: str | Column) -> Column:
    """The value as int when it is 1 to 9 ASCII digits, else null."""
    v = _col(value)
    return F.when(v.rlike(r"^[0-9]{1,9}\z"), v.cast("int"))


def iso_date(value: str | Column) -> Column:
    """The value as a date when it is a valid ``YYYY-MM-DD`` calendar date, else null."""
    v = _col(value)
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd"))
