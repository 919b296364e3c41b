"""Number conversions of the load: whole-number ints and two-decimal money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.contracts import MONEY

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _as_double(c: Column) -> Column:
    return c.try_cast("double")


def to_whole_int(c: Column) -> Column:
    """Number (or numeric text) to int: fractions round half away from zero,
    values outside the int range and non-numbers become null."""
    return F.round(_as_double(c), 0).try_cast("int")


def not_whole_int(c: Column) -> Column:
    """True for a non-null value that is not a whole number within int range."""
    d = _as_double(c)
    return c.isNotNull() & (
        d.isNull() | F.isnan(d) | (d != F.floor(d)) | (d < _INT_MIN) | (d > _INT_MAX))


def to_money(c: Column) -> Column:
    """Number (or numeric text) to decimal(10,2).

    A double is taken in its shortest decimal form and rounded half up to
    cents; an amount of 10^8 or more after rounding becomes null.
    """
    return c.try_cast(MONEY)


def money_overflow(c: Column) -> Column:
    """True for a non-null amount that does not fit decimal(10,2)."""
    return c.isNotNull() & to_money(c).isNull()
