"""Exact money sums.

Amounts are doubles. Summing doubles depends on the order of addition, which
can flip a threshold test such as ``total >= 9000``. Each amount is rounded to
four decimals and summed as a count of 1/10000 units in a decimal of 38 digits,
which is exact and order-independent; the total is divided once at the end.
Amounts from 1e24 on, and those that are not finite, are summed as doubles in a
second column: ten billion amounts below that fit the decimal sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10_000.0
_EXACT_LIMIT = 1e24


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_units(amount: Column | str) -> Column:
    """Amount rounded to 4 decimals as a whole number of 1/10000 units (null if too large)."""
    a = _c(amount)
    return F.when(F.abs(a) < _EXACT_LIMIT, F.rint(a * MONEY_SCALE).cast("decimal(28,0)"))


def inexact_part(amount: Column | str) -> Column:
    """The amount when it is too large or not finite for exact units, else null."""
    a = _c(amount)
    return F.when(~(F.abs(a) < _EXACT_LIMIT), a)


def exact_total(units: Column | str, rest: Column | str) -> Column:
    """Combine the unit sum and the fallback sum into a double total."""
    u, r = _c(units), _c(rest)
    return F.coalesce(u, F.lit(0)).cast("double") / MONEY_SCALE + F.coalesce(r, F.lit(0.0))


def exact_sum(amount: Column | str) -> Column:
    """A single aggregate expression: exact sum of amounts rounded to 4 decimals."""
    return exact_total(F.sum(exact_units(amount)), F.sum(inexact_part(amount)))


def money_parts(amount: Column | str) -> list[Column]:
    """Aggregates ``_units`` and ``_rest`` of a group of amounts, to be added up by :func:`money_total`."""
    return [F.sum(exact_units(amount)).alias("_units"), F.sum(inexact_part(amount)).alias("_rest")]


def money_total() -> Column:
    """The exact sum over groups that carry :func:`money_parts`."""
    return exact_total(F.sum("_units"), F.sum("_rest"))
