"""Sums and ratios with consistent null handling: empty sums are 0, and division by zero or null returns null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName, column

MONEY = "decimal(20,6)"


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows matching `where`."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, column(value)))
    )


def sum_money(value: ColumnOrName, where: Column | None = None) -> Column:
    """Like `total`, but cast to `MONEY` so amounts stay exact and keep the same type across repeated aggregation."""
    return total(value, where).cast(MONEY)


def totals(counts: Iterable[str] = (), money: Iterable[str] = ()) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in counts] + [
        sum_money(name).alias(name) for name in money
    ]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return safe_divide(column(numerator).cast("double") * 100, denominator)


def exact_mean(column_name: str) -> Column:
    """Return the mean of a decimal column. Avoids `avg`, which limits the result to the input scale plus four."""
    return safe_divide(F.sum(column_name), F.count(column_name))


def relative_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference divided by the larger magnitude; 0 if equal, null if either is null."""
    left, right = column(left), column(right)
    return F.when(left == right, 0.0).otherwise(
        safe_divide(F.abs(left - right), F.greatest(F.abs(left), F.abs(right)))
    )
