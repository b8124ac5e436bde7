"""Shared business terms and exact decimal arithmetic as Spark column expressions.

All of these are built-in expressions, so they stay inside whole-stage code generation.

Business terms:

- a *live* order has a status that is not null and not exactly ``canceled`` or
  ``unavailable`` (``CANCELED`` is live: statuses compare exactly as stored);
- a *defined* payment has a type that is not null and not exactly ``not_defined``;
- the *gross* value of an order line is ``price + freight_value``, null if either is null,
  and then skipped by sums and means.

Rounding is always done once, on the exact value, with halves away from zero. Spark's
decimal division keeps a limited number of places, so means, percentages and ratios are
rounded here in integer arithmetic from their exact numerator and denominator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that make an order not live.
DEAD_STATUSES = ("canceled", "unavailable")
# The payment type that marks a payment without a method.
UNDEFINED_PAYMENT = "not_defined"

INTEGRAL = "decimal(38,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "order_status") -> Column:
    """True for a live order status; false or null otherwise (so filters drop nulls)."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*DEAD_STATUSES)


def is_defined_payment(payment_type: str | Column = "payment_type") -> Column:
    """True for a payment type that is not null and not exactly ``not_defined``."""
    t = col(payment_type)
    return t.isNotNull() & (t != F.lit(UNDEFINED_PAYMENT))


def gross(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Gross value of an order line: price plus freight, null if either is null."""
    return col(price) + col(freight)


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month of a zone-free timestamp, as ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp, so the month is truncated as a date.
    """
    return F.trunc(col(ts), "month").cast("timestamp_ntz")


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); consecutive months differ by one."""
    c = col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def add_months_ntz(ts: str | Column, months: int) -> Column:
    """Shift a month start by whole months, keeping the ``timestamp_ntz`` type."""
    return F.add_months(col(ts), months).cast("timestamp_ntz")


def ntz_literal(year: int, month: int = 1, day: int = 1) -> Column:
    """A zone-free timestamp literal at midnight."""
    return F.lit(f"{year:04d}-{month:02d}-{day:02d} 00:00:00").cast("timestamp_ntz")


def in_year(ts: str | Column, year: int) -> Column:
    """Half-open range test for one calendar year.

    Written as a range rather than ``year(ts) = y`` so that it reaches the Parquet scan
    as a pushed filter.
    """
    c = col(ts)
    return (c >= ntz_literal(year)) & (c < ntz_literal(year + 1))


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days of 86,400 seconds as a double, fractions kept.

    ``timestamp_diff`` on zone-free timestamps ignores the session time zone, so daylight
    saving changes never shift the result.
    """
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 86_400_000_000


def to_units(amount: str | Column, scale: int) -> Column:
    """A decimal amount as an integral ``decimal(38,0)`` count of ``10^-scale`` units."""
    return (col(amount) * F.lit(10**scale)).cast(INTEGRAL)


def round_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """``round(numerator / denominator, scale)``, halves away from zero, computed exactly.

    Both arguments must hold integral values. The result is ``decimal(38, scale)``; it is
    null when the denominator is null or zero.
    """
    n = numerator.cast(INTEGRAL)
    d = denominator.cast(INTEGRAL)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = ((a - a % b) / b).cast(INTEGRAL)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def round_mean(total: Column, count: Column, scale: int, total_scale: int = 2) -> Column:
    """Exact mean ``total / count`` of ``total_scale``-decimal values, rounded once."""
    numerator = to_units(total, total_scale) * F.lit(10**scale)
    denominator = col(count).cast(INTEGRAL) * F.lit(10**total_scale)
    return round_quotient(numerator, denominator, scale)


def round_percentage(part: Column, whole: Column, scale: int) -> Column:
    """``round(100 * part / whole, scale)`` for integral counts, halves away from zero."""
    return round_quotient(col(part).cast(INTEGRAL) * F.lit(100 * 10**scale), col(whole), scale)


def round_change(current: Column, previous: Column, scale: int = 2) -> Column:
    """``round(100 * (current - previous) / previous, scale)`` for 2-decimal money.

    Null when either value is null or the previous value is zero.
    """
    diff = to_units(col(current) - col(previous), 2) * F.lit(100 * 10**scale)
    return round_quotient(diff, to_units(previous, 2), scale)


def round_ratio(part: Column, whole: Column, scale: int) -> Column:
    """``round(part / whole, scale)`` for two 2-decimal money values."""
    return round_quotient(to_units(part, 2) * F.lit(10**scale), to_units(whole, 2), scale)


def round_money(amount: Column, scale: int) -> Column:
    """Round an exact decimal sum once to ``scale`` places, halves away from zero."""
    return F.round(amount, scale).cast(f"decimal(38,{scale})")


def money_literal(value: int | float | str | Decimal) -> Column:
    """A threshold as an exact decimal literal, so comparisons with money stay decimal."""
    return F.lit(Decimal(str(value)))
