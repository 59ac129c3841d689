"""Month arithmetic on ``yyyyMM`` integer periods, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_to_date(period: Column) -> Column:
    """First day of the month of a ``yyyyMM`` integer."""
    return F.make_date((period / 100).cast("int"), (period % 100).cast("int"), F.lit(1))


def date_to_period(d: Column) -> Column:
    """``yyyyMM`` integer of a date."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def shift_period(period: Column, months: int) -> Column:
    """Move a ``yyyyMM`` period by ``months`` (negative goes back), across year ends."""
    return date_to_period(F.add_months(period_to_date(period), months))


def period_label(period: Column) -> Column:
    """Fiscal run label: 202510 gives 'F25_P10'."""
    return F.date_format(period_to_date(period), "'F'yy'_P'MM")


def shift_period_value(period: int, months: int) -> int:
    """The same month arithmetic for a plain Python ``yyyyMM`` integer."""
    index = (period // 100) * 12 + (period % 100 - 1) + months
    return (index // 12) * 100 + index % 12 + 1
