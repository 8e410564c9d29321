"""Calendar arithmetic on month keys (``yyyyMM`` integers) and dates.

Month keys are compared and shifted through a *month index*, ``12 * year + month - 1``,
so that December is followed by January of the next year and a difference of two
indexes counts the month boundaries crossed (29 February to 1 March is 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, col_of


def _int_div(c: Column, d: int) -> Column:
    return F.floor(c / F.lit(d)).cast("int")


def month_key(d: ColumnOrName) -> Column:
    """``yyyyMM`` of a date or timestamp, as int; NULL stays NULL."""
    c = col_of(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_index(key: ColumnOrName) -> Column:
    """Month index of a ``yyyyMM`` key."""
    c = col_of(key)
    return (_int_div(c, 100) * 12 + c % 100 - 1).cast("int")


def month_index_of_date(d: ColumnOrName) -> Column:
    """Month index of a date or timestamp."""
    c = col_of(d)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def month_key_from_index(idx: ColumnOrName) -> Column:
    """``yyyyMM`` key of a month index."""
    c = col_of(idx)
    return (_int_div(c, 12) * 100 + c % 12 + 1).cast("int")


def month_gap(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later`` (both dates)."""
    return month_index_of_date(later) - month_index_of_date(earlier)


def first_day_of_month(key: ColumnOrName) -> Column:
    """First day of the month of a ``yyyyMM`` key, as a date."""
    c = col_of(key)
    return F.make_date(_int_div(c, 100), c % 100, F.lit(1))


def last_day_of_month(key: ColumnOrName) -> Column:
    """Last day of the month of a ``yyyyMM`` key, as a date (December included)."""
    return F.last_day(first_day_of_month(key))


def month_bounds(d: ColumnOrName) -> tuple[Column, Column]:
    """First and last day of the month of a date."""
    c = col_of(d)
    return F.trunc(c, "month"), F.last_day(c)


def month_key_text_to_date(s: ColumnOrName) -> Column:
    """Parse ``yyyyMM`` text to the first of that month; unreadable text gives NULL."""
    return F.try_to_timestamp(col_of(s), F.lit("yyyyMM")).cast("date")


def add_months_to_key(key: ColumnOrName, n: int | Column) -> Column:
    """Shift a ``yyyyMM`` key by ``n`` calendar months."""
    step = n if isinstance(n, Column) else F.lit(n)
    return month_key_from_index(month_index(key) + step)


def month_keys_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Array of the month keys from ``first`` to ``last`` inclusive.

    A span that ends before it starts, or a NULL bound, gives NULL, which
    ``explode`` turns into no rows.
    """
    lo = month_index(first)
    hi = month_index(last)
    seq = F.sequence(lo, hi, F.lit(1))
    return F.when(lo <= hi, F.transform(seq, lambda i: month_key_from_index(i)))


def age_years(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years of age on a date.

    Year difference, less one when the birthday has not been reached: a person born
    on 29 February reaches the next year on 1 March in common years.
    """
    b = col_of(birth)
    d = col_of(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def date_part(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp (time of day dropped)."""
    return F.to_date(col_of(ts))


def time_text(ts: ColumnOrName, fmt: str = "HH:mm:ss") -> Column:
    """Time of day of a timestamp, as text."""
    return F.date_format(col_of(ts), fmt)
