"""Numeric expressions: exact money rounding, report formatting and strict parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, col_of

CENT = Decimal("0.01")
TENTH = Decimal("0.1")

# An integer, or a decimal whose fraction is all zeros, with an optional sign.
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def round_to_step(x: ColumnOrName, step: Decimal | str = CENT, scale: int = 2, precision: int = 18) -> Column:
    """Nearest multiple of ``step``, halves upward (toward +infinity), exactly in decimal.

    ``1.005`` by 0.01 is 1.01, ``-2.505`` by 0.01 is -2.50, ``1.25`` by 0.1 is 1.3.
    ``step`` is a power of ten. Doubles would get 1.005 wrong, so the value is cast to
    decimal first, with enough decimals for a product of two amounts: it is rounded once.
    """
    step_d = Decimal(str(step))
    value = col_of(x).cast("decimal(36,14)") + F.lit(step_d / 2)
    return F.floor(value, F.lit(-step_d.adjusted())).cast(f"decimal({precision},{scale})")


def round_half_even(x: ColumnOrName, digits: int = 2) -> Column:
    """Round a double half-to-even on the scaled value, as pandas ``round`` does."""
    factor = float(10**digits)
    return F.rint(col_of(x) * F.lit(factor)) / F.lit(factor)


def to_long(s: ColumnOrName) -> Column:
    """Text to a 64-bit integer, or NULL.

    Spaces are trimmed; an integer or a decimal with a zero fraction ('0000042',
    '12.0', '-5') is read, leading zeros dropped; letters, non-zero fractions,
    empty text and overflow give NULL.
    """
    t = F.trim(col_of(s))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_WHOLE_NUMBER), whole.try_cast("bigint"))


def is_whole_number(s: ColumnOrName) -> Column:
    """1 when ``to_long`` reads the text, else 0."""
    return F.when(to_long(s).isNotNull(), 1).otherwise(0).cast("int")


def amount_text(x: ColumnOrName, decimal_mark: str = ",") -> Column:
    """Report text of an amount: rounded to cents (halves up), no thousands separator,
    at least one integer digit and exactly two decimals. NULL stays NULL."""
    txt = round_to_step(x, CENT, 2, 38).cast("string")
    return F.translate(txt, ".", decimal_mark) if decimal_mark != "." else txt
