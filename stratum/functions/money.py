"""Decimal arithmetic for money: rounding, safe ratios and unit conversion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column, scale: int = 2, precision: int = 38) -> Column:
    """Round half away from zero to ``scale`` places, typed decimal(precision, scale).

    A column given by name keeps its name.
    """
    out = F.round(_col(c), scale).cast(f"decimal({precision},{scale})")
    return out.alias(c) if isinstance(c, str) else out


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the divisor is zero or NULL."""
    return _col(num) / F.nullif(_col(den), F.lit(0))


def cents_to_dollars(c: str | Column, scale: int = 2) -> Column:
    """Integer cents to dollars as an exact decimal, rounded to ``scale`` places."""
    return round_money(_col(c).cast("decimal(38,0)") / F.lit(Decimal("100.0")), scale)


def to_cents(c: str | Column) -> Column:
    """A decimal amount to whole cents, rounded half away from zero."""
    return F.round(_col(c) * F.lit(100), 0).cast("bigint")


def decimal_mean(total: str | Column, count: str | Column, precision: int, scale: int) -> Column:
    """Mean of a decimal(precision, scale) column from its sum and row count.

    Follows Spark's ``avg`` for decimals: the sum is typed decimal(p+10, s), the
    quotient is rounded to decimal(p+4, s+4). Pre-aggregated sums therefore give
    exactly what ``avg`` over the rows would.
    """
    sum_type = f"decimal({min(38, precision + 10)},{scale})"
    out_type = f"decimal({min(38, precision + 4)},{min(38, scale + 4)})"
    return (_col(total).cast(sum_type) / F.nullif(_col(count), F.lit(0)).cast("decimal(20,0)")).cast(out_type)


def with_dollars(df, cents_col: str, out: str, scale: int = 2):
    """Add ``out`` = integer cents in ``cents_col`` as dollars (exact decimal, ``scale`` places)."""
    return df.withColumn(out, cents_to_dollars(cents_col, scale))
