"""String cleaning expressions used by the silver layer.

All are JVM-side column expressions. ``trim`` strips the space character only:
tabs and no-break spaces stay, as the source system's trim does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (only U+0020)."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim, then turn an empty string into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def trim_lower(c: str | Column) -> Column:
    """Trim, then lower-case (Unicode lower case)."""
    return F.lower(F.trim(_col(c)))


def trim_upper(c: str | Column) -> Column:
    """Trim, then upper-case."""
    return F.upper(F.trim(_col(c)))


def join_present(sep: str, *cols: str | Column) -> Column:
    """Join the trimmed parts that are neither NULL nor blank; '' when none are left."""
    return F.concat_ws(sep, *[blank_to_null(c) for c in cols])


def concat_null_as(fill: str, *parts: str | Column) -> Column:
    """Concatenate parts, each NULL part replaced by ``fill``; values are not trimmed."""
    return F.concat(*[F.coalesce(_col(p), F.lit(fill)) for p in parts])


CLEANERS = {
    "trim": trim_spaces,
    "blank_to_null": blank_to_null,
    "lower": trim_lower,
    "upper": trim_upper,
}


def clean_strings(df, rules: dict[str, str]):
    """Apply one cleaning rule per column: 'trim', 'blank_to_null', 'lower' or 'upper'."""
    return df.withColumns({name: CLEANERS[rule](name) for name, rule in rules.items()})
