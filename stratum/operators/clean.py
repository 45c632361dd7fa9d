"""Row filters and typing applied by the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every column in ``cols`` is present (apply after picking the latest row)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def cast_columns(df: DataFrame, types: dict[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to the given types.

    Casts follow ANSI rules and fail on a bad value; ``lenient=True`` turns
    such values into NULL instead (``try_cast``).
    """
    cast = (lambda c, t: F.col(c).try_cast(t)) if lenient else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})
