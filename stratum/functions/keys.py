"""Key and timestamp expressions: hash surrogate keys and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 (32 lower-case hex digits) of the values as strings joined by '|', NULL written 'NULL'.

    A NULL and the string 'NULL' hash alike, as do values containing '|'; use it
    for identity, never for change detection.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NULL")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def with_surrogate_key(df: DataFrame, cols: list[str], out: str) -> DataFrame:
    return df.withColumn(out, surrogate_key(*cols))


def run_timestamp(as_of: dt.datetime | str | None = None) -> Column:
    """The run's timestamp as a literal, fixed once per run; the current instant if none is given."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def with_run_timestamp(df: DataFrame, out: str = "_loaded_at", as_of=None) -> DataFrame:
    return df.withColumn(out, run_timestamp(as_of))


def run_date(as_of: dt.date | str | None = None) -> Column:
    """The run date as a literal; today (UTC) if none is given."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return F.to_date(F.lit(as_of))
    return F.lit(as_of)
