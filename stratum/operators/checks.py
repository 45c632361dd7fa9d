"""Declarative data tests as DataFrames of violations or counts.

Each check returns rows naming the table and column it tested, so results
from many tables union into one report. Counting checks run as a single
aggregate per table, never as one job per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def _key_string(cols: Sequence[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Key values held by more than one row: table_name, key_value, row_count. NULL keys are skipped."""
    cols = list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.filter(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), _key_string(cols).alias("key_value"), "row_count")
    )


def count_nulls(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """NULL rows per column, in one pass: table_name, column_name, null_count."""
    cols = list(cols)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def check_accepted_values(
    df: DataFrame, col: str, values: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(*id_cols, col)


def freshness(
    df: DataFrame,
    table_name: str,
    as_of: dt.datetime | str,
    ts_col: str = "ModifiedDate",
    warn_hours: float = FRESHNESS_WARN_HOURS,
    error_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Age of the newest change against warn and error limits (strictly greater fails).

    A table with no dated row is an error.
    """
    as_of_ts = F.to_timestamp(F.lit(str(as_of)))
    newest = df.agg(F.max(ts_col).alias("max_modified"))
    age = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("max_modified"))) / F.lit(3_600_000_000.0)
    return newest.select(
        F.lit(table_name).alias("table_name"),
        "max_modified",
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("max_modified").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass"),
    )


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table_name).alias("table_name"), "row_count")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, ref_col: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent key, counted.

    Rows are counted per reference before the join, so a much used one takes a single row there.
    """
    refs = child.select(F.col(ref_col).alias("_ref")).filter(F.col("_ref").isNotNull()).groupBy("_ref").count()
    keys = parent.select(F.col(parent_key).alias("_ref"))
    return refs.join(keys, "_ref", "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_count")).select(
        F.lit(relation).alias("relation"), "orphan_count"
    )
