"""Declared column tests, compiled into as few passes over a table as they need.

All null and accepted-value tests of a table are counts over its rows, so one aggregate
answers them together. A uniqueness test groups by its column and is a pass of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rules(NamedTuple):
    """The tests of one table: required columns, unique ones, and the values that a column may have."""

    not_null: Sequence[str]
    unique: Sequence[str] = ()
    accepted: dict[str, Sequence[str]] = {}


def count_failures(df: DataFrame, table_name: str, rules: Rules) -> DataFrame:
    """One row per test: table_name, column_name, test, failures.

    A null test counts rows with NULL, a value test rows with another non-NULL value, and a
    uniqueness test the non-NULL values that several rows have.
    """
    by_row = [("not_null", c, F.col(c).isNull()) for c in rules.not_null]
    by_row += [("accepted_values", c, ~F.col(c).isin(list(values))) for c, values in rules.accepted.items()]
    result = lambda test, column, failures: F.struct(
        F.lit(column).alias("column_name"), F.lit(test).alias("test"), failures.alias("failures"))
    counts = df.agg(*[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(by_row)])
    found = counts.select(F.inline(F.array(*[result(test, c, F.col(f"_{i}")) for i, (test, c, _) in enumerate(by_row)])))
    for column in rules.unique:
        repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").agg(F.count("*").alias("_n"))
        found = found.unionByName(repeated.select(F.inline(F.array(result("unique", column, F.col("_n"))))))
    return found.select(F.lit(table_name).alias("table_name"), "*")


def run_tests(tables: dict[str, DataFrame], rules: dict[str, Rules]) -> DataFrame:
    """The results of all tests, with status 'pass' or 'fail'; a failing test stops no other."""
    parts = [count_failures(tables[name], name, own) for name, own in rules.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
