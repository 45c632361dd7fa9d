"""Latest row per key: the version rule every layer shares.

A row is newer when its ``ModifiedDate`` is later; a NULL date loses to any
date; equal dates go to the later landing day; rows still tied are ordered by
their values (greatest first) so the pick is the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources.schemas import CHANGED_COL, LANDED_COL


def recency_order(
    df: DataFrame,
    keys: Sequence[str],
    changed_col: str = CHANGED_COL,
    landed_col: str | None = LANDED_COL,
    tiebreak: Sequence[str] | None = None,
    extra_order: Sequence[str] = (),
) -> list[Column]:
    """Sort expressions putting the newest version of a key first.

    ``extra_order`` names columns that settle full ties, smallest first.
    """
    order = [F.col(changed_col).desc_nulls_last()]
    if landed_col and landed_col in df.columns:
        order.append(F.col(landed_col).desc_nulls_last())
    skip = set(keys) | {changed_col, landed_col or ""}
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in skip and c != "rowguid" and not c.startswith("_")]
    order += [F.col(c).desc_nulls_last() for c in tiebreak]
    order += [F.col(c).asc_nulls_last() for c in extra_order]
    return order


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    changed_col: str = CHANGED_COL,
    landed_col: str | None = LANDED_COL,
    tiebreak: Sequence[str] | None = None,
    extra_order: Sequence[str] = (),
) -> DataFrame:
    """Keep the newest version of each key.

    Planned as ``row_number() = 1`` over a window partitioned by the key, which
    Spark executes with a partial top-1 (``WindowGroupLimit``) before the
    shuffle, so repeated rows of a hot key are cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(
        *recency_order(df, keys, changed_col, landed_col, tiebreak, extra_order)
    )
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def number_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "row_num") -> DataFrame:
    """Number the rows of each key 1..n in the given order."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
