"""Keyed upserts and type-2 history (SCD2) on plain DataFrames.

History rows carry the key, the compared columns and four bookkeeping
columns: ``dbt_scd_id`` (hash of key and start), ``dbt_updated_at``,
``dbt_valid_from`` and ``dbt_valid_to`` (NULL while the version is open).
Intervals are half-open: a version holds from its start up to, not including,
its end. Values compare NULL-safe (NULL equals NULL).

Two ways to build history give the same rows:

* ``scd2_apply`` runs one snapshot: compare the open versions with a full
  source state, close changed or missing keys and open new versions.
* ``scd2_replay`` computes, in one pass, the history that daily snapshot runs
  over cumulative landed extracts would produce: per key it keeps the best row
  of each landing day (a partial aggregate, so repeated landings and hot keys
  shrink before the shuffle), carries the running best forward with a window
  and opens a version wherever the compared values change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.keys import surrogate_key
from stratum.operators.latest import latest_per_key
from stratum.sources.schemas import CHANGED_COL, LANDED_COL

SCD_COLUMNS = ["dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def values_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """NULL-safe equality of two column lists."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def version_start(landed: Column, run_hour: int) -> Column:
    """Start of a snapshot run: the landing day at ``run_hour`` o'clock UTC."""
    return landed.cast("timestamp") + F.make_interval(hours=F.lit(run_hour))


def scd2_replay(
    src: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    changed_col: str = CHANGED_COL,
    landed_col: str = LANDED_COL,
    run_hour: int = 2,
) -> DataFrame:
    """History from one snapshot run per landing day over cumulative extracts.

    The state at run ``d`` is, per key, the newest row among rows landed up to
    ``d`` (newest change date, NULL dates last, then later landing, then
    greatest values). A key enters at its first run; a version closes when a
    later state differs in any compared column. States are cumulative, so no
    key ever goes missing and nothing is closed for deletion.
    """
    keys, compared = list(keys), list(compared)
    ranked = F.struct(
        F.col(changed_col).isNotNull().alias("_dated"),
        F.col(changed_col).alias("_changed"),
        F.col(landed_col).alias("_landed"),
        *[F.col(c) for c in compared],
    )
    daily = (
        src.filter(_all_not_null(keys) & F.col(landed_col).isNotNull())
        .groupBy(*keys, landed_col)
        .agg(F.max(ranked).alias("_best"))
    )
    by_day = Window.partitionBy(*keys).orderBy(landed_col)
    states = daily.withColumn(
        "_state", F.max("_best").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_values", F.struct(*[F.col(f"_state.{c}").alias(c) for c in compared]))
    changes = states.withColumn("_prev", F.lag("_values").over(by_day)).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_values"))
    )
    versions = changes.select(
        *keys,
        *[F.col(f"_values.{c}").alias(c) for c in compared],
        version_start(F.col(landed_col), run_hour).alias("dbt_valid_from"),
    )
    by_start = Window.partitionBy(*keys).orderBy("dbt_valid_from")
    return versions.select(
        *keys,
        *compared,
        surrogate_key(*keys, "dbt_valid_from").alias("dbt_scd_id"),
        F.col("dbt_valid_from").alias("dbt_updated_at"),
        "dbt_valid_from",
        F.lead("dbt_valid_from").over(by_start).alias("dbt_valid_to"),
    )


def empty_history(spark, state: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """A history table with no rows, shaped for ``state``."""
    base = state.select(*keys, *compared).limit(0)
    return base.select(
        "*",
        F.lit(None).cast("string").alias("dbt_scd_id"),
        F.lit(None).cast("timestamp").alias("dbt_updated_at"),
        F.lit(None).cast("timestamp").alias("dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("dbt_valid_to"),
    )


def scd2_apply(
    history: DataFrame,
    state: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    run_ts: Column,
    hard_deletes: bool = True,
) -> DataFrame:
    """One snapshot run at ``run_ts`` against a full source ``state`` (unique, non-NULL keys).

    New keys open a version; changed keys close the open version at
    ``run_ts`` and open another; with ``hard_deletes`` keys missing from the
    state are closed (no tombstone row). Equal values change nothing, so
    repeating a run is harmless. Closed versions pass through untouched.
    """
    keys, compared = list(keys), list(compared)
    open_rows = history.filter(F.col("dbt_valid_to").isNull())
    closed_rows = history.filter(F.col("dbt_valid_to").isNotNull())
    o = open_rows.select(
        *keys,
        *[F.col(c).alias(f"_o_{c}") for c in compared],
        *[F.col(c).alias(f"_o_{c}") for c in ("dbt_scd_id", "dbt_updated_at", "dbt_valid_from")],
        F.lit(True).alias("_in_open"),
    )
    s = state.filter(_all_not_null(keys)).select(
        *keys, *[F.col(c).alias(f"_s_{c}") for c in compared], F.lit(True).alias("_in_state")
    )
    j = o.join(s, keys, "full")
    in_o = F.coalesce(F.col("_in_open"), F.lit(False))
    in_s = F.coalesce(F.col("_in_state"), F.lit(False))
    same = values_equal([F.col(f"_o_{c}") for c in compared], [F.col(f"_s_{c}") for c in compared])
    started_now = F.coalesce(F.col("_o_dbt_valid_from") == run_ts, F.lit(False))
    null_ts = F.lit(None).cast("timestamp")
    close_at = (
        F.when(in_s & same, null_ts)
        .when(in_s, run_ts)
        .otherwise(run_ts if hard_deletes else null_ts)
    )
    old_row = F.struct(
        *[F.col(k) for k in keys],
        *[F.col(f"_o_{c}").alias(c) for c in compared],
        F.col("_o_dbt_scd_id").alias("dbt_scd_id"),
        F.col("_o_dbt_updated_at").alias("dbt_updated_at"),
        F.col("_o_dbt_valid_from").alias("dbt_valid_from"),
        close_at.alias("dbt_valid_to"),
    )
    new_row = F.struct(
        *[F.col(k) for k in keys],
        *[F.col(f"_s_{c}").alias(c) for c in compared],
        surrogate_key(*[F.col(k) for k in keys], run_ts).alias("dbt_scd_id"),
        run_ts.alias("dbt_updated_at"),
        run_ts.alias("dbt_valid_from"),
        null_ts.alias("dbt_valid_to"),
    )
    # A version opened by this same run and changed again is replaced, not closed.
    keep_old = in_o & ~(in_s & ~same & started_now)
    open_new = in_s & (~in_o | ~same)
    rows = F.array(F.when(keep_old, old_row), F.when(open_new, new_row))
    updated = j.select(F.explode(rows).alias("_r")).filter(F.col("_r").isNotNull()).select("_r.*")
    return closed_rows.select(*keys, *compared, *SCD_COLUMNS).unionByName(updated)


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions: the current state of each key."""
    return history.filter(F.col("dbt_valid_to").isNull())


def scd2_superseded(history: DataFrame) -> DataFrame:
    """Closed versions only."""
    return history.filter(F.col("dbt_valid_to").isNotNull())


def scd2_as_of(history: DataFrame, ts: Column) -> DataFrame:
    """The versions valid at instant ``ts``: start at or before it, end after it or open."""
    return history.filter(
        (F.col("dbt_valid_from") <= ts) & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > ts))
    )


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Row changes from ``before`` to ``after`` (both one row per key).

    Emits 'insert' (after values) for new keys, 'delete' (before values) for
    vanished keys, and an 'update_preimage' / 'update_postimage' pair for keys
    whose compared values differ. Unchanged keys emit nothing.
    """
    keys, compared = list(keys), list(compared)
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in compared], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in compared], F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    same = values_equal([F.col(f"_b_{c}") for c in compared], [F.col(f"_a_{c}") for c in compared])

    def image(kind: str, prefix: str) -> Column:
        return F.struct(
            F.lit(kind).alias("_change_type"),
            *[F.col(k) for k in keys],
            *[F.col(f"{prefix}{c}").alias(c) for c in compared],
        )

    rows = F.array(
        F.when(in_a & ~in_b, image("insert", "_a_")),
        F.when(in_b & ~in_a, image("delete", "_b_")),
        F.when(in_a & in_b & ~same, image("update_preimage", "_b_")),
        F.when(in_a & in_b & ~same, image("update_postimage", "_a_")),
    )
    return j.select(F.explode(rows).alias("_r")).filter(F.col("_r").isNotNull()).select("_r.*")


def differing_ranges(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str], width: int) -> list[int]:
    """The ranges of ``width`` keys (by the first key, a whole number) in which two states differ.

    Each range has a count and two sums of row hashes, which tasks add up before anything moves.
    """
    row = [F.col(c) for c in (*keys, *compared)]

    def sums(state: DataFrame) -> DataFrame:
        return state.groupBy(F.floor(F.col(keys[0]) / width).alias("range")).agg(F.struct(F.count("*"), *(
            F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")) for seed in (1, 2))).alias("sums"))

    both = sums(before).join(sums(after).withColumnRenamed("sums", "new_sums"), "range", "full")
    return [r[0] for r in both.where(~F.col("sums").eqNullSafe(F.col("new_sums"))).select("range").collect()]


def change_feed_by_ranges(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str], ranges: int = 1000) -> DataFrame:
    """The change feed between two stored states of which most key ranges are alike.

    Checksums tell which of about ``ranges`` key ranges differ, and only those are joined. New rows of a
    warehouse lie close together by key, so a day's changes leave most ranges alone.
    """
    bounds = [state.agg(F.min(keys[0]), F.max(keys[0])).first() for state in (before, after)]
    known = [value for bound in bounds for value in bound if value is not None]
    width = max(1, (max(known) - min(known)) // ranges + 1) if known else 1
    differ = F.floor(F.col(keys[0]) / width).isin(differing_ranges(before, after, keys, compared, width))
    return change_feed(before.where(differ), after.where(differ), keys, compared)


def apply_change_feed(state: DataFrame, feed: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Apply a change feed to a state: drop deleted and updated keys, add inserts and post-images."""
    keys = list(keys)
    touched = feed.filter(F.col("_change_type").isin("delete", "update_preimage")).select(*keys).distinct()
    kept = state.select(*keys, *compared).join(touched, keys, "left_anti")
    added = feed.filter(F.col("_change_type").isin("insert", "update_postimage")).select(*keys, *compared)
    return kept.unionByName(added)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole and insert new ones; nothing is deleted.

    ``source`` must hold one row per key; NULL keys never match, so source
    rows with a NULL key part are inserted as they are.
    """
    keys = list(keys)
    return target.join(source.filter(_all_not_null(keys)), keys, "left_anti").unionByName(source)


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    changed_col: str = CHANGED_COL,
    landed_col: str | None = LANDED_COL,
    extra_order: Sequence[str] = (),
) -> DataFrame:
    """Upsert that never replaces a newer row with an older one.

    The batch is reduced to its latest row per key; target rows whose key is
    not in the batch pass through untouched, and only the rows of keys in the
    batch (target and batch together) go through the version rule. The
    target is matched against the batch's key list by a join that adaptive
    execution broadcasts when the list is small, so the large table is
    scanned but not shuffled. Batches may arrive in any order or grouping and
    loading one twice changes nothing. Rows with a NULL key part are dropped.
    """
    keys = list(keys)
    batch = latest_per_key(source.filter(_all_not_null(keys)), keys, changed_col, landed_col,
                           extra_order=extra_order)
    hits = batch.select(*keys, F.lit(True).alias("_in_batch"))
    marked = target.join(hits, keys, "left")
    untouched = marked.filter(F.col("_in_batch").isNull()).drop("_in_batch")
    touched = marked.filter(F.col("_in_batch")).drop("_in_batch")
    merged = latest_per_key(
        touched.unionByName(batch, allowMissingColumns=True), keys, changed_col, landed_col, extra_order=extra_order
    )
    return untouched.unionByName(merged.select(*untouched.columns))
