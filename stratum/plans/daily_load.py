"""Daily loads of all sources that know how far they have come.

A mark holds the last landing day in the bronze tables. A load reads the days after it,
and moves the mark once every table is done. What a table held before, and what its load
changed, is noted as soon as it is known, so a load that was stopped goes on where it was and
reports the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.plans.bronze import load_rows, read_landed
from stratum.sources.schemas import CHANGED_COL, LANDED_COL, LOAD_ORDER, SOURCE_KEYS, SOURCE_REQUIRED
from stratum.sources.store import TableStore
from stratum.sources.tables import extract_path

PROGRESS, MARK = "daily_load", "mark"
REPORT = "table_name string, rows_read bigint, inserted_keys bigint, replaced_keys bigint, row_count bigint"
VALIDATED = ("table_name string, rows_landed bigint, rows_quarantined bigint, row_count bigint, keys_held_back bigint, "
             "keys_missing bigint")


def landed_after(df: DataFrame, first: str | None, last: str) -> DataFrame:
    """Rows that landed after the day ``first`` (from the beginning if None) and up to ``last``."""
    day = F.col(LANDED_COL)
    upto = day <= F.lit(last).cast("date")
    return df.where(upto if first is None else upto & (day > F.lit(first).cast("date")))


def load_days(store: TableStore, landing_dir: str, first: str | None, last: str, loaded_at=None) -> list[tuple]:
    """Load the days after ``first`` up to ``last`` into every bronze table; one report row per table."""
    days, report = f"{PROGRESS}/{first}-{last}", []
    for table in LOAD_ORDER:
        result = store.noted(days, table)
        if result is None:
            path, name = extract_path(landing_dir, table), f"bronze_{table}"
            landed = landed_after(read_landed(store.spark, path, table, store), first, last)
            before = store.noted(days, f"{table}_before")
            if before is None:
                before = store.read(name).count() if store.exists(name) else 0
                store.note(days, f"{table}_before", str(before))
            stored = load_rows(store, landed, path, SOURCE_KEYS[table], name, loaded_at)
            # Keys never leave the table, and a row of these days is the latest of its key only if this load brought it.
            rows, fresh = stored.agg(F.count("*"), F.count_if(F.lit(True) if first is None else F.col(LANDED_COL) > F.lit(first).cast("date"))).first()
            inserted = rows - int(before)
            result = f"{landed.count()} {inserted} {fresh - inserted} {rows}"
            store.note(days, table, result)
        report.append((table, *map(int, result.split())))
    return report


def incremental_daily_load(
    store: TableStore, landing_dir: str, run_date: str, last_loaded: str | None = None, loaded_at=None,
) -> DataFrame:
    """Bring all bronze tables up to ``run_date``, reading only what landed since the last load.

    The stored mark decides where to start. A store without one is first filled up to
    ``last_loaded``, or from the beginning if that is None. Returns per table: rows read, keys
    that are new, keys whose latest row now comes from this load, and rows afterwards. A run date
    that is not after the mark changes nothing.
    """
    mark = store.noted(PROGRESS, MARK)
    if mark is None and last_loaded is not None:
        load_days(store, landing_dir, None, last_loaded, loaded_at)
        store.note(PROGRESS, MARK, last_loaded)
        mark = last_loaded
    if mark is not None and run_date <= mark:
        report = [(table, 0, 0, 0, store.read(f"bronze_{table}").count()) for table in LOAD_ORDER]
    else:
        report = load_days(store, landing_dir, mark, run_date, loaded_at)
        store.note(PROGRESS, MARK, run_date)
    return store.spark.createDataFrame(report, REPORT)


def broken_rules(table: str) -> Column:
    """The required columns that a landed row of ``table`` lacks."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in SOURCE_REQUIRED[table]]), lambda c: c.isNotNull())


def validated_load(store: TableStore, landing_dir: str, loaded_at=None) -> DataFrame:
    """Load every bronze table from rows that keep all rules of their source, and set the others aside.

    A key whose newest row breaks a rule keeps its newest valid one. Rows set aside go to
    ``quarantine_<table>`` with the rules that they break. Returns per table: rows landed and set
    aside, rows of the bronze table, keys held back at an older row, and keys without any valid row.
    """
    report = []
    for table in LOAD_ORDER:
        path, keys = extract_path(landing_dir, table), SOURCE_KEYS[table]
        landed = read_landed(store.spark, path, table, store).withColumn("_broken", broken_rules(table))
        valid = F.size("_broken") == 0
        store.write(f"quarantine_{table}", landed.where(~valid).withColumnRenamed("_broken", "broken_rules"))
        load_rows(store, landed.where(valid).drop("_broken"), path, keys, f"bronze_{table}", loaded_at)
        # Newest change and landing day of each key's valid rows and of the others; a NULL change date is the oldest.
        newest = F.struct(F.col(CHANGED_COL).isNotNull().alias("dated"), CHANGED_COL, LANDED_COL)
        by_key = landed.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(
            F.max(F.when(valid, newest)).alias("kept"), F.max(F.when(~valid, newest)).alias("aside"))
        counts = landed.agg(F.count("*"), F.count_if(~valid)).first()
        held = by_key.agg(F.count("kept"), F.count_if(F.col("aside") > F.col("kept")), F.count_if(F.col("kept").isNull())).first()
        report.append((table, *counts, *held))
    return store.spark.createDataFrame(report, VALIDATED)


# ---------------------------------------------------------------- expected results (DuckDB)

def _load_sql(table: str, first: str, last: str) -> str:
    newest = f"max(struct_pack(m := coalesce({CHANGED_COL}, TIMESTAMP '0001-01-01'), d := {LANDED_COL})).d"
    return f"""SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE lo > DATE '{first}')
  AS inserted_keys, count(*) FILTER (WHERE lo <= DATE '{first}' AND top > DATE '{first}') AS replaced_keys, count(*) AS row_count
FROM (SELECT count(*) FILTER (WHERE {LANDED_COL} > DATE '{first}') AS n, min({LANDED_COL}) AS lo, {newest} AS top
  FROM src_{table} WHERE {LANDED_COL} <= DATE '{last}' GROUP BY {", ".join(SOURCE_KEYS[table])})"""


def _validated_sql(table: str) -> str:
    ok = " AND ".join(f"{c} IS NOT NULL" for c in SOURCE_REQUIRED[table])
    newest = f"max(struct_pack(m := coalesce({CHANGED_COL}, TIMESTAMP '0001-01-01'), d := {LANDED_COL}))"
    return f"""SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_landed, CAST(coalesce(sum(q), 0) AS BIGINT)
  AS rows_quarantined, count(kept) AS row_count, count(*) FILTER (WHERE aside > kept) AS keys_held_back,
  count(*) FILTER (WHERE kept IS NULL) AS keys_missing
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE NOT ({ok})) AS q, {newest} FILTER (WHERE {ok}) AS kept,
  {newest} FILTER (WHERE NOT ({ok})) AS aside FROM src_{table} GROUP BY {", ".join(SOURCE_KEYS[table])})"""


INCREMENTAL_DAILY_LOAD_SQL = "\nUNION ALL\n".join(_load_sql(t, "2025-11-30", "2025-12-31") for t in LOAD_ORDER)
VALIDATED_BRONZE_LOAD_SQL = "\nUNION ALL\n".join(map(_validated_sql, LOAD_ORDER))
