"""Bronze layer: fixed-column views of the sources and keyed ingest of landed extracts."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.keys import run_timestamp
from stratum.operators.history import upsert_latest
from stratum.operators.latest import latest_per_key
from stratum.plans import sqlparts
from stratum.sources.parts import parts_for, upsert_parts
from stratum.sources.schema_check import enforce_schema
from stratum.sources.schemas import LOAD_ORDER, SOURCE_KEYS, SOURCE_SCHEMAS, source_columns
from stratum.sources.store import TableStore
from stratum.sources.tables import extract_path, scan_parquet, with_source_dir

log = logging.getLogger(__name__)

# Columns each bronze view exposes: the source columns without the landing
# day; the customer view also leaves out the password columns.
BRONZE_VIEW_COLUMNS: dict[str, list[str]] = {
    t: [c for c in source_columns(t) if c not in ("PasswordHash", "PasswordSalt")]
    for t in LOAD_ORDER
    if t != "productcategory"
}


def bronze_view(src: DataFrame, table: str, loaded_at=None) -> DataFrame:
    """Unstored view: every landed row, the fixed column list and the run's ``_loaded_at``."""
    return src.select(*BRONZE_VIEW_COLUMNS[table], run_timestamp(loaded_at).alias("_loaded_at"))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


FOOTERS_AT_ONCE = 16


class MissingKey(KeyError):
    """A table has no configured key, so it cannot be merged."""


def stamp_load(df: DataFrame, loaded_at=None) -> DataFrame:
    """Add ``_source_path`` (the extract directory of each row) and ``_loaded_at`` (the run time)."""
    return with_source_dir(df).withColumn("_loaded_at", run_timestamp(loaded_at))


def read_landed(spark: SparkSession, path: str, table: str, store: TableStore | None = None) -> DataFrame:
    """Read a landed extract with its declared schema, after checking that every file fits it.

    One file's schema says nothing about the others, and a column that a file lacks
    would read as NULL. Only the files' footers are read, several at a time. With a
    ``store``, files that an earlier load found in order are not opened again.
    """
    def check(file: str) -> None:
        enforce_schema(spark.read.parquet(file).schema, SOURCE_SCHEMAS[table])

    landed, checked = scan_parquet(spark, path, SOURCE_SCHEMAS[table]), f"_checked_{table}"
    known = {row[0] for row in store.read(checked).collect()} if store and store.exists(checked) else set()
    new = sorted(set(landed.inputFiles()) - known)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, new))
    if store and new:
        store.write(checked, spark.createDataFrame([(file,) for file in sorted(known | {*new})], "file string").coalesce(1))
    return landed


def landed_between(df: DataFrame, first=None, last=None) -> DataFrame:
    """Rows that landed on the days from ``first`` to ``last``, both included; rows without a landing day stay."""
    day = F.col("ingest_date")
    if first is not None:
        df = df.where((day >= F.lit(first).cast("date")) | day.isNull())
    if last is not None:
        df = df.where((day <= F.lit(last).cast("date")) | day.isNull())
    return df


def merge_batch(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Create (``target`` None) or upsert: the latest row per key, newer rows never lose to older ones.

    On a full tie the row loaded first is kept, so loading a batch again
    leaves the table as it was.
    """
    ordered_last = ["_loaded_at"]
    if target is None:
        return latest_per_key(batch.filter(_keys_present(keys)), keys, extra_order=ordered_last)
    return upsert_latest(target, batch, keys, extra_order=ordered_last)


def _keys_present(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def ingest_table(
    spark: SparkSession,
    store: TableStore,
    table: str,
    path: str,
    loaded_at=None,
    keys: list[str] | None = None,
    name: str | None = None,
    landed_until: str | None = None,
) -> DataFrame:
    """Load the landed rows of ``table`` under ``path`` into its bronze table.

    With ``landed_until``, only rows that landed up to that day are loaded, from the
    last day in the table on (that day may have arrived in parts). The landing day
    decides, so a row with an old or no change date is loaded too.

    Checks the files against the declared schema, stamps source directory and
    run time, then creates the table or upserts into it by key and stores the
    new version. Returns the stored table and logs its row count.
    """
    keys = keys if keys is not None else SOURCE_KEYS.get(table)
    if not keys:
        raise MissingKey(f"no key configured for table {table!r}")
    name = name or f"bronze_{table}"
    landed = read_landed(spark, path, table, store)
    if landed_until is not None:
        last = store.read(name).agg(F.max("ingest_date")).first()[0] if store.exists(name) else None
        landed = landed_between(landed, last, landed_until)
    return load_rows(store, landed, path, keys, name, loaded_at)


def load_rows(store: TableStore, landed: DataFrame, path: str, keys: list[str], name: str, loaded_at=None) -> DataFrame:
    """Upsert landed rows into a bronze table, which is created with parts for an extract of the size of ``path``."""
    parts = parts_for(store.folder_bytes(path)) if not store.exists(name) else 0
    stored = upsert_parts(store, name, stamp_load(landed, loaded_at), keys, merge_batch, parts)
    log.info("loaded %s: %d rows", name, stored.count())
    return stored


def ingest_all(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    loaded_at=None,
    tables: list[str] | None = None,
    keys: dict[str, list[str]] | None = None,
    run_id: str | None = None,
    landed_until: str | None = None,
) -> DataFrame:
    """The daily load: ingest each source in order; the first failure stops the run.

    With a run id, finished tables are recorded under it, so rerunning the same run
    after a stop only loads the remaining tables. Without one, every call loads them all. Returns ``table_name`` and
    ``row_count`` per bronze table.
    """
    tables = tables or LOAD_ORDER
    keys = keys if keys is not None else SOURCE_KEYS
    progress = f"ingest-{run_id or uuid.uuid4().hex}"
    counts = []
    for table in tables:
        if not store.recorded(progress, table):
            if not keys.get(table):
                raise MissingKey(f"no key configured for table {table!r}; tables loaded so far stay in place")
            ingest_table(spark, store, table, extract_path(landing_dir, table), loaded_at, keys=keys[table],
                         landed_until=landed_until)
            store.record(progress, table)
        counts.append(store.read(f"bronze_{table}").select(F.lit(table).alias("table_name"),
                                                           F.lit(1).alias("_one")))
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report.groupBy("table_name").agg(F.count("_one").alias("row_count"))


# ---------------------------------------------------------------- expected results (DuckDB)

def bronze_view_sql(table: str) -> str:
    types = {f.name: f.dataType.typeName() for f in SOURCE_SCHEMAS[table].fields}
    cols = ", ".join(f"{sqlparts.utc(c)} AS {c}" if types[c] == "timestamp" else c for c in BRONZE_VIEW_COLUMNS[table])
    return f"SELECT {cols}, {sqlparts.RUN_TS_SQL} AS _loaded_at FROM src_{table}"


BRONZE_CUSTOMER_VIEW_SQL = bronze_view_sql("customer")
BRONZE_ADDRESS_VIEW_SQL = bronze_view_sql("address")
BRONZE_CUSTOMERADDRESS_VIEW_SQL = bronze_view_sql("customeraddress")
BRONZE_PRODUCT_VIEW_SQL = bronze_view_sql("product")
BRONZE_PRODUCTMODEL_VIEW_SQL = bronze_view_sql("productmodel")
BRONZE_SALESORDERHEADER_VIEW_SQL = bronze_view_sql("salesorderheader")
BRONZE_SALESORDERDETAIL_VIEW_SQL = bronze_view_sql("salesorderdetail")


def ingest_sql(table: str) -> str:
    """The bronze table after loading every landed row (``_source_path`` left to the caller's check)."""
    types = {f.name: f.dataType.typeName() for f in SOURCE_SCHEMAS[table].fields}
    cols = ", ".join(f"{sqlparts.utc(c)} AS {c}" if types[c] == "timestamp" else c
                     for c in (f.name for f in SOURCE_SCHEMAS[table].fields))
    return (f"SELECT {cols}, NULL AS _source_path, {sqlparts.RUN_TS_SQL} AS _loaded_at "
            f"FROM ({sqlparts.latest_sql(table)})")
