"""Runnable warehouse jobs over a landing folder.

Each job takes a Spark session and the folder holding the landed extracts
(``src_<table>.parquet`` per source) and returns a DataFrame. Jobs that build a
stored table write it to ``out_dir`` (by default a fresh folder under the
session's ``spark.checkpoint.dir``) as a new version and return the stored
copy, so later steps read the table instead of recomputing its lineage.

Runs are for a run date: ``run_ts`` stamps ``_loaded_at`` and ``as_of``
drives recency. The defaults describe the nightly run of 2026-01-01 at
02:00 UTC so that repeated runs produce identical tables; pass your own.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.keys import surrogate_key
from stratum.operators import layout
from stratum.operators.latest import latest_per_key
from stratum.operators.rules import run_tests
from stratum.plans import (
    address_changes, baskets, bronze, daily_load, declared_tests, gold, insights, marts, optimize, quality, restatement, silver, snapshots, sqlparts, warehouse,
)
from stratum.session import materialize, prepare, run_folder
from stratum.sources.extracts import extract_incremental, land_partitioned, with_next_watermark
from stratum.sources.schemas import LOAD_ORDER, SOURCE_KEYS, SOURCE_REQUIRED, SOURCE_SCHEMAS
from stratum.sources.store import TableStore
from stratum.sources.tables import extract_path, scan_source

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2026-01-01"
DEFAULT_RUN_TS = "2026-01-01 02:00:00"


def _store(spark: SparkSession, label: str, out_dir: str | None) -> TableStore:
    prepare(spark)
    return TableStore(spark, out_dir or run_folder(spark, label))


def _src(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return scan_source(spark, landing_dir, table)


def _sources(spark: SparkSession, landing_dir: str, tables=None) -> dict[str, DataFrame]:
    return {t: _src(spark, landing_dir, t) for t in (tables or LOAD_ORDER)}


def _silver_sales(spark: SparkSession, landing_dir: str, run_ts=DEFAULT_RUN_TS, columns=None) -> DataFrame:
    """Silver order lines; ``columns`` narrows what is read to what the caller uses."""
    return silver.silver_salesorder(
        _src(spark, landing_dir, "salesorderheader"), _src(spark, landing_dir, "salesorderdetail"), run_ts,
        columns=columns,
    )


# ---------------------------------------------------------------- bronze views

def _view_job(table: str):
    def job(spark: SparkSession, landing_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
        return bronze.register_view(
            bronze.bronze_view(_src(spark, landing_dir, table), table, run_ts), f"bronze_{table}"
        )

    job.__name__ = f"bronze_{table}_view"
    job.__doc__ = f"Unstored bronze view of {table}: every landed row, fixed columns, run timestamp."
    return job


bronze_customer_view = _view_job("customer")
bronze_address_view = _view_job("address")
bronze_customeraddress_view = _view_job("customeraddress")
bronze_product_view = _view_job("product")
bronze_productmodel_view = _view_job("productmodel")
bronze_salesorderheader_view = _view_job("salesorderheader")
bronze_salesorderdetail_view = _view_job("salesorderdetail")


# ---------------------------------------------------------------- ingest

def _ingest_job(table: str):
    def job(spark: SparkSession, landing_dir: str, out_dir: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
        store = _store(spark, f"ingest_{table}", out_dir)
        return bronze.ingest_table(spark, store, table, extract_path(landing_dir, table), run_ts)

    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Load all landed {table} extracts into bronze_{table}, newest version per key."
    return job


ingest_customer = _ingest_job("customer")
ingest_address = _ingest_job("address")
ingest_customeraddress = _ingest_job("customeraddress")
ingest_product = _ingest_job("product")
ingest_productmodel = _ingest_job("productmodel")
ingest_productcategory = _ingest_job("productcategory")
ingest_salesorderheader = _ingest_job("salesorderheader")
ingest_salesorderdetail = _ingest_job("salesorderdetail")


def ingest_all_tables(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, run_ts=DEFAULT_RUN_TS,
    run_id: str | None = None,
) -> DataFrame:
    """The daily load of all eight sources in order; rows per bronze table."""
    store = _store(spark, "ingest_all", out_dir)
    return bronze.ingest_all(spark, store, landing_dir, run_ts, run_id=run_id)


def incremental_daily_load(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, last_loaded: str = "2025-11-30",
    run_date: str = "2025-12-31", run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Load the days that landed since the last load into all bronze tables; what changed per table.

    With an ``out_dir`` used before, the load goes on from the day stored there; a new one is first filled up to
    ``last_loaded``.
    """
    store = _store(spark, "daily_load", out_dir)
    return daily_load.incremental_daily_load(store, landing_dir, run_date, last_loaded, run_ts)


def validated_bronze_load(spark: SparkSession, landing_dir: str, out_dir: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load all bronze tables from valid rows only and set the others aside; what was held back per table."""
    return daily_load.validated_load(_store(spark, "validated_load", out_dir), landing_dir, run_ts)


FIRST_WATERMARK = "2025-12-01 00:00:00"


def incremental_extract(
    spark: SparkSession, landing_dir: str, watermark: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Order lines changed at or after ``watermark``, with the next watermark on every row.

    The next watermark is stored for the following run with the same ``out_dir``, which
    starts there by default; a run that finds nothing new keeps the stored one.
    """
    store = _store(spark, "incremental_extract", out_dir)
    stored_mark = "salesorderdetail_watermark"
    if watermark is None:
        watermark = store.read(stored_mark).first()[0] if store.exists(stored_mark) else FIRST_WATERMARK
    increment = extract_incremental(_src(spark, landing_dir, "salesorderdetail"), watermark)
    result = with_next_watermark(increment)
    mark = result.select("next_watermark").limit(1)
    if not mark.isEmpty():
        store.write(stored_mark, mark)
    return result


# ---------------------------------------------------------------- silver

def silver_customer(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One cleaned row per customer, stored whole."""
    store = _store(spark, "silver_customer", out_dir)
    return store.write("silver_customer", silver.silver_customer(_src(spark, landing_dir, "customer"), run_ts))


def silver_product(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One cleaned row per product, stored whole."""
    store = _store(spark, "silver_product", out_dir)
    return store.write("silver_product", silver.silver_product(_src(spark, landing_dir, "product"), run_ts))


def silver_salesorder(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One cleaned row per current order line with its current header, stored whole."""
    store = _store(spark, "silver_salesorder", out_dir)
    return store.write("silver_salesorder", _silver_sales(spark, landing_dir, run_ts))


# ---------------------------------------------------------------- gold

def gold_sales_summary(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly KPIs (header amounts once per line), stored sorted by month."""
    store = _store(spark, "gold_sales_summary", out_dir)
    table = gold.gold_sales_summary(_silver_sales(spark, landing_dir, run_ts, gold.ORDER_INPUT)).coalesce(1)
    return store.write("gold_sales_summary", table, sort_within=["order_month"])


def gold_sales_summary_order_grain(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly KPIs with each order's tax, freight and total counted once."""
    return gold.gold_sales_summary(_silver_sales(spark, landing_dir, run_ts, gold.ORDER_INPUT), header_grain="order")


def customer_metrics(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per buying customer: orders, revenue, average order value, dates, tenure, active months."""
    return gold.customer_metrics(_silver_sales(spark, landing_dir, run_ts, gold.ORDER_INPUT))


def _metrics(spark, landing_dir, run_ts, orders_before: str | None = None) -> DataFrame:
    sales = _silver_sales(spark, landing_dir, run_ts, gold.ORDER_INPUT)
    if orders_before:
        sales = sales.filter(F.col("OrderDate") < F.to_date(F.lit(orders_before)))
    return materialize(gold.customer_metrics_raw(sales))  # the ranking reads the metrics several times


def rfm_scores(spark, landing_dir, as_of: str = DEFAULT_RUN_DATE, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Recency, frequency and monetary quintiles of every buying customer as of ``as_of``."""
    scored = gold.rfm_scores(_metrics(spark, landing_dir, run_ts), as_of=as_of)
    return scored.select("CustomerID", "days_since_last_order", "recency_score", "frequency_score",
                         "monetary_score")


def _clv(spark, landing_dir, as_of, run_ts, high_is_best) -> DataFrame:
    customers = silver.silver_customer(_src(spark, landing_dir, "customer"), run_ts)
    return gold.gold_customer_lifetime_value(
        None, customers, as_of=as_of, high_is_best=high_is_best, metrics=_metrics(spark, landing_dir, run_ts)
    )


def gold_customer_lifetime_value(
    spark, landing_dir, out_dir=None, as_of: str = DEFAULT_RUN_DATE, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Lifetime value, RFM scores and segment per known buyer; stored, then its labels checked."""
    store = _store(spark, "gold_customer_lifetime_value", out_dir)
    stored = store.write("gold_customer_lifetime_value", _clv(spark, landing_dir, as_of, run_ts, False))
    bad = quality.check_accepted_segments(stored).limit(5).collect()
    if bad:
        raise ValueError(f"customer_segment outside the accepted labels: {bad}")
    return stored


def rfm_segments_high_is_best(spark, landing_dir, as_of: str = DEFAULT_RUN_DATE, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Segments with frequency and monetary scores turned so the best customers score 5."""
    return _clv(spark, landing_dir, as_of, run_ts, True)


def gold_product_performance(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per product: volume, price range, discount, margin and profit; stored."""
    store = _store(spark, "gold_product_performance", out_dir)
    products = silver.silver_product(_src(spark, landing_dir, "product"), run_ts)
    table = gold.gold_product_performance(_silver_sales(spark, landing_dir, run_ts, gold.PRODUCT_INPUT), products)
    return store.write("gold_product_performance", table)


def sales_surrogate_keys(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Stable hash keys per sales line and per order-product-customer."""
    sales = _silver_sales(spark, landing_dir, run_ts, ["SalesOrderDetailID", "SalesOrderID", "ProductID", "CustomerID"])
    return sales.select(
        "SalesOrderDetailID",
        surrogate_key("SalesOrderID", "SalesOrderDetailID").alias("line_sk"),
        surrogate_key("SalesOrderID", "ProductID", "CustomerID").alias("order_product_sk"),
    )


# ---------------------------------------------------------------- history

def _snapshot_job(table: str):
    def job(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
        store = _store(spark, f"{table}_snapshot", out_dir)
        history = snapshots.snapshot_history(_src(spark, landing_dir, table), table)
        return store.write(f"{table}_snapshot", history)

    job.__name__ = f"{table}_snapshot"
    job.__doc__ = f"Type-2 history of {table}, one snapshot run per landing day; stored."
    return job


address_snapshot = _snapshot_job("address")
customer_snapshot = _snapshot_job("customer")
customeraddress_snapshot = _snapshot_job("customeraddress")
product_snapshot = _snapshot_job("product")
productmodel_snapshot = _snapshot_job("productmodel")
salesorderheader_snapshot = _snapshot_job("salesorderheader")
salesorderdetail_snapshot = _snapshot_job("salesorderdetail")


def _history(spark, landing_dir, table) -> DataFrame:
    return snapshots.snapshot_history(_src(spark, landing_dir, table), table)


def current_products(spark, landing_dir) -> DataFrame:
    """Open versions of the product history: the current state of every product."""
    return snapshots.current_rows(_history(spark, landing_dir, "product"), "product")


def superseded_versions(spark, landing_dir) -> DataFrame:
    """Closed versions of the product history with the interval they held."""
    return snapshots.superseded_rows(_history(spark, landing_dir, "product"))


def snapshot_as_of(spark, landing_dir, ts: str = "2024-06-30 12:00:00") -> DataFrame:
    """The product table as it stood at instant ``ts`` (UTC)."""
    return snapshots.rows_as_of(_history(spark, landing_dir, "product"), "product", ts)


def change_feed(spark, landing_dir, d1: str = "2024-12-31", d2: str = "2025-12-31") -> DataFrame:
    """Product inserts, deletes and update images between the states at landing days d1 and d2."""
    return snapshots.table_change_feed(_src(spark, landing_dir, "product"), "product", d1, d2)


# ---------------------------------------------------------------- marts

def dim_customer(spark, landing_dir, out_dir=None) -> DataFrame:
    """Customer dimension over current customers and address links; stored."""
    store = _store(spark, "dim_customer", out_dir)
    table = marts.dim_customer(
        _history(spark, landing_dir, "customer"),
        _history(spark, landing_dir, "customeraddress"),
        _history(spark, landing_dir, "address"),
    )
    return store.write("dim_customer", table)


def dim_product(spark, landing_dir, out_dir=None, keep_natural_key: bool = False) -> DataFrame:
    """Product dimension with model name and description; stored."""
    store = _store(spark, "dim_product", out_dir)
    table = marts.dim_product(
        _history(spark, landing_dir, "product"), _history(spark, landing_dir, "productmodel"), keep_natural_key
    )
    return store.write("dim_product", table)


def fact_sales(spark, landing_dir, out_dir=None) -> DataFrame:
    """Wide sales fact over every line version and raw product and header rows; stored."""
    store = _store(spark, "fact_sales", out_dir)
    table = marts.fact_sales(
        _history(spark, landing_dir, "salesorderdetail"),
        _src(spark, landing_dir, "product"),
        _src(spark, landing_dir, "salesorderheader"),
    )
    return store.write("fact_sales", table)


def fact_sales_current(spark, landing_dir) -> DataFrame:
    """Wide sales fact, one row per current line with the latest product and header."""
    return marts.fact_sales_current(
        _history(spark, landing_dir, "salesorderdetail"),
        _src(spark, landing_dir, "product"),
        _src(spark, landing_dir, "salesorderheader"),
    )


# ---------------------------------------------------------------- data tests

def _built(spark, landing_dir, run_ts, as_of, names) -> dict[str, DataFrame]:
    sales = _silver_sales(spark, landing_dir, run_ts)
    if len(names) > 1:
        # Several checks and models read the order lines; compute them once.
        sales = materialize(sales)
    customers = silver.silver_customer(_src(spark, landing_dir, "customer"), run_ts)
    products = silver.silver_product(_src(spark, landing_dir, "product"), run_ts)
    builders = {
        "silver_customer": lambda: customers,
        "silver_product": lambda: products,
        "silver_salesorder": lambda: sales,
        "gold_sales_summary": lambda: gold.gold_sales_summary(sales),
        "gold_customer_lifetime_value": lambda: gold.gold_customer_lifetime_value(
            None, customers, as_of=as_of, metrics=materialize(gold.customer_metrics_raw(sales))),
        "gold_product_performance": lambda: gold.gold_product_performance(sales, products),
        "dim_customer": lambda: marts.dim_customer(
            _history(spark, landing_dir, "customer"), _history(spark, landing_dir, "customeraddress"),
            _history(spark, landing_dir, "address")),
        "dim_product": lambda: marts.dim_product(
            _history(spark, landing_dir, "product"), _history(spark, landing_dir, "productmodel")),
    }
    return {n: builders[n]() for n in names}


def check_unique_keys(spark, landing_dir, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Repeated keys in the silver and gold tables; empty means the check passes."""
    return quality.check_unique_keys(_built(spark, landing_dir, run_ts, as_of, list(quality.UNIQUE_RULES)))


def check_not_null(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """NULL counts of every required source and silver column."""
    built = _built(spark, landing_dir, run_ts, DEFAULT_RUN_DATE, list(quality.SILVER_REQUIRED))
    return quality.check_not_null(_sources(spark, landing_dir), built)


def check_accepted_segments(spark, landing_dir, as_of=DEFAULT_RUN_DATE, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customers whose segment label is not one of the seven; empty means the check passes."""
    return quality.check_accepted_segments(_clv(spark, landing_dir, as_of, run_ts, False))


def source_freshness(spark, landing_dir, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Age of the newest change per source against the 24 h warn and 48 h error limits."""
    return quality.source_freshness(_sources(spark, landing_dir), as_of)


def row_count_audit(spark, landing_dir, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows of every raw and built table."""
    tables = {f"src_{t}": df for t, df in _sources(spark, landing_dir).items()}
    names = ["silver_customer", "silver_product", "silver_salesorder", "gold_sales_summary",
             "gold_customer_lifetime_value", "gold_product_performance", "dim_customer", "dim_product"]
    tables.update(_built(spark, landing_dir, run_ts, as_of, names))
    return quality.row_count_audit(tables)


def data_quality_report(
    spark, landing_dir, out_dir=None, layers: list[str] | None = None, as_of: str = "2026-01-01 00:00:00",
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Every declared test on the chosen layers with failures and status; stored."""
    names = list(dict.fromkeys(list(quality.UNIQUE_RULES) + list(quality.SILVER_REQUIRED)))
    built = _built(spark, landing_dir, run_ts, as_of[:10], names)
    report = quality.data_quality_report(_sources(spark, landing_dir), built, as_of, layers)
    store = _store(spark, "data_quality_report", out_dir)
    return store.write("data_quality_report", report)


def declared_model_tests(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Every test declared for the bronze views, gold tables and marts with failures and status; stored.

    Gold tables and marts are stored first, so that the tests don't build them again.
    """
    store = _store(spark, "declared_tests", out_dir)
    names = [n for n in declared_tests.DECLARED_TESTS if not n.startswith("bronze_") and n != "fact_sales"]
    tables = {n: store.write(n, df) for n, df in _built(spark, landing_dir, run_ts, as_of, names).items()}
    tables["fact_sales"] = marts.fact_sales(_history(spark, landing_dir, "salesorderdetail"), _src(spark, landing_dir, "product"),
                                            _src(spark, landing_dir, "salesorderheader"))
    tables |= {f"bronze_{t}": bronze.bronze_view(_src(spark, landing_dir, t), t, run_ts) for t in bronze.BRONZE_VIEW_COLUMNS}
    return store.write("declared_model_tests", run_tests(tables, declared_tests.DECLARED_TESTS))


def referential_integrity_check(spark, landing_dir) -> DataFrame:
    """Orphan references per relation over the latest row of each key."""
    return quality.referential_integrity_check(_sources(spark, landing_dir))


def order_total_reconciliation(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Orders whose SubTotal differs from the sum of their lines."""
    return quality.order_total_reconciliation(
        _silver_sales(spark, landing_dir, run_ts, quality.RECONCILIATION_INPUT))


def late_arrival_report(spark, landing_dir) -> DataFrame:
    """Late landings per source and landing day."""
    return quality.late_arrival_report(_sources(spark, landing_dir))


def duplicate_extract_report(spark, landing_dir) -> DataFrame:
    """Repeated landings and multi-version keys per source."""
    return quality.duplicate_extract_report(_sources(spark, landing_dir))


def quarantine_invalid_rows(spark, landing_dir, out_dir=None) -> DataFrame:
    """Landed rows breaking a source not-null rule, one row per rule broken; stored with the passing rows.

    Passing rows are stored per table as ``valid_<table>`` for the bronze load;
    the quarantine table is returned. Row counts per table and rule are logged.
    """
    store = _store(spark, "quarantine", out_dir)
    parts = []
    for t in LOAD_ORDER:
        df = _src(spark, landing_dir, t)
        rules = SOURCE_REQUIRED[t]
        ok = F.lit(True)
        for c in rules:
            ok = ok & F.col(c).isNotNull()
        store.write(f"valid_{t}", df.filter(ok))
        broken = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rules]), lambda x: x.isNotNull()
        )
        parts.append(
            df.filter(~ok).select(
                F.lit(t).alias("table_name"), "rowguid", "ingest_date", F.explode(broken).alias("rule")
            )
        )
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    stored = store.write("quarantine", table)
    for row in stored.groupBy("table_name", "rule").count().collect():
        log.info("quarantined %s rows of %s for %s", row["count"], row["table_name"], row["rule"])
    return stored


# ---------------------------------------------------------------- layout

def zorder_rewrite(spark, landing_dir, out_dir=None, n_files: int | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver sales orders rewritten clustered on CustomerID, OrderDate and ProductID; repointed."""
    store = _store(spark, "zorder_rewrite", out_dir)
    sales = store.write("silver_salesorder", _silver_sales(spark, landing_dir, run_ts))
    n_files = n_files or layout.file_count_for(layout.input_bytes(sales))
    clustered = layout.zorder_rewrite(sales, ["CustomerID", "OrderDate", "ProductID"], n_files)
    stored = store.write("silver_salesorder", clustered)
    return stored.select("SalesOrderDetailID", "CustomerID", "OrderDate", "ProductID", "LineTotal")


def optimize_warehouse_tables(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Build the warehouse tables, cluster them on their join keys and store statistics; one row per table and column.

    Tables that ``out_dir`` holds already are taken as they are.
    """
    store = _store(spark, "optimize", out_dir)
    for t in LOAD_ORDER:
        if not store.exists(f"bronze_{t}"):
            bronze.ingest_table(spark, store, t, extract_path(landing_dir, t), run_ts)
    missing = [n for n in map(optimize.stored_name, optimize.CLUSTERING) if not n.startswith("bronze_") and not store.exists(n)]
    for name, df in _built(spark, landing_dir, run_ts, as_of, missing).items():
        store.write(name, df)
    return optimize.optimize_tables(store, optimize.CLUSTERING)


def compact_table(spark, landing_dir, out_dir=None, target_mb: int = 128) -> DataFrame:
    """The order-line extract rewritten into files near ``target_mb``; repointed."""
    store = _store(spark, "compact_table", out_dir)
    df = _src(spark, landing_dir, "salesorderdetail")
    n = layout.file_count_for(layout.input_bytes(df), target_mb * 1024 * 1024)
    return store.write("src_salesorderdetail", layout.compact(df, n))


def partition_by_month(spark, landing_dir, out_dir=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver sales orders written partitioned by order month; the partitioned table read back."""
    store = _store(spark, "partition_by_month", out_dir)
    path = store.new_version_path("silver_salesorder_by_month")
    layout.write_partitioned(
        layout.with_month_partition(_silver_sales(spark, landing_dir, run_ts), "OrderDate"), path, "order_month"
    )
    store.point("silver_salesorder_by_month", path)
    return spark.read.parquet(path).select("SalesOrderDetailID", "OrderDate", "order_month")


def column_stats(spark, landing_dir) -> DataFrame:
    """Per column of the order-line extract: rows, NULLs, distinct values, min and max.

    Also stores catalog statistics for the cost-based optimizer.
    """
    path = extract_path(landing_dir, "salesorderdetail")
    try:
        name = f"src_salesorderdetail_{hashlib.md5(path.encode('utf-8')).hexdigest()[:12]}"
        layout.analyze_for_optimizer(spark, name, path)
    except Exception as exc:  # statistics are an optimisation; the report still runs
        log.warning("could not store optimizer statistics: %s", exc)
    return layout.column_stats(_src(spark, landing_dir, "salesorderdetail"), exclude=["rowguid"])


def table_report(spark, landing_dir, extra: dict[str, str] | None = None) -> DataFrame:
    """Format, file count and bytes per source table; missing tables are skipped."""
    paths = {f"src_{t}": extract_path(landing_dir, t) for t in LOAD_ORDER}
    paths.update(extra or {})
    return layout.table_report(spark, paths)


def land_partitioned_extracts(spark, landing_dir, out_dir=None) -> DataFrame:
    """Order-line extracts written partitioned by ingest_date (only written days replaced); read back."""
    path = f"{out_dir or run_folder(spark, 'landing')}/src_salesorderdetail"
    land_partitioned(_src(spark, landing_dir, "salesorderdetail"), path)
    return spark.read.schema(SOURCE_SCHEMAS["salesorderdetail"]).parquet(path)


# ---------------------------------------------------------------- analyses

def sales_by_category_month(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly units, revenue and orders per top-level and sub category."""
    categories = latest_per_key(_src(spark, landing_dir, "productcategory"), SOURCE_KEYS["productcategory"])
    products = silver.silver_product(_src(spark, landing_dir, "product"), run_ts)
    sales = _silver_sales(spark, landing_dir, run_ts, insights.CATEGORY_INPUT)
    return insights.sales_by_category_month(sales, products, categories)


def sales_by_category_month_history(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly units, revenue and orders per category, with each product's category as of the order date."""
    categories = latest_per_key(_src(spark, landing_dir, "productcategory"), SOURCE_KEYS["productcategory"])
    sales = _silver_sales(spark, landing_dir, run_ts, insights.CATEGORY_INPUT)
    return insights.sales_by_category_month_history(sales, _history(spark, landing_dir, "product"), categories)


def sales_by_ship_region_month(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly revenue, orders and customers by ship-to country and state."""
    addresses = latest_per_key(_src(spark, landing_dir, "address"), SOURCE_KEYS["address"])
    return insights.sales_by_ship_region_month(_silver_sales(spark, landing_dir, run_ts, insights.REGION_INPUT),
                                               addresses)


def customer_cohort_retention(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly first-order cohorts and how many of them order again in each later month."""
    return insights.customer_cohort_retention(_silver_sales(spark, landing_dir, run_ts, insights.COHORT_INPUT))


def product_profit_at_historical_cost(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per product, gross profit at the standard cost valid on each order date."""
    return insights.product_profit_at_historical_cost(
        _silver_sales(spark, landing_dir, run_ts, insights.HISTORICAL_COST_INPUT), _history(spark, landing_dir, "product")
    )


def segment_migration(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customers moving between RFM segments from the 2025-01-01 run to the 2026-01-01 run."""
    sales = materialize(_silver_sales(spark, landing_dir, run_ts, gold.ORDER_INPUT))
    customers = silver.silver_customer(_src(spark, landing_dir, "customer"), run_ts)
    return insights.segment_migration(sales, customers)


def shipping_lead_times(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Days from order to shipment per month and ship method."""
    return insights.shipping_lead_times(_silver_sales(spark, landing_dir, run_ts, insights.SHIPPING_INPUT))


def approx_monthly_distinct_counts(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly distinct orders and customers estimated by sketches (about 1% error)."""
    return insights.approx_monthly_distinct_counts(
        _silver_sales(spark, landing_dir, run_ts, insights.DISTINCT_COUNT_INPUT))


def product_price_changes(spark, landing_dir) -> DataFrame:
    """Every list price or standard cost change of every product, from the product history."""
    return insights.product_price_changes(_history(spark, landing_dir, "product"))


def repeat_customer_share(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly orders and the share placed by customers who had bought in an earlier month."""
    return insights.repeat_customer_share(_silver_sales(spark, landing_dir, run_ts, insights.DISTINCT_COUNT_INPUT))


def monthly_revenue_restatement(spark, landing_dir) -> DataFrame:
    """Orders and revenue of every month as first reported at its close and as known now."""
    return restatement.monthly_revenue_restatement(_src(spark, landing_dir, "salesorderheader"), _src(spark, landing_dir, "salesorderdetail"))


def products_bought_together(spark, landing_dir, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every pair of products that an order holds, with orders and lift over chance."""
    return baskets.products_bought_together(_silver_sales(spark, landing_dir, run_ts, baskets.BASKET_INPUT))


def customer_address_history_report(spark, landing_dir) -> DataFrame:
    """Per customer, how often the ship-to addresses changed, when last, and how many there are now."""
    return address_changes.customer_address_history_report(
        _history(spark, landing_dir, "customeraddress"), _history(spark, landing_dir, "address"))


# ---------------------------------------------------------------- nightly run

def nightly_warehouse_run(spark, landing_dir, out_dir=None, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Ingest, snapshots, silver, gold, marts, data tests and layout for ``run_date``; rows per stored table."""
    store = _store(spark, "nightly", out_dir)
    return warehouse.nightly_run(spark, landing_dir, store, run_date)


# ---------------------------------------------------------------- expected results (DuckDB)

def _utc_cols(table: str) -> str:
    return ", ".join(sqlparts.utc(f.name) + f" AS {f.name}" if f.dataType.typeName() == "timestamp" else f.name
                     for f in SOURCE_SCHEMAS[table].fields)


def _column_stats_sql() -> str:
    text = "rtrim(rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
    parts = []
    for f in SOURCE_SCHEMAS["salesorderdetail"].fields:
        c, kind = f.name, f.dataType.typeName()
        if c == "rowguid":
            continue
        v = sqlparts.utc(c) if kind == "timestamp" else c
        lo, hi = f"min({v})", f"max({v})"
        if kind == "timestamp":
            lo, hi = text.format(c=lo), text.format(c=hi)
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) "
                     f"AS null_count, count(DISTINCT {c}) AS distinct_count, CAST({lo} AS VARCHAR) AS min_value, "
                     f"CAST({hi} AS VARCHAR) AS max_value FROM src_salesorderdetail")
    return "\nUNION ALL\n".join(parts)


_S = sqlparts.SILVER_SALESORDER_SQL
_DETAIL = _utc_cols("salesorderdetail")

_KEYS_S = sqlparts.silver_salesorder_sql(["SalesOrderDetailID", "SalesOrderID", "ProductID", "CustomerID"])

SALES_SURROGATE_KEYS_SQL = f"""SELECT SalesOrderDetailID,
  md5(coalesce(CAST(SalesOrderID AS VARCHAR), 'NULL') || '|' || coalesce(CAST(SalesOrderDetailID AS VARCHAR), 'NULL'))
    AS line_sk,
  md5(coalesce(CAST(SalesOrderID AS VARCHAR), 'NULL') || '|' || coalesce(CAST(ProductID AS VARCHAR), 'NULL') || '|' ||
      coalesce(CAST(CustomerID AS VARCHAR), 'NULL')) AS order_product_sk FROM ({_KEYS_S})"""

INCREMENTAL_EXTRACT_SQL = f"""SELECT *, max(ModifiedDate) OVER () AS next_watermark FROM (
  SELECT {_DETAIL} FROM src_salesorderdetail WHERE ModifiedDate >= TIMESTAMPTZ '2025-12-01 00:00:00+00')"""

ORDER_LINE_EXTRACT_SQL = f"SELECT {_DETAIL} FROM src_salesorderdetail"

PARTITION_BY_MONTH_SQL = f"""SELECT SalesOrderDetailID, OrderDate, CAST(date_trunc('month', OrderDate) AS DATE)
  AS order_month FROM ({_S})"""

ZORDER_REWRITE_SQL = f"SELECT SalesOrderDetailID, CustomerID, OrderDate, ProductID, LineTotal FROM ({_S})"

COLUMN_STATS_SQL = _column_stats_sql()
