"""The nightly warehouse run for one run date, in the documented order.

ingest -> snapshots -> silver -> gold -> marts -> data tests -> layout.

Every step stores its tables in the run's ``TableStore`` and the next step
reads the stored copies, so no step recomputes another's lineage. Snapshots
take one type-2 run at the run time against the bronze tables (a full source
state), so tables missing a key close that key's open version. Running the
same date again changes nothing; a later date extends the histories.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.keys import run_timestamp
from stratum.operators import layout
from stratum.operators.history import empty_history, scd2_apply
from stratum.plans import bronze, gold, marts, quality, silver
from stratum.plans.snapshots import SNAPSHOT_TABLES, snapshot_columns, snapshot_keys
from stratum.sources.schemas import LOAD_ORDER
from stratum.sources.store import TableStore
from stratum.sources.tables import scan_source

log = logging.getLogger(__name__)


def run_snapshots(store: TableStore, run_ts: str) -> None:
    """One type-2 run per tracked table, comparing the open versions with the bronze table."""
    spark = store.spark
    for table in SNAPSHOT_TABLES:
        keys, compared = snapshot_keys(table), snapshot_columns(table)
        state = store.read(f"bronze_{table}").select(*keys, *compared)
        name = f"{table}_snapshot"
        history = store.read(name) if store.exists(name) else empty_history(spark, state, keys, compared)
        store.write(name, scd2_apply(history, state, keys, compared, run_timestamp(run_ts)))


def nightly_run(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    run_date: str,
    run_hour: int = 2,
    zorder_files: int | None = None,
    layers: list[str] | None = None,
) -> DataFrame:
    """Load, historise, model, test and lay out the warehouse for ``run_date``.

    Rows that landed after the run date take no part, and the load reads only days
    that the bronze tables lack. ``zorder_files`` follows the table's size unless given.
    Returns one row per stored table of the run: step, table_name, row_count.
    """
    run_ts = f"{run_date} {run_hour:02d}:00:00"

    def landed(table: str) -> DataFrame:
        return bronze.landed_between(scan_source(spark, landing_dir, table), last=run_date)

    steps: list[tuple[str, str]] = []

    bronze.ingest_all(spark, store, landing_dir, run_ts, run_id=run_date, landed_until=run_date)
    steps += [("ingest", f"bronze_{t}") for t in LOAD_ORDER]

    run_snapshots(store, run_ts)
    steps += [("snapshot", f"{t}_snapshot") for t in SNAPSHOT_TABLES]

    customers = store.write("silver_customer", silver.silver_customer(store.read("bronze_customer"), run_ts))
    products = store.write("silver_product", silver.silver_product(store.read("bronze_product"), run_ts))
    sales = store.write("silver_salesorder", silver.silver_salesorder(
        store.read("bronze_salesorderheader"), store.read("bronze_salesorderdetail"), run_ts))
    steps += [("silver", n) for n in ("silver_customer", "silver_product", "silver_salesorder")]

    summary = store.write("gold_sales_summary", gold.gold_sales_summary(sales).coalesce(1),
                          sort_within=["order_month"])
    metrics = store.write("customer_metrics", gold.customer_metrics_raw(sales))
    clv = store.write("gold_customer_lifetime_value",
                      gold.gold_customer_lifetime_value(sales, customers, as_of=run_date, metrics=metrics))
    perf = store.write("gold_product_performance", gold.gold_product_performance(sales, products))
    steps += [("gold", n) for n in ("gold_sales_summary", "gold_customer_lifetime_value",
                                    "gold_product_performance")]

    dim_c = store.write("dim_customer", marts.dim_customer(
        store.read("customer_snapshot"), store.read("customeraddress_snapshot"), store.read("address_snapshot")))
    dim_p = store.write("dim_product", marts.dim_product(store.read("product_snapshot"),
                                                          store.read("productmodel_snapshot")))
    store.write("fact_sales", marts.fact_sales(
        store.read("salesorderdetail_snapshot"), landed("product"), landed("salesorderheader")))
    steps += [("marts", n) for n in ("dim_customer", "dim_product", "fact_sales")]

    sources = {t: landed(t) for t in LOAD_ORDER}
    built = {"silver_customer": customers, "silver_product": products, "silver_salesorder": sales,
             "gold_sales_summary": summary, "gold_customer_lifetime_value": clv,
             "gold_product_performance": perf, "dim_customer": dim_c, "dim_product": dim_p}
    store.write("data_quality_report", quality.data_quality_report(sources, built, run_ts, layers))
    steps.append(("tests", "data_quality_report"))

    files = zorder_files or layout.file_count_for(layout.input_bytes(sales))
    clustered = layout.zorder_rewrite(sales, ["CustomerID", "OrderDate", "ProductID"], files)
    store.write("silver_salesorder", clustered)
    steps.append(("layout", "silver_salesorder"))

    counts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(step).alias("step"), F.lit(t).alias("table_name"), "row_count") for step, t in steps]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report
