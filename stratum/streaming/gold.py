"""Monthly sales KPIs kept current as order header and line files stream in.

Each micro-batch is upserted into its bronze table, then only the months it
touched are recomputed from the bronze tables and swapped into the KPI
table. A header revision that moves an order to another month touches both
months; a line touches the month of its order. Recomputing whole months from
the current bronze state means a revision or a late line replaces the old
contribution instead of adding to it, so the table always equals a rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.bronze import merge_batch
from stratum.plans.gold import ORDER_INPUT, gold_sales_summary, month_label
from stratum.plans.silver import silver_salesorder
from stratum.sources.parts import upsert_parts
from stratum.sources.store import TableStore
from stratum.streaming.ingest import read_extract_stream, run_available, stamp_stream, stream_id

HEADER, DETAIL, GOLD = "bronze_salesorderheader", "bronze_salesorderdetail", "gold_sales_summary"


def _months_of_orders(headers: DataFrame, orders: DataFrame) -> set[str]:
    """Order months ('yyyy-MM') of the given orders; at most one row per month reaches the driver."""
    hit = headers.join(orders, "SalesOrderID", "left_semi")
    return {r[0] for r in hit.select(month_label(F.to_date("OrderDate"))).distinct().collect() if r[0]}


def refresh_months(store: TableStore, months: set[str], loaded_at=None) -> None:
    """Recompute the KPI rows of ``months`` from the bronze tables and swap them in."""
    if not months or not store.exists(HEADER):
        return
    headers = store.read(HEADER).filter(month_label(F.to_date("OrderDate")).isin(sorted(months)))
    details = store.read(DETAIL) if store.exists(DETAIL) else None
    if details is None:
        return
    lines = details.join(headers.select("SalesOrderID"), "SalesOrderID", "left_semi")
    fresh = gold_sales_summary(silver_salesorder(headers, lines, loaded_at, ORDER_INPUT))
    if store.exists(GOLD):
        kept = store.read(GOLD).filter(~F.col("order_month").isin(sorted(months)))
        fresh = kept.unionByName(fresh)
    store.write(GOLD, fresh.coalesce(1), sort_within=["order_month"])


def _save_pending(store: TableStore, source: str, months: set[str], batch_id: int, stream: str) -> None:
    rows = [(m,) for m in sorted(months)]
    store.write_batch(f"_kpi_pending_{source}", store.spark.createDataFrame(rows, "order_month string"), batch_id, stream)


def _pending(store: TableStore, source: str, batch_id: int, stream: str) -> set[str]:
    name = f"_kpi_pending_{source}"
    if store.applied_batch(name, stream) != batch_id:
        return set()
    return {r[0] for r in store.read(name).collect()}


def gold_summary_stream(
    spark: SparkSession,
    header_dir: str,
    detail_dir: str,
    store: TableStore,
    checkpoint_root: str,
    loaded_at=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream header files, then line files, keeping ``gold_sales_summary`` current; returns it.

    Before a batch touches bronze, the months it affects are recorded; the
    refresh of those months runs after the bronze write and again if the
    batch is replayed, which is harmless because a refresh recomputes whole
    months from the current bronze tables.
    """

    def apply_headers(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch)
        if store.applied_batch(HEADER, stream) < batch_id:
            orders = batch.select("SalesOrderID").distinct()
            months = _months_of_orders(store.read(HEADER), orders) if store.exists(HEADER) else set()
            months |= _months_of_orders(batch, orders)
            _save_pending(store, "headers", months, batch_id, stream)
            upsert_parts(store, HEADER, batch, ["SalesOrderID"], merge_batch, version=store.batch_version_path(HEADER, batch_id, stream))
        refresh_months(store, _pending(store, "headers", batch_id, stream), loaded_at)

    def apply_lines(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch)
        if store.applied_batch(DETAIL, stream) < batch_id:
            old = store.read(DETAIL) if store.exists(DETAIL) else None
            orders = batch.select("SalesOrderID")
            if old is not None:
                moved = old.join(batch.select("SalesOrderDetailID"), "SalesOrderDetailID", "left_semi")
                orders = orders.unionByName(moved.select("SalesOrderID"))
            months = _months_of_orders(store.read(HEADER), orders.distinct()) if store.exists(HEADER) else set()
            _save_pending(store, "lines", months, batch_id, stream)
            upsert_parts(store, DETAIL, batch, ["SalesOrderDetailID"], merge_batch, version=store.batch_version_path(DETAIL, batch_id, stream))
        refresh_months(store, _pending(store, "lines", batch_id, stream), loaded_at)

    headers = stamp_stream(read_extract_stream(spark, header_dir, "salesorderheader", max_files_per_trigger),
                           loaded_at)
    lines = stamp_stream(read_extract_stream(spark, detail_dir, "salesorderdetail", max_files_per_trigger),
                         loaded_at)
    run_available(headers, apply_headers, f"{checkpoint_root}/headers", "kpi_headers")
    run_available(lines, apply_lines, f"{checkpoint_root}/lines", "kpi_lines")
    return store.read(GOLD)
