"""Plan checks: pushed filters and pruned columns reach the scan; no Python evaluation, cartesian
products or nested-loop joins in the warehouse jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum import jobs, session
from stratum.plans import silver
from stratum.sources.store import TableStore
from stratum.sources.tables import scan_parquet, scan_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_cut_off_reaches_the_scan(spark, sf_dir):
    plan = _plan(jobs.incremental_extract(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(ModifiedDate), GreaterThanOrEqual(ModifiedDate," in plan


def test_only_needed_columns_are_read(spark, sf_dir):
    sales = silver.silver_salesorder(scan_source(spark, sf_dir, "salesorderheader"),
                                     scan_source(spark, sf_dir, "salesorderdetail"))
    plan = _plan(sales.select("SalesOrderDetailID", "OrderDate"))
    header_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "TotalDue" in line]
    assert not header_scan or "CreditCardApprovalCode" not in header_scan[0]


JOBS = ["gold_sales_summary_order_grain", "customer_metrics", "rfm_scores", "fact_sales_current",
        "sales_by_category_month", "product_profit_at_historical_cost", "referential_integrity_check",
        "duplicate_extract_report", "customer_cohort_retention", "change_feed", "current_products"]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_stay_on_the_jvm_without_cartesian_joins(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_shuffles_begin_with_partitions_for_the_size_of_the_tables(spark, scratch_dir, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    spark.range(10_000).write.parquet(f"{scratch_dir}/t")
    monkeypatch.setattr(session, "INPUT_PER_PARTITION", 1000)
    try:
        spark.conf.unset(name)
        rows = scan_parquet(spark, f"{scratch_dir}/t")
        assert int(spark.conf.get(name)) > 30 and rows.groupBy("id").count().count() == 10_000
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def test_stored_tables_take_little_room_for_random_keys(spark, scratch_dir):
    keys = spark.range(50_000).select(F.expr("md5(string(id))").alias("rowguid"))
    stored = TableStore(spark, scratch_dir)
    stored.write("t", keys)
    assert stored.folder_bytes(stored.current_path("t")) < 0.7 * 32 * 50_000  # text of 32 digits holds 16 bytes
