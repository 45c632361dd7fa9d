"""Loads that must survive reruns, regrouping and restarts, on the sf0.01 extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from rows import day, source_df, ts
from stratum.plans import bronze
from stratum.plans.snapshots import snapshot_history
from stratum.sources.store import TableStore
from stratum.sources.tables import extract_path, scan_source
from stratum.streaming.history import history_stream
from stratum.streaming.ingest import upsert_stream

RUN = "2026-01-01 02:00:00"


def _land_by_year(spark, sf_dir, table, folder):
    """Copy a table's rows into one folder per landing year (test input)."""
    src = scan_source(spark, sf_dir, table)
    years = sorted(r[0] for r in src.select(F.year("ingest_date")).distinct().collect())
    for y in years:
        src.filter(F.year("ingest_date") == y).coalesce(1).write.parquet(f"{folder}/{table}/year={y}")
    return years


def _table(df):
    return sorted(rows_of(df.drop("_source_path")), key=repr)


@pytest.mark.parametrize("table", ["customer", "salesorderheader"])
def test_ingest_in_any_grouping_gives_the_same_table(spark, sf_dir, scratch_dir, table):
    once = TableStore(spark, f"{scratch_dir}/once")
    whole = bronze.ingest_table(spark, once, table, extract_path(sf_dir, table), RUN)
    years = _land_by_year(spark, sf_dir, table, f"{scratch_dir}/landing")
    daily = TableStore(spark, f"{scratch_dir}/daily")
    for y in reversed(years):
        bronze.ingest_table(spark, daily, table, f"{scratch_dir}/landing/{table}/year={y}", RUN)
    again = bronze.ingest_table(spark, daily, table, f"{scratch_dir}/landing/{table}/year={years[0]}", RUN)
    assert _table(again) == _table(whole)


def test_daily_load_stops_at_a_failing_table_and_resumes(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    keys = {t: k for t, k in bronze.SOURCE_KEYS.items() if t != "product"}
    with pytest.raises(bronze.MissingKey):
        bronze.ingest_all(spark, store, sf_dir, RUN, keys=keys, run_id="r1")
    assert store.exists("bronze_customeraddress") and not store.exists("bronze_productmodel")
    first = store.current_path("bronze_customer")
    report = {r.table_name: r.row_count for r in bronze.ingest_all(spark, store, sf_dir, RUN, run_id="r1").collect()}
    assert store.current_path("bronze_customer") == first
    expected = scan_source(spark, sf_dir, "salesorderdetail").select("SalesOrderDetailID").distinct().count()
    assert report["salesorderdetail"] == expected and len(report) == 8


def test_stream_restart_resumes_without_loss_or_repeats(spark, sf_dir, scratch_dir):
    table = "salesorderdetail"
    src = scan_source(spark, sf_dir, table)
    years = sorted(r[0] for r in src.select(F.year("ingest_date")).distinct().collect())
    landing, store = f"{scratch_dir}/landing", TableStore(spark, f"{scratch_dir}/tables")
    checkpoint = f"{scratch_dir}/checkpoint"
    half = len(years) // 2
    for y in years[:half]:
        src.filter(F.year("ingest_date") == y).coalesce(1).write.mode("append").parquet(landing)
    upsert_stream(spark, landing, table, store, checkpoint, RUN, max_files_per_trigger=1)
    for y in years[half:]:
        src.filter(F.year("ingest_date") == y).coalesce(1).write.mode("append").parquet(landing)
    resumed = upsert_stream(spark, landing, table, TableStore(spark, f"{scratch_dir}/tables"), checkpoint, RUN,
                            max_files_per_trigger=1)
    whole = bronze.ingest_table(spark, TableStore(spark, f"{scratch_dir}/batch"), table, extract_path(sf_dir, table),
                                RUN)
    assert _table(resumed) == _table(whole)


def test_history_stream_restart_equals_batch_history(spark, sf_dir, scratch_dir):
    src = scan_source(spark, sf_dir, "customer")
    years = sorted(r[0] for r in src.select(F.year("ingest_date")).distinct().collect())
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    for y in years:
        src.filter(F.year("ingest_date") == y).coalesce(1).write.mode("append").parquet(landing)
        streamed = history_stream(spark, landing, "customer", TableStore(spark, f"{scratch_dir}/tables"),
                                  checkpoint, max_files_per_trigger=1)
    assert sorted(rows_of(streamed), key=repr) == sorted(rows_of(snapshot_history(src, "customer")), key=repr)
    assert os.path.isdir(checkpoint)


def test_sketch_counts_stay_within_the_stated_error(spark, sf_dir):
    from stratum import jobs

    approx = {r.order_month: r for r in jobs.approx_monthly_distinct_counts(spark, sf_dir).collect()}
    exact = {r.order_month: r for r in jobs.gold_sales_summary(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    errors = []
    for month, e in exact.items():
        a = approx[month]
        errors += [abs(a.total_orders - e.total_orders) / e.total_orders,
                   abs(a.unique_customers - e.unique_customers) / e.unique_customers]
    assert max(errors) <= 0.05
    assert sum(err <= 0.02 for err in errors) >= 0.95 * len(errors)


def test_nightly_run_repeated_for_a_date_changes_nothing(spark, data_root, scratch_dir):
    from stratum.plans.warehouse import nightly_run

    small = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch_dir)
    first = {(r.step, r.table_name): r.row_count for r in nightly_run(spark, small, store, "2026-01-01").collect()}
    history = sorted(rows_of(store.read("customer_snapshot")), key=repr)
    second = {(r.step, r.table_name): r.row_count for r in nightly_run(spark, small, store, "2026-01-01").collect()}
    assert first == second
    assert sorted(rows_of(store.read("customer_snapshot")), key=repr) == history
    assert store.read("data_quality_report").filter("test = 'unique' AND status = 'fail'").count() == 0


def test_bounded_load_reads_new_landing_days_only(spark, sf_dir, scratch_dir):
    """An older date ignores later landings; the next load starts at the last day that the table has."""
    from pyspark.sql import functions as F

    path = f"{sf_dir}/src_productmodel.parquet"
    landed = spark.read.parquet(path)
    days = [r[0] for r in landed.select("ingest_date").distinct().orderBy("ingest_date").collect() if r[0]]
    middle, last = str(days[len(days) // 2]), str(days[-1])
    store = TableStore(spark, scratch_dir)

    early = bronze.ingest_table(spark, store, "productmodel", path, "2026-01-01 02:00:00", landed_until=middle)
    keys = landed.where((F.col("ingest_date") <= middle) & F.col("ProductModelID").isNotNull()).select("ProductModelID")
    assert early.count() == keys.distinct().count()
    assert str(early.agg(F.max("ingest_date")).first()[0]) <= middle

    late = bronze.ingest_table(spark, store, "productmodel", path, "2026-01-02 02:00:00", landed_until=last)
    whole = bronze.ingest_table(spark, store, "productmodel", path, "2026-01-02 02:00:00", name="whole")
    columns = [c for c in whole.columns if c != "_loaded_at"]
    assert _history(late.select(columns)) == _history(whole.select(columns))
    assert late.where("_loaded_at > '2026-01-02'").where(F.col("ingest_date") < middle).isEmpty()


def _history(df):
    return sorted(rows_of(df), key=repr)


def test_landing_day_spread_over_batches_gives_the_batch_history(spark, sf_dir, scratch_dir):
    """Each day's rows arrive in two files, dealt by a hash, and every file is a micro-batch."""
    src = scan_source(spark, sf_dir, "productmodel").unionByName(
        scan_source(spark, sf_dir, "productmodel").withColumns({"Name": F.lit("renamed later that day"),
                                                                 "ModifiedDate": F.lit("2025-12-30").cast("timestamp"),
                                                                 "ingest_date": F.lit("2025-12-31").cast("date")}))
    half = F.pmod(F.xxhash64("ProductModelID", "Name", "ModifiedDate"), F.lit(2))
    store, landing = TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/landing"
    late = src.where("ingest_date = '2025-12-31'")
    for part in (src.where("ingest_date < '2025-12-31'"), late.where(half == 0), late.where(half == 1)):
        part.coalesce(1).write.mode("append").parquet(landing)
        streamed = history_stream(spark, landing, "productmodel", store, f"{scratch_dir}/checkpoint", max_files_per_trigger=1)
    assert _history(streamed) == _history(snapshot_history(src, "productmodel"))
    assert "None" not in store.current_path("productmodel_snapshot_stream")


def test_landing_day_that_arrives_after_later_ones_gives_the_batch_history(spark, scratch_dir):
    # Made-up models; day 2 lands after days 1 and 3.
    model = lambda i, name, d: {"ProductModelID": i, "Name": name, "rowguid": f"m{i}", "ModifiedDate": ts(d), "ingest_date": day(d)}
    days = {1: [model(1, "a", 1), model(2, "x", 1)], 3: [model(1, "c", 3)], 2: [model(1, "b", 2), model(3, "new", 2)]}
    store, landing = TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/landing"
    for rows in days.values():
        source_df(spark, "productmodel", rows).coalesce(1).write.mode("append").parquet(landing)
        streamed = history_stream(spark, landing, "productmodel", store, f"{scratch_dir}/checkpoint", max_files_per_trigger=1)
    whole = snapshot_history(source_df(spark, "productmodel", sum(days.values(), [])), "productmodel")
    assert _history(streamed) == _history(whole) and streamed.where("ProductModelID = 1").count() == 3


def test_second_checkpoint_and_second_daily_load_add_their_rows(spark, sf_dir, scratch_dir):
    src = scan_source(spark, sf_dir, "productmodel")
    store = TableStore(spark, f"{scratch_dir}/tables")
    for part in (0, 1):
        src.where(F.col("ProductModelID") % 2 == part).coalesce(1).write.parquet(f"{scratch_dir}/landing{part}")
        table = upsert_stream(spark, f"{scratch_dir}/landing{part}", "productmodel", store, f"{scratch_dir}/checkpoint{part}", RUN)
    keys = src.select("ProductModelID").distinct().count()
    assert table.count() == keys
    daily = TableStore(spark, f"{scratch_dir}/daily")
    for part, expected in ((0, None), (1, keys)):
        src.where(F.col("ProductModelID") % 2 == part).write.parquet(f"{scratch_dir}/day{part}/src_productmodel.parquet")
        report = bronze.ingest_all(spark, daily, f"{scratch_dir}/day{part}", RUN, tables=["productmodel"]).first()
        assert expected in (None, report.row_count)


def test_incremental_extract_goes_on_from_its_watermark(spark, sf_dir, scratch_dir):
    from stratum import jobs

    first = jobs.incremental_extract(spark, sf_dir, out_dir=scratch_dir)
    mark = first.first().next_watermark
    assert jobs.incremental_extract(spark, sf_dir, "2090-01-01", out_dir=scratch_dir).isEmpty()
    again = jobs.incremental_extract(spark, sf_dir, out_dir=scratch_dir)
    assert again.count() == first.where(F.col("ModifiedDate") >= F.lit(mark)).count()
