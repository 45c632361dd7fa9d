"""Daily loads: reports against SQL, resuming after a stop, and files that a small batch leaves alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, rows_of
from fixtures import duck_for
from rows import day, source_df, ts
from stratum import jobs
from stratum.plans import bronze, daily_load
from stratum.sources import parts
from stratum.sources.store import TableStore
from stratum.sources.tables import extract_path, scan_source

RUN = jobs.DEFAULT_RUN_TS


@pytest.mark.parametrize("name,sql", [("incremental_daily_load", daily_load.INCREMENTAL_DAILY_LOAD_SQL),
                                      ("validated_bronze_load", daily_load.VALIDATED_BRONZE_LOAD_SQL)])
def test_load_reports_match_their_sql(spark, data_root, name, sql):
    path = os.path.join(data_root, "odd")
    assert_same_bag(getattr(jobs, name)(spark, path), duck_for(path), sql)


def _bag(df):
    return sorted(rows_of(df.drop("_source_path", "_loaded_at")), key=repr)


def test_stopped_load_resumes_without_loss_or_repeats(spark, data_root, scratch_dir, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    whole = rows_of(jobs.incremental_daily_load(spark, path, f"{scratch_dir}/whole"))
    load, calls = bronze.load_rows, []

    def stops(*args):
        calls.append(args)
        stored = load(*args)
        if len(calls) == 11:  # the third table of the second step is written, but not yet noted
            raise RuntimeError("stopped for the test")
        return stored

    monkeypatch.setattr(daily_load, "load_rows", stops)
    out = f"{scratch_dir}/parts"
    with pytest.raises(RuntimeError):
        jobs.incremental_daily_load(spark, path, out)
    assert TableStore(spark, out).noted(daily_load.PROGRESS, daily_load.MARK) == "2025-11-30"
    assert rows_of(jobs.incremental_daily_load(spark, path, out)) == whole
    store = TableStore(spark, out)
    landed = scan_source(spark, path, "customer").where("ingest_date <= '2025-12-31'")
    assert _bag(store.read("bronze_customer")) == _bag(bronze.merge_batch(None, bronze.stamp_load(landed, RUN), ["CustomerID"]))
    again = jobs.incremental_daily_load(spark, path, out).collect()
    assert all(r["rows_read"] == r["inserted_keys"] == r["replaced_keys"] == 0 for r in again)
    assert [r["row_count"] for r in again] == [r[-1] for r in whole]


def _categories(spark, folder, ids, landed, name="a"):
    rows = [{"ProductCategoryID": i, "Name": name, "rowguid": f"c{i}", "ModifiedDate": ts(landed.day), "ingest_date": landed} for i in ids]
    source_df(spark, "productcategory", rows).coalesce(1).write.mode("append").parquet(extract_path(folder, "productcategory"))


def test_small_batch_leaves_other_files_in_place_and_opens_new_ones_only(spark, scratch_dir, monkeypatch):
    store, landing = TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/landing"
    path = extract_path(landing, "productcategory")
    opened = []
    monkeypatch.setattr(bronze, "enforce_schema", lambda *schemas: opened.append(schemas))
    _categories(spark, landing, range(500), day(2))
    bronze.ingest_table(spark, store, "productcategory", path, RUN, landed_until="2024-01-02")
    before = set(store.read("bronze_productcategory").inputFiles())
    _categories(spark, landing, [7, 900], day(3), "b")
    table = bronze.ingest_table(spark, store, "productcategory", path, RUN, landed_until="2024-01-03")
    after = set(table.inputFiles())
    assert len(opened) == 2 and len(before) >= 16
    # Two keys touch the files of two parts at most. The last landing day is always read again, but was all merged before.
    assert {r["Name"] for r in table.where("ProductCategoryID in (7, 900)").collect()} == {"b"} and table.count() == 501
    assert table.where(F.col("Name") == "a").count() == 499
    _categories(spark, landing, [8], day(5), "c")
    assert len(set(bronze.load_rows(store, scan_source(spark, landing, "productcategory").where("ingest_date = '2024-01-05'"), path,
                                    ["ProductCategoryID"], "bronze_productcategory", RUN).inputFiles()) - after) == 1


@pytest.mark.parametrize("small", [0, parts.SMALL_BYTES])
def test_an_upsert_merges_only_keys_that_table_and_batch_share(spark, scratch_dir, monkeypatch, small):
    monkeypatch.setattr(parts, "SMALL_BYTES", small)
    store, merged = TableStore(spark, f"{scratch_dir}/shared-{small}"), []

    def merge(stored, batch, keys):
        if stored is not None:
            merged.append((stored.count(), batch.count()))
        return bronze.merge_batch(stored, batch, keys)

    def rows(ids, name, landed):
        return source_df(spark, "productcategory", [
            {"ProductCategoryID": i, "Name": name, "ModifiedDate": ts(landed), "ingest_date": day(landed)} for i in ids
        ]).withColumn("_loaded_at", F.lit(RUN).cast("timestamp"))

    parts.upsert_parts(store, "t", rows(range(100), "a", 2), ["ProductCategoryID"], merge)
    table = parts.upsert_parts(store, "t", rows(range(90, 150), "b", 3), ["ProductCategoryID"], merge)
    assert merged == [(10, 10)]
    assert sorted((r["ProductCategoryID"], r["Name"]) for r in table.collect()) == [(i, "a" if i < 90 else "b") for i in range(150)]
