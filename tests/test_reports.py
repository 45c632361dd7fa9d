"""Jobs without a single expected statement, checked against brute-force counts and the other checks."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from compare import assert_same_bag
from fixtures import duck_for
from stratum import jobs
from stratum.plans import baskets, bronze
from stratum.sources.schemas import LOAD_ORDER, SOURCE_REQUIRED


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_ingest_keeps_the_latest_row_of_every_key(spark, sf_dir, table):
    stored = getattr(jobs, f"ingest_{table}")(spark, sf_dir)
    assert stored.filter("_source_path NOT LIKE '%/'").count() == stored.count()
    assert_same_bag(stored.drop("_source_path"), duck_for(sf_dir),
                    f"SELECT * EXCLUDE (_source_path) FROM ({bronze.ingest_sql(table)})")


def test_quarantine_counts_equal_a_brute_force_count(spark, sf_dir):
    got = {(r.table_name, r.rule): r["count"]
           for r in jobs.quarantine_invalid_rows(spark, sf_dir).groupBy("table_name", "rule").count().collect()}
    want = {}
    for t in LOAD_ORDER:
        frame = pd.read_parquet(os.path.join(sf_dir, f"src_{t}.parquet"), columns=SOURCE_REQUIRED[t])
        for c in SOURCE_REQUIRED[t]:
            n = int(frame[c].isna().sum())
            if n:
                want[(t, c)] = n
    assert got == want


def test_table_report_counts_files_and_bytes(spark, sf_dir, scratch_dir):
    extra = {"missing": f"{scratch_dir}/does-not-exist"}
    report = {r.table_name: r for r in jobs.table_report(spark, sf_dir, extra=extra).collect()}
    assert "missing" not in report and len(report) == len(LOAD_ORDER)
    for t in LOAD_ORDER:
        path = os.path.join(sf_dir, f"src_{t}.parquet")
        files = [path] if os.path.isfile(path) else glob.glob(f"{path}/**/*.parquet", recursive=True)
        assert report[f"src_{t}"].file_count == len(files)
        assert report[f"src_{t}"].total_bytes == sum(os.path.getsize(f) for f in files)
        assert report[f"src_{t}"].format == "parquet"


def test_quality_report_agrees_with_the_single_checks(spark, sf_dir):
    report = jobs.data_quality_report(spark, sf_dir)
    rows = {(r.table_name, r.column_name, r.test): r for r in report.collect()}
    nulls = {(r.table_name, r.column_name): r.null_count for r in jobs.check_not_null(spark, sf_dir).collect()}
    for (table, column), n in nulls.items():
        rule = rows[(table, column, "not_null")]
        assert rule.failures == n and rule.status == ("pass" if n == 0 else "fail")
    fresh = {r.table_name: r.status for r in jobs.source_freshness(spark, sf_dir).collect()}
    for table, status in fresh.items():
        assert rows[(f"src_{table}", "ModifiedDate", "freshness")].status == status
    assert all(r.failures == 0 for k, r in rows.items() if k[2] in ("unique", "accepted_values"))
    only_gold = jobs.data_quality_report(spark, sf_dir, layers=["gold"]).collect()
    assert only_gold and all(r.table_name.startswith("gold_") for r in only_gold)


def test_clustered_sales_skip_files_on_every_clustering_column(spark, sf_dir, scratch_dir):
    from pyspark.sql import functions as F

    clustered = jobs.zorder_rewrite(spark, sf_dir, n_files=8)
    path = clustered.inputFiles()[0].rsplit("/", 1)[0]
    plain = f"{scratch_dir}/plain"
    spark.read.parquet(path).repartition(8).write.parquet(plain)
    q = spark.read.parquet(path).select("CustomerID", F.unix_date("OrderDate").alias("d"), "ProductID") \
        .approxQuantile(["CustomerID", "d", "ProductID"], [0.1], 0.0)
    filters = [F.col("CustomerID") <= q[0][0], F.unix_date("OrderDate") <= q[1][0], F.col("ProductID") <= q[2][0]]

    def files_hit(p, cond):
        return spark.read.parquet(p).filter(cond).select(F.input_file_name()).distinct().count()

    for cond in filters:
        assert files_hit(path, cond) < files_hit(plain, cond)


def test_basket_tasks_follow_the_number_of_pairs(spark):
    bought = spark.range(1000).selectExpr("id div 10 as SalesOrderID", "if(id = 0, null, id % 10) as ProductID")
    assert baskets.orders_and_tasks(bought, pairs_per_task=450) == (100, 10)  # 99 orders of 45 pairs, one of 36
    assert baskets.orders_and_tasks(bought.where("ProductID is null")) == (1, 1)
