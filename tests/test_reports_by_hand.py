"""Reports and table upkeep on small tables whose results are worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import day, header, line, money, source_df, ts
from stratum.operators.history import change_feed, change_feed_by_ranges, differing_ranges
from stratum.operators.rules import Rules, run_tests
from stratum.plans.address_changes import customer_address_history_report
from stratum.plans.baskets import products_bought_together
from stratum.plans.restatement import monthly_revenue_restatement


def test_every_rule_finds_its_bad_rows_in_one_scan(spark, scratch_dir):
    spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "z"), (None, ""), (2, "a"), (2, "a")], "id long, label string").write.parquet(f"{scratch_dir}/t")
    table = spark.read.parquet(f"{scratch_dir}/t")
    rules = {"t": Rules(["id", "label"], ["id"], {"label": ["a", "b"]}), "fine": Rules(["id"], ["id"])}
    results = run_tests({"t": table, "fine": table.where("label = 'b'")}, rules)
    assert {tuple(r) for r in results.collect()} == {
        ("t", "id", "not_null", 2, "fail"), ("t", "label", "not_null", 1, "fail"), ("t", "label", "accepted_values", 2, "fail"),
        ("t", "id", "unique", 2, "fail"), ("fine", "id", "not_null", 0, "pass"), ("fine", "id", "unique", 0, "pass")}
    by_row = run_tests({"t": table}, {"t": rules["t"]._replace(unique=[])})
    assert by_row._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_change_feed_joins_only_key_ranges_that_differ(spark):
    rows = lambda changed: spark.range(1, 5001).select(
        F.col("id"), F.when(F.col("id") == changed, F.lit(None)).otherwise(F.concat(F.lit("v"), "id")).alias("label"))
    before, after = rows(7).where("id != 4000"), rows(-1).unionByName(spark.createDataFrame([(5001, "new")], "id long, label string"))
    feed = change_feed_by_ranges(before, after, ["id"], ["label"], ranges=100)
    assert sorted(map(tuple, feed.collect()), key=str) == sorted(map(tuple, change_feed(before, after, ["id"], ["label"]).collect()), key=str)
    assert len(differing_ranges(before, after, ["id"], ["label"], 50)) == 3 and feed.count() == 4
    assert change_feed_by_ranges(after, after, ["id"], ["label"]).count() == 0 == change_feed_by_ranges(after.limit(0), after.limit(0), ["id"], ["label"]).count()


def test_large_orders_are_paired_in_blocks(spark):
    orders = {1: range(1500), 2: [3, 7], 3: [7, 3, 3], 4: [5], 5: range(0, 1500, 500)}
    df = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "SalesOrderID long, ProductID long")
    expected: dict[tuple[int, int], int] = {}
    for products in orders.values():
        for pair in combinations(sorted(set(products)), 2):
            expected[pair] = expected.get(pair, 0) + 1
    got = products_bought_together(df)
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in got.collect()} == expected
    pair = got.where("product_a = 3 and product_b = 7").first()
    assert (pair["orders_a"], pair["orders_b"], pair["lift"]) == (3, 3, pytest.approx(3 * 5 / 9))


def test_restatement_of_late_and_moved_orders(spark):
    january, february = day(10), day(10, 2)
    headers = [header(1, order_day=january), header(2, order_day=january), header(2, order_day=february, modified=ts(20, 2), landed=day(21, 2)),
               header(3, order_day=january, landed=day(5, 3)), header(4, order_day=january, customer_id=None)]
    lines = [line(1, 1, total=10, landed=january), line(1, 1, total=12, modified=ts(3, 2), landed=day(4, 2)), line(2, 2, total=5, landed=january),
             line(3, 3, total=7, landed=january), line(4, 4, total=99, landed=january), line(5, 1, total=1, landed=day(1, 2)), line(5, 1, total=1, landed=day(1, 2))]
    got = monthly_revenue_restatement(source_df(spark, "salesorderheader", headers), source_df(spark, "salesorderdetail", lines))
    assert sorted(map(tuple, got.collect())) == [
        ("2024-01", day(1, 2), 2, 2, money("16.00"), money("20.00"), Decimal("4.00")),
        ("2024-02", day(1, 3), 1, 1, money("5.00"), money("5.00"), Decimal("0.00"))]


def test_address_changes_at_one_instant_and_returning_addresses(spark):
    at = lambda d: ts(d).replace(tzinfo=None) if d else None
    links = [(1, 10, "Shipping", 1, 5), (1, 11, " shipping ", 5, 7), (1, 10, "Shipping", 7, None),  # moves away and back
             (2, 10, "Shipping", 1, 4), (2, 10, "SHIPPING", 4, None),  # only the spelling of the type changes
             (3, 10, "Billing", 1, None), (4, 99, "Shipping", 1, None), (5, 10, "Shipping", 1, 3)]
    addresses = [(10, 1, 6), (10, 6, None), (11, 1, None)]
    history = lambda rows, schema: spark.createDataFrame([(*r[:-2], at(r[-2]), at(r[-1])) for r in rows], schema + ", dbt_valid_from timestamp, dbt_valid_to timestamp")
    got = customer_address_history_report(history(links, "CustomerID long, AddressID long, AddressType string"), history(addresses, "AddressID long"))
    rows = {r["CustomerID"]: (r["address_changes"], r["last_changed_at"] and r["last_changed_at"].day, r["current_addresses"]) for r in got.collect()}
    assert rows == {1: (2, 7, 1), 2: (1, 6, 1), 3: (0, None, 0), 4: (0, None, 0), 5: (1, 3, 0)}
