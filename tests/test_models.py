"""Hand-made cases for the version rule, silver, gold and marts (all rows made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from rows import day, header, line, money, source_df, ts
from stratum.functions.keys import surrogate_key
from stratum.functions.money import cents_to_dollars
from stratum.operators.latest import latest_per_key
from stratum.plans import gold, silver
from stratum.plans.snapshots import snapshot_history


def test_latest_row_prefers_newest_date_and_drops_null_dates(spark):
    rows = [
        {"CustomerID": 7, "FirstName": "a", "ModifiedDate": ts(1), "ingest_date": day(2), "rowguid": "g"},
        {"CustomerID": 7, "FirstName": "b", "ModifiedDate": ts(2), "ingest_date": day(3), "rowguid": "g"},
        {"CustomerID": 7, "FirstName": "c", "ModifiedDate": None, "ingest_date": day(9), "rowguid": "g"},
    ]
    out = latest_per_key(source_df(spark, "customer", rows), ["CustomerID"]).collect()
    assert [r.FirstName for r in out] == ["b"]


def test_equal_dates_go_to_later_landing(spark):
    rows = [
        {"CustomerID": 7, "FirstName": "old", "ModifiedDate": ts(2), "ingest_date": day(3), "rowguid": "g"},
        {"CustomerID": 7, "FirstName": "new", "ModifiedDate": ts(2), "ingest_date": day(4), "rowguid": "g"},
    ]
    out = latest_per_key(source_df(spark, "customer", rows), ["CustomerID"]).collect()
    assert [r.FirstName for r in out] == ["new"]


def test_product_whose_newest_row_lacks_a_name_is_dropped(spark):
    rows = [
        {"ProductID": 3, "Name": "Bike", "StandardCost": money(1), "ListPrice": money(2), "ModifiedDate": ts(1),
         "ingest_date": day(2), "rowguid": "p"},
        {"ProductID": 3, "Name": None, "StandardCost": money(1), "ListPrice": money(2), "ModifiedDate": ts(3),
         "ingest_date": day(4), "rowguid": "p"},
    ]
    assert silver.silver_product(source_df(spark, "product", rows)).count() == 0


def _summary(spark, grain: str):
    headers = source_df(spark, "salesorderheader", [header(1, total_due=100), header(2, total_due=40)])
    lines = source_df(spark, "salesorderdetail", [line(10, 1), line(11, 1), line(12, 2)])
    return gold.gold_sales_summary(silver.silver_salesorder(headers, lines), header_grain=grain).first()


def test_header_amounts_count_once_per_line_by_default(spark):
    row = _summary(spark, "line")
    assert row.total_due == Decimal("240.00") and row.avg_order_value == Decimal("80.00")


def test_order_grain_counts_header_amounts_once(spark):
    row = _summary(spark, "order")
    assert row.total_due == Decimal("140.00") and row.avg_order_value == Decimal("70.00")


def test_online_share_ignores_unknown_flags(spark):
    headers = source_df(spark, "salesorderheader", [header(1, flag=True), header(2, flag=False),
                                                    header(3, flag=None)])
    lines = source_df(spark, "salesorderdetail", [line(10, 1), line(11, 2), line(12, 3)])
    row = gold.gold_sales_summary(silver.silver_salesorder(headers, lines)).first()
    assert (row.online_orders, row.offline_orders, row.online_order_pct) == (1, 1, 33.3)


def test_segment_rules_in_order(spark):
    triples = [(5, 4, 4), (4, 3, 3), (3, 2, 2), (4, 1, 1), (1, 3, 1), (2, 2, 2), (3, 1, 1)]
    df = spark.createDataFrame(triples, "recency_score int, frequency_score int, monetary_score int")
    labels = [r.customer_segment for r in gold.rfm_segments(df).collect()]
    assert labels == gold.SEGMENT_LABELS


def _product(pid=1, cost=6, price=20):
    return {"ProductID": pid, "Name": "P", "StandardCost": money(cost), "ListPrice": money(price),
            "SellStartDate": ts(1), "ModifiedDate": ts(1), "ingest_date": day(2), "rowguid": "p"}


def test_product_margin_profit_and_discount(spark):
    headers = source_df(spark, "salesorderheader", [header(1)])
    lines = source_df(spark, "salesorderdetail", [line(10, 1, qty=2, price=10, discount="0.1", total=18)])
    products = silver.silver_product(source_df(spark, "product", [_product(), _product(pid=2)]))
    out = {r.ProductID: r for r in gold.gold_product_performance(silver.silver_salesorder(headers, lines),
                                                                  products).collect()}
    sold = out[1]
    assert (sold.gross_margin_pct, sold.gross_profit, sold.total_discount_amount) == (
        Decimal("40.00"), Decimal("6.00"), Decimal("2.00"))
    unsold = out[2]
    assert unsold.total_units_sold is None and unsold.gross_margin_pct is None


def test_surrogate_key_writes_null_as_text(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(surrogate_key("a", "b")).first()[0] == "044972b7f413378c1284717cc935f85a"


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(12345,)], "c bigint")
    assert df.select(cents_to_dollars("c")).first()[0] == Decimal("123.45")


def test_rfm_ties_break_on_customer_id(spark):
    metrics = spark.createDataFrame(
        [(i, 1, Decimal(10), day(1)) for i in range(1, 8)],
        "CustomerID bigint, order_count bigint, total_revenue decimal(38,6), last_order_date date")
    scored = gold.rfm_scores(metrics, as_of="2024-02-01").orderBy("CustomerID").collect()
    assert [r.frequency_score for r in scored] == [1, 1, 2, 2, 3, 4, 5]
