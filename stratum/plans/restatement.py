"""How far monthly revenue moved after its first report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.money import round_money
from stratum.operators.latest import latest_per_key
from stratum.sources.schemas import CHANGED_COL, LANDED_COL

REPORT = ["order_month", "known_by"]
TODAY = "9999-12-31"


def known_orders(header: DataFrame) -> DataFrame:
    """(SalesOrderID, order_month, known_by): the month in which a report of that day counts an order.

    A month is reported on its ``close_date``, the first day of the next one, and once more with all
    rows. An order is looked up only for months that one of its versions names, so each
    month's report takes part in the same pass.
    """
    headers = header.select("SalesOrderID", "CustomerID", F.to_date("OrderDate").alias("OrderDate"), CHANGED_COL, LANDED_COL)
    month = F.trunc("OrderDate", "month")
    asked = headers.select("SalesOrderID", month.alias("order_month")).where("order_month is not null").distinct().select(
        "*", F.explode(F.array(F.add_months("order_month", 1), F.lit(TODAY).cast("date"))).alias("known_by"))
    latest = latest_per_key(headers.join(asked, "SalesOrderID").where(F.col(LANDED_COL) <= F.col("known_by")), ["SalesOrderID", *REPORT])
    return latest.where(F.col("CustomerID").isNotNull() & (month == F.col("order_month"))).select("SalesOrderID", *REPORT)


def monthly_revenue_restatement(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders and revenue of each month as first reported at its close and as known now.

    Both reports take the latest version of every order and line among the rows landed by then. A month
    without lines in one of them has 0 there.
    """
    orders = known_orders(header)
    lines = detail.select("SalesOrderDetailID", "SalesOrderID", "LineTotal", CHANGED_COL, LANDED_COL)
    # A line may have moved to another order, so all its versions are looked at for each report that one of them is in.
    asked = lines.select("SalesOrderDetailID", "SalesOrderID").distinct().join(orders, "SalesOrderID").select("SalesOrderDetailID", *REPORT).distinct()
    latest = latest_per_key(lines.join(asked, "SalesOrderDetailID").where(F.col(LANDED_COL) <= F.col("known_by")), ["SalesOrderDetailID", *REPORT])
    by_order = (latest.join(orders, ["SalesOrderID", *REPORT], "left_semi").groupBy("SalesOrderID", *REPORT)
                .agg(F.sum(F.col("LineTotal").cast("decimal(38,6)")).alias("revenue")))
    now = F.col("known_by") == F.lit(TODAY).cast("date")
    total = lambda report: round_money(F.coalesce(F.sum(F.when(report, F.col("revenue"))), F.lit(0))).cast("decimal(38,2)")
    return by_order.groupBy("order_month").agg(
        F.count_if(~now).alias("first_orders"), F.count_if(now).alias("latest_orders"),
        total(~now).alias("first_revenue"), total(now).alias("latest_revenue"),
    ).select(
        F.date_format("order_month", "yyyy-MM").alias("order_month"), F.add_months("order_month", 1).alias("close_date"), "first_orders",
        "latest_orders", "first_revenue", "latest_revenue", (F.col("latest_revenue") - F.col("first_revenue")).cast("decimal(38,2)").alias("restatement"))


# Expected results in DuckDB: every month's report built on its own from all rows landed by its close.
_LATEST = "row_number() OVER (PARTITION BY m, {key} ORDER BY ModifiedDate DESC NULLS LAST, ingest_date DESC, {ties}) = 1"


def _report_sql(landed: str, orders: str, revenue: str) -> str:
    return f"""SELECT m, count(DISTINCT h.SalesOrderID) AS {orders}, round(sum(LineTotal), 2) AS {revenue} FROM
  (SELECT m, SalesOrderID, CustomerID, OrderDate FROM months, src_salesorderheader WHERE {landed}
   QUALIFY {_LATEST.format(key='SalesOrderID', ties='CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST')}) h
  JOIN (SELECT m, SalesOrderID, LineTotal FROM months, src_salesorderdetail WHERE {landed}
   QUALIFY {_LATEST.format(key='SalesOrderDetailID', ties='SalesOrderID DESC NULLS LAST, LineTotal DESC NULLS LAST')}) d
  USING (m, SalesOrderID) WHERE CustomerID IS NOT NULL AND date_trunc('month', CAST(OrderDate AS DATE)) = m GROUP BY m"""


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', CAST(OrderDate AS DATE)) AS DATE) AS m FROM src_salesorderheader),
first AS ({_report_sql("ingest_date <= m + INTERVAL 1 MONTH", "first_orders", "first_revenue")}),
latest AS ({_report_sql("true", "latest_orders", "latest_revenue")})
SELECT strftime(m, '%Y-%m') AS order_month, CAST(m + INTERVAL 1 MONTH AS DATE) AS close_date, coalesce(first_orders, 0) AS first_orders,
  coalesce(latest_orders, 0) AS latest_orders, CAST(coalesce(first_revenue, 0) AS DECIMAL(38,2)) AS first_revenue,
  CAST(coalesce(latest_revenue, 0) AS DECIMAL(38,2)) AS latest_revenue,
  CAST(coalesce(latest_revenue, 0) - coalesce(first_revenue, 0) AS DECIMAL(38,2)) AS restatement
FROM first FULL JOIN latest USING (m)"""
