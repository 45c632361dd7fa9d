"""Gold layer: monthly KPIs, customer value and RFM segments, product performance.

All models read ``silver_salesorder`` rows (one per current order line, with
the header repeated on each line). By default header amounts are counted once
per line, as the warehouse has always reported them; ``header_grain="order"``
counts each order's amounts once instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.keys import run_date
from stratum.functions.money import decimal_mean, round_money, safe_ratio
from stratum.operators.ranking import asc, desc, tile
from stratum.plans import sqlparts
from stratum.session import materialize

# Silver columns each model reads; jobs ask silver for just these, so scans stay narrow.
ORDER_INPUT = ["SalesOrderDetailID", "SalesOrderID", "CustomerID", "OrderDate", "OnlineOrderFlag", "TaxAmt",
               "Freight", "TotalDue", "OrderQty", "LineTotal"]
PRODUCT_INPUT = ["SalesOrderID", "ProductID", "OrderDate", "OrderQty", "UnitPrice", "UnitPriceDiscount", "LineTotal"]

SEGMENT_LABELS = [
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "At Risk", "Lost", "Needs Attention",
]


def month_label(c: str | Column) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def order_level(sales: DataFrame) -> DataFrame:
    """One row per order: header values plus the order's line count, units and revenue.

    Grouping keys are the order ID and values fixed per order, so no value is
    picked arbitrarily. The input is already partitioned by SalesOrderID after
    the silver join, so this step adds no shuffle.
    """
    return sales.groupBy(
        "SalesOrderID", "OrderDate", "CustomerID", "OnlineOrderFlag", "TaxAmt", "Freight", "TotalDue"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("OrderQty").alias("units"),
        F.sum("LineTotal").alias("revenue"),
    )


GOLD_SALES_SUMMARY_COLUMNS = [
    "order_month", "order_year", "order_month_num", "total_orders", "unique_customers", "total_units_sold",
    "total_revenue", "total_tax", "total_freight", "total_due", "avg_order_value", "revenue_per_order",
    "online_orders", "offline_orders", "online_order_pct",
]


def gold_sales_summary(sales: DataFrame, header_grain: str = "line") -> DataFrame:
    """Monthly KPIs, one row per order month with sales, sorted by month.

    Distinct counts come from an order-level pre-aggregate, which avoids the
    row expansion Spark uses for several distinct aggregates.
    """
    if header_grain not in ("line", "order"):
        raise ValueError("header_grain must be 'line' or 'order'")
    per_order = order_level(sales)
    weight = F.col("line_count") if header_grain == "line" else F.lit(1)
    monthly = (
        per_order.withColumns(
            {
                "order_month": month_label("OrderDate"),
                "order_year": F.year("OrderDate"),
                "order_month_num": F.month("OrderDate"),
            }
        )
        .groupBy("order_month", "order_year", "order_month_num")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("CustomerID").alias("unique_customers"),
            F.sum("units").alias("total_units_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.sum(F.col("TaxAmt") * weight).alias("total_tax"),
            F.sum(F.col("Freight") * weight).alias("total_freight"),
            F.sum(F.col("TotalDue") * weight).alias("total_due"),
            F.sum(F.when(F.col("TotalDue").isNotNull(), weight)).alias("_due_rows"),
            F.count_if(F.col("OnlineOrderFlag") == F.lit(True)).alias("online_orders"),
            F.count_if(F.col("OnlineOrderFlag") == F.lit(False)).alias("offline_orders"),
        )
    )
    return (
        monthly.select(
            "order_month",
            "order_year",
            "order_month_num",
            "total_orders",
            "unique_customers",
            "total_units_sold",
            round_money("total_revenue"),
            round_money("total_tax"),
            round_money("total_freight"),
            round_money("total_due"),
            round_money(decimal_mean("total_due", "_due_rows", 19, 4)).alias("avg_order_value"),
            round_money(safe_ratio("total_revenue", "total_orders")).alias("revenue_per_order"),
            "online_orders",
            "offline_orders",
            F.round(safe_ratio(F.col("online_orders").cast("double"), "total_orders") * 100, 1).alias(
                "online_order_pct"
            ),
        )
        .orderBy("order_month")
    )


CUSTOMER_METRICS_COLUMNS = [
    "CustomerID", "order_count", "total_revenue", "avg_order_value", "first_order_date", "last_order_date",
    "customer_tenure_days", "active_months",
]


def customer_metrics_raw(sales: DataFrame) -> DataFrame:
    """Per buying customer, unrounded: orders, revenue, mean TotalDue over lines, dates, active months.

    Aggregated per order first (no shuffle, see ``order_level``), then per
    customer; the partial aggregate absorbs customers with very many orders.
    """
    per_order = order_level(sales)
    return per_order.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.col("TotalDue") * F.col("line_count")).alias("_due_sum"),
        F.sum(F.when(F.col("TotalDue").isNotNull(), F.col("line_count"))).alias("_line_count"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
        F.countDistinct(month_label("OrderDate")).alias("active_months"),
    ).select(
        "CustomerID",
        "order_count",
        "total_revenue",
        decimal_mean("_due_sum", "_line_count", 19, 4).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        "active_months",
    )


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Per buying customer, money rounded to 2 places."""
    raw = customer_metrics_raw(sales)
    return raw.select(
        "CustomerID",
        "order_count",
        round_money("total_revenue"),
        round_money("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "customer_tenure_days",
        "active_months",
    )


def rfm_scores(
    metrics: DataFrame,
    as_of: dt.date | str | None = None,
    high_is_best: bool = False,
    tiles: int = 5,
) -> DataFrame:
    """Recency, frequency and monetary quintiles over all buyers, ties broken by CustomerID.

    Recency tiles days since the last order descending, so recent buyers score
    high. By default frequency and monetary tile descending too, so the most
    frequent and highest spenders score 1; ``high_is_best=True`` turns them
    around so the best customers score ``tiles`` on every axis.
    Pass stored ``metrics``: each axis reads them for its tile limits, and one pass then gives all scores.
    """
    scored = metrics.withColumn(
        "days_since_last_order", F.datediff(run_date(as_of), F.col("last_order_date"))
    )
    measure_dir = asc if high_is_best else desc
    order_r = [desc("days_since_last_order"), asc("CustomerID")]
    order_f = [measure_dir("order_count"), asc("CustomerID")]
    order_m = [measure_dir("total_revenue"), asc("CustomerID")]
    orders = {"recency_score": order_r, "frequency_score": order_f, "monetary_score": order_m}
    return scored.withColumns({name: tile(scored, order, tiles) for name, order in orders.items()})


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching rule wins; total-score rules come first."""
    total = r + f + m
    return (
        F.when(total >= 13, "Champions")
        .when(total >= 10, "Loyal Customers")
        .when(total >= 7, "Potential Loyalists")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost")
        .otherwise("Needs Attention")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scores.withColumns({"rfm_total": (r + f + m).cast("int"), "customer_segment": segment_label(r, f, m)})


CLV_COLUMNS = [
    "CustomerID", "FullName", "EmailAddress", "CompanyName", "order_count", "total_revenue", "avg_order_value",
    "first_order_date", "last_order_date", "days_since_last_order", "customer_tenure_days", "active_months",
    "recency_score", "frequency_score", "monetary_score", "rfm_total", "customer_segment",
]


def gold_customer_lifetime_value(
    sales: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
    high_is_best: bool = False,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Lifetime metrics, RFM scores and segment per known buying customer.

    All buyers are scored; the inner join to ``customers`` (silver) then drops
    buyers without a customer record, after they took their tile slots.
    ``metrics`` may pass a stored copy of ``customer_metrics_raw`` so the
    ranking jobs reread it instead of recomputing it.
    """
    if metrics is None:
        # Read once for each axis and once for the result.
        metrics = materialize(customer_metrics_raw(sales))
    scored = rfm_segments(rfm_scores(metrics, as_of=as_of, high_is_best=high_is_best))
    contacts = customers.select("CustomerID", "FullName", "EmailAddress", "CompanyName")
    joined = scored.join(contacts, "CustomerID", "inner")
    return joined.select(
        "CustomerID",
        "FullName",
        "EmailAddress",
        "CompanyName",
        "order_count",
        round_money("total_revenue"),
        round_money("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
        "customer_tenure_days",
        "active_months",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_total",
        "customer_segment",
    )


PRODUCT_PERFORMANCE_COLUMNS = [
    "ProductID", "product_name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "Weight",
    "SellStartDate", "SellEndDate", "DiscontinuedDate", "total_units_sold", "total_orders", "total_revenue",
    "avg_selling_price", "min_selling_price", "max_selling_price", "avg_discount_pct", "total_discount_amount",
    "gross_margin_pct", "gross_profit", "first_sale_date", "last_sale_date",
]


def product_metrics(sales: DataFrame) -> DataFrame:
    """Per sold product: volume, orders, revenue, price range, discount and sale dates (unrounded).

    One product may carry a large share of all lines; the partial (map-side)
    aggregate folds its lines before the shuffle. The distinct order count is
    taken from a (product, order) pre-aggregate, again without row expansion.
    """
    per_pair = sales.groupBy("ProductID", "SalesOrderID").agg(
        F.sum("OrderQty").alias("units"),
        F.sum("LineTotal").alias("revenue"),
        F.sum("UnitPrice").alias("price_sum"),
        F.count("UnitPrice").alias("price_n"),
        F.count("UnitPriceDiscount").alias("discount_n"),
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
        F.sum("UnitPriceDiscount").alias("discount_sum"),
        F.sum(F.col("UnitPriceDiscount") * F.col("UnitPrice") * F.col("OrderQty")).alias("discount_amount"),
        F.min("OrderDate").alias("first_date"),
        F.max("OrderDate").alias("last_date"),
    )
    return per_pair.groupBy("ProductID").agg(
        F.sum("units").alias("total_units_sold"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        decimal_mean(F.sum("price_sum"), F.sum("price_n"), 19, 4).alias("avg_selling_price"),
        F.min("min_price").alias("min_selling_price"),
        F.max("max_price").alias("max_selling_price"),
        decimal_mean(F.sum("discount_sum"), F.sum("discount_n"), 5, 4).alias("avg_discount_rate"),
        F.sum("discount_amount").alias("total_discount_amount"),
        F.min("first_date").alias("first_sale_date"),
        F.max("last_date").alias("last_sale_date"),
    )


def gold_product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per silver product, with sales metrics; unsold products keep NULL metrics.

    Uses today's StandardCost. The gross margin compares mean selling price
    with cost (ignoring discounts); gross profit subtracts cost per unit from
    revenue (which includes them).
    """
    m = product_metrics(sales)
    p = products.select(
        "ProductID", F.col("Name").alias("product_name"), "ProductNumber", "Color", "StandardCost", "ListPrice",
        "Size", "Weight", "SellStartDate", "SellEndDate", "DiscontinuedDate",
    )
    j = p.join(m, "ProductID", "left")
    return j.select(
        "ProductID", "product_name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "Weight",
        "SellStartDate", "SellEndDate", "DiscontinuedDate",
        "total_units_sold",
        "total_orders",
        round_money("total_revenue"),
        round_money("avg_selling_price"),
        round_money("min_selling_price"),
        round_money("max_selling_price"),
        round_money(F.col("avg_discount_rate") * 100).alias("avg_discount_pct"),
        round_money("total_discount_amount"),
        round_money(
            safe_ratio(F.col("avg_selling_price") - F.col("StandardCost"), F.col("avg_selling_price")) * 100
        ).alias("gross_margin_pct"),
        round_money(F.col("total_revenue") - F.col("StandardCost") * F.col("total_units_sold")).alias(
            "gross_profit"
        ),
        "first_sale_date",
        "last_sale_date",
    )


__all__ = [
    "gold_sales_summary", "customer_metrics", "customer_metrics_raw", "rfm_scores", "rfm_segments",
    "gold_customer_lifetime_value", "product_metrics", "gold_product_performance", "SEGMENT_LABELS",
]


# ---------------------------------------------------------------- expected results (DuckDB)

_S = sqlparts.silver_salesorder_sql(ORDER_INPUT)
_S_PRODUCT = sqlparts.silver_salesorder_sql(PRODUCT_INPUT)
_mean = sqlparts.mean_round_sql
_r2 = sqlparts.round2


def _summary_sql(header_grain: str) -> str:
    base = "s"
    if header_grain == "line":
        header_sums = "sum(TaxAmt) AS tax, sum(Freight) AS fr, sum(TotalDue) AS due, count(TotalDue) AS n_due"
    else:
        header_sums = ("sum(CASE WHEN _first THEN TaxAmt END) AS tax, sum(CASE WHEN _first THEN Freight END) AS fr, "
                       "sum(CASE WHEN _first THEN TotalDue END) AS due, count(CASE WHEN _first THEN TotalDue END) AS n_due")
    return f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY SalesOrderDetailID) = 1 AS _first
           FROM ({_S})),
m AS (SELECT strftime(OrderDate, '%Y-%m') AS order_month, CAST(year(OrderDate) AS INTEGER) AS order_year,
             CAST(month(OrderDate) AS INTEGER) AS order_month_num,
             count(DISTINCT SalesOrderID) AS total_orders, count(DISTINCT CustomerID) AS unique_customers,
             CAST(sum(OrderQty) AS BIGINT) AS total_units_sold, sum(LineTotal) AS rev, {header_sums},
             count(DISTINCT CASE WHEN OnlineOrderFlag THEN SalesOrderID END) AS online_orders,
             count(DISTINCT CASE WHEN NOT OnlineOrderFlag THEN SalesOrderID END) AS offline_orders
      FROM {base} GROUP BY 1, 2, 3)
SELECT order_month, order_year, order_month_num, total_orders, unique_customers, total_units_sold,
       {_r2('rev')} AS total_revenue, {_r2('tax')} AS total_tax, {_r2('fr')} AS total_freight,
       {_r2('due')} AS total_due, {_mean('due', 'n_due', 4)} AS avg_order_value,
       {_mean('rev', 'total_orders', 6)} AS revenue_per_order, online_orders, offline_orders,
       CAST((2 * online_orders * 1000 + total_orders) // (2 * total_orders) AS DOUBLE) / 10 AS online_order_pct
FROM m ORDER BY order_month
"""


GOLD_SALES_SUMMARY_SQL = _summary_sql("line")
GOLD_SALES_SUMMARY_ORDER_GRAIN_SQL = _summary_sql("order")

CUSTOMER_METRICS_SQL = f"""
SELECT CustomerID, count(DISTINCT SalesOrderID) AS order_count, {_r2('sum(LineTotal)')} AS total_revenue,
       {_mean('sum(TotalDue)', 'count(TotalDue)', 4)} AS avg_order_value,
       min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date,
       CAST(date_diff('day', min(OrderDate), max(OrderDate)) AS INTEGER) AS customer_tenure_days,
       count(DISTINCT strftime(OrderDate, '%Y-%m')) AS active_months
FROM ({_S}) GROUP BY CustomerID
"""


def _rfm_sql(as_of: str, high_is_best: bool, orders_before: str | None = None) -> str:
    where = f"WHERE OrderDate < DATE '{orders_before}'" if orders_before else ""
    m_dir = "ASC NULLS FIRST" if high_is_best else "DESC NULLS LAST"
    return f"""
SELECT CustomerID, order_count, total_revenue, avg_due, n_due, first_order_date, last_order_date,
       customer_tenure_days, active_months, days_since_last_order,
       CAST(ntile(5) OVER (ORDER BY days_since_last_order DESC NULLS LAST, CustomerID) AS INTEGER) AS recency_score,
       CAST(ntile(5) OVER (ORDER BY order_count {m_dir}, CustomerID) AS INTEGER) AS frequency_score,
       CAST(ntile(5) OVER (ORDER BY total_revenue {m_dir}, CustomerID) AS INTEGER) AS monetary_score
FROM (SELECT CustomerID, count(DISTINCT SalesOrderID) AS order_count, sum(LineTotal) AS total_revenue,
             sum(TotalDue) AS avg_due, count(TotalDue) AS n_due, min(OrderDate) AS first_order_date,
             max(OrderDate) AS last_order_date,
             CAST(date_diff('day', min(OrderDate), max(OrderDate)) AS INTEGER) AS customer_tenure_days,
             count(DISTINCT strftime(OrderDate, '%Y-%m')) AS active_months,
             CAST(date_diff('day', max(OrderDate), DATE '{as_of}') AS INTEGER) AS days_since_last_order
      FROM ({_S}) {where} GROUP BY CustomerID)
"""


RFM_SCORES_SQL = f"""
SELECT CustomerID, days_since_last_order, recency_score, frequency_score, monetary_score
FROM ({_rfm_sql('2026-01-01', False)})
"""

_SEGMENT_SQL = """CASE
  WHEN recency_score + frequency_score + monetary_score >= 13 THEN 'Champions'
  WHEN recency_score + frequency_score + monetary_score >= 10 THEN 'Loyal Customers'
  WHEN recency_score + frequency_score + monetary_score >= 7 THEN 'Potential Loyalists'
  WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
  WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
  WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost'
  ELSE 'Needs Attention' END"""


def clv_sql(as_of: str = "2026-01-01", high_is_best: bool = False, orders_before: str | None = None) -> str:
    segment = _SEGMENT_SQL
    return f"""
SELECT x.CustomerID, c.FullName, c.EmailAddress, c.CompanyName, order_count, {_r2('total_revenue')} AS total_revenue,
       {_mean('avg_due', 'n_due', 4)} AS avg_order_value, first_order_date, last_order_date, days_since_last_order,
       customer_tenure_days, active_months, recency_score, frequency_score, monetary_score,
       CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_total, {segment} AS customer_segment
FROM ({_rfm_sql(as_of, high_is_best, orders_before)}) x JOIN ({sqlparts.SILVER_CUSTOMER_SQL}) c
  ON x.CustomerID = c.CustomerID
"""


GOLD_CUSTOMER_LIFETIME_VALUE_SQL = clv_sql()
RFM_SEGMENTS_HIGH_IS_BEST_SQL = clv_sql(high_is_best=True)


def _margin_sql() -> str:
    # Spark keeps the mean price at 8 places before the margin; do the same with integers.
    a8 = "((2 * CAST(price_sum * 10000 AS HUGEINT) * 10000 + price_n) // (2 * price_n))"
    c8 = "CAST(p.StandardCost * 100000000 AS HUGEINT)"
    num = f"(({a8}) - {c8}) * 10000"
    q = f"sign({num}) * ((2 * abs({num}) + ({a8})) // (2 * ({a8})))"
    return f"CASE WHEN m.price_n IS NULL OR ({a8}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END"


GOLD_PRODUCT_PERFORMANCE_SQL = f"""
WITH m AS (SELECT ProductID, CAST(sum(OrderQty) AS BIGINT) AS units, count(DISTINCT SalesOrderID) AS orders,
                  sum(LineTotal) AS rev, sum(UnitPrice) AS price_sum, count(UnitPrice) AS price_n,
                  min(UnitPrice) AS mn, max(UnitPrice) AS mx, sum(UnitPriceDiscount) AS disc_sum,
                  count(UnitPriceDiscount) AS disc_n, sum(UnitPriceDiscount * UnitPrice * OrderQty) AS disc_amt,
                  min(OrderDate) AS first_d, max(OrderDate) AS last_d
           FROM ({_S_PRODUCT}) GROUP BY ProductID)
SELECT p.ProductID, p.Name AS product_name, p.ProductNumber, p.Color, p.StandardCost, p.ListPrice, p.Size, p.Weight,
       p.SellStartDate, p.SellEndDate, p.DiscontinuedDate, m.units AS total_units_sold, m.orders AS total_orders,
       {_r2('m.rev')} AS total_revenue, {_mean('m.price_sum', 'm.price_n', 4)} AS avg_selling_price,
       {_r2('m.mn')} AS min_selling_price, {_r2('m.mx')} AS max_selling_price,
       {_mean('m.disc_sum * 100', 'm.disc_n', 4)} AS avg_discount_pct, {_r2('m.disc_amt')} AS total_discount_amount,
       {_margin_sql()} AS gross_margin_pct, {_r2('m.rev - p.StandardCost * m.units')} AS gross_profit,
       m.first_d AS first_sale_date, m.last_d AS last_sale_date
FROM ({sqlparts.SILVER_PRODUCT_SQL}) p LEFT JOIN m ON p.ProductID = m.ProductID
"""
