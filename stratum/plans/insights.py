"""Sales analyses over the silver tables: category and region trends, cohorts,
historical-cost profit, segment movement, shipping lead times and approximate
distinct counts for very large order tables.

Each analysis aggregates lines per order (or per product and day) before it
joins a dimension, so joins see far fewer rows than there are order lines and
hot products or accounts are folded by partial aggregation first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.money import round_money
from stratum.functions.text import trim_spaces, trim_upper
from stratum.plans import sqlparts
from stratum.plans.gold import clv_sql, gold_customer_lifetime_value, month_label
from stratum.plans.snapshots import SNAPSHOT_COLUMNS

UNKNOWN = "Unknown"

# Silver columns each analysis reads; jobs ask silver for just these.
CATEGORY_INPUT = ["SalesOrderID", "ProductID", "OrderDate", "OrderQty", "LineTotal"]
REGION_INPUT = ["SalesOrderID", "CustomerID", "OrderDate", "ShipToAddressID", "LineTotal"]
COHORT_INPUT = ["CustomerID", "OrderDate", "LineTotal"]
HISTORICAL_COST_INPUT = ["ProductID", "OrderDate", "OrderQty", "LineTotal"]
SHIPPING_INPUT = ["SalesOrderID", "OrderDate", "DueDate", "ShipDate", "ShipMethod"]
DISTINCT_COUNT_INPUT = ["SalesOrderID", "CustomerID", "OrderDate"]


def sales_by_category_month(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly units, revenue and orders per top-level and sub category.

    ``products`` is silver_product, ``categories`` the latest row per category.
    Lines of unknown products or categories fall under 'Unknown'/'Unknown'; a
    product filed directly under a top-level category counts under that
    category as its own top level.
    """
    per_order_product = sales.groupBy(
        month_label("OrderDate").alias("order_month"), "ProductID", "SalesOrderID"
    ).agg(F.sum("OrderQty").alias("units"), F.sum("LineTotal").alias("revenue"))
    cat = categories.select(
        F.col("ProductCategoryID").alias("_cat_id"),
        F.col("ParentProductCategoryID").alias("_parent_id"),
        trim_spaces("Name").alias("_cat_name"),
    )
    parent = categories.select(F.col("ProductCategoryID").alias("_pid"), trim_spaces("Name").alias("_parent_name"))
    product_cat = (
        products.select("ProductID", "ProductCategoryID")
        .join(cat, F.col("ProductCategoryID") == F.col("_cat_id"), "inner")
        .join(parent, F.col("_parent_id") == F.col("_pid"), "left")
        .select(
            "ProductID",
            F.col("_cat_name").alias("category"),
            F.when(F.col("_parent_id").isNull(), F.col("_cat_name"))
            .otherwise(F.coalesce(F.col("_parent_name"), F.lit(UNKNOWN)))
            .alias("parent_category"),
        )
    )
    joined = per_order_product.join(product_cat, "ProductID", "left").select(
        "order_month",
        F.coalesce("parent_category", F.lit(UNKNOWN)).alias("parent_category"),
        F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
        "SalesOrderID", "units", "revenue",
    )
    return joined.groupBy("order_month", "parent_category", "category").agg(
        F.sum("units").alias("units"),
        round_money(F.sum("revenue")).alias("revenue"),
        F.countDistinct("SalesOrderID").alias("orders"),
    )


def sales_by_category_month_history(sales: DataFrame, product_history: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly units, revenue and orders per category, each product in the category it had on the order date.

    Days before a product's first version take that one. A category without a parent is its own; unknown products,
    categories and parents are 'Unknown', while a known one without a name keeps its NULL.
    """
    per_day = sales.groupBy("ProductID", "OrderDate", "SalesOrderID").agg(F.sum("OrderQty").alias("units"), F.sum("LineTotal").alias("revenue"))
    versions = versions_with_open_start(product_history, "ProductCategoryID").select(F.col("ProductID").alias("_vid"), "ProductCategoryID", "_from", "dbt_valid_to")
    t = F.col("OrderDate").cast("timestamp")
    valid = (F.col("_from").isNull() | (F.col("_from") <= t)) & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to")))
    named = lambda key, name: categories.select(F.col("ProductCategoryID").alias(key), trim_spaces("Name").alias(name), F.col("ParentProductCategoryID").alias(f"{name}_parent"))
    joined = (per_day.join(versions, (F.col("ProductID") == F.col("_vid")) & valid, "left")
              .join(named("_cat", "_name"), F.col("ProductCategoryID") == F.col("_cat"), "left")
              .join(named("_top", "_top_name"), F.col("_name_parent") == F.col("_top"), "left"))
    known, top = F.col("_cat").isNotNull(), F.col("_name_parent").isNull()
    return joined.groupBy(
        month_label("OrderDate").alias("order_month"),
        F.when(known & top, F.col("_name")).when(known & F.col("_top").isNotNull(), F.col("_top_name")).otherwise(UNKNOWN).alias("parent_category"),
        F.when(known, F.col("_name")).otherwise(UNKNOWN).alias("category"),
    ).agg(F.sum("units").alias("units"), round_money(F.sum("revenue")).alias("revenue"), F.count_distinct("SalesOrderID").alias("orders"))


def sales_by_ship_region_month(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers by ship-to country and state (latest address rows)."""
    per_order = sales.groupBy("SalesOrderID", "OrderDate", "CustomerID", "ShipToAddressID").agg(
        F.sum("LineTotal").alias("revenue")
    )
    addr = addresses.select(
        F.col("AddressID").alias("_aid"),
        trim_spaces("CountryRegion").alias("_country"),
        trim_spaces("StateProvince").alias("_state"),
    )
    joined = per_order.join(addr, F.col("ShipToAddressID") == F.col("_aid"), "left")
    missing = F.col("_aid").isNull()  # an address without country or state keeps its NULL
    return joined.groupBy(
        month_label("OrderDate").alias("order_month"),
        F.when(missing, UNKNOWN).otherwise(F.col("_country")).alias("country"),
        F.when(missing, UNKNOWN).otherwise(F.col("_state")).alias("state"),
    ).agg(
        round_money(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("CustomerID").alias("customers"),
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per first-order month (cohort) and months since: cohort size, active customers, revenue."""
    per_month = sales.groupBy("CustomerID", _month_index("OrderDate").alias("_m")).agg(
        F.sum("LineTotal").alias("revenue")
    )
    by_customer = Window.partitionBy("CustomerID")
    with_cohort = per_month.withColumn("_cohort", F.min("_m").over(by_customer))
    grid = with_cohort.groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").alias("revenue"),
    )
    cohort_label = F.format_string(
        "%04d-%02d", F.floor((F.col("_cohort") - 1) / 12).cast("int"), ((F.col("_cohort") - 1) % 12 + 1).cast("int")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return grid.select(
        cohort_label.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        round_money("revenue"),
    )


def versions_with_open_start(product_history: DataFrame, value: str = "StandardCost") -> DataFrame:
    """Product versions with the first version of each product extended back to the beginning of time."""
    first = F.row_number().over(Window.partitionBy("ProductID").orderBy("dbt_valid_from")) == 1
    return product_history.select(
        "ProductID", value, "dbt_valid_to",
        F.when(first, F.lit(None).cast("timestamp")).otherwise(F.col("dbt_valid_from")).alias("_from"),
    )


def product_profit_at_historical_cost(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Per sold product: units, revenue, cost at the standard cost valid on each order date, profit.

    Lines are summed per product and order day first, then matched to the one
    version valid at that day's midnight (UTC); days before the first version
    take the earliest version. Lines of products without history are left out.
    """
    per_day = sales.groupBy("ProductID", "OrderDate").agg(
        F.sum("OrderQty").alias("units"), F.sum("LineTotal").alias("revenue")
    )
    versions = versions_with_open_start(product_history).withColumnRenamed("ProductID", "_vid")
    t = F.col("OrderDate").cast("timestamp")
    matched = per_day.join(
        versions,
        (F.col("ProductID") == F.col("_vid"))
        & (F.col("_from").isNull() | (F.col("_from") <= t))
        & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to"))),
        "inner",
    )
    totals = matched.groupBy("ProductID").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("StandardCost") * F.col("units")).alias("cost"),
    )
    return totals.select(
        "ProductID",
        "units",
        round_money("revenue"),
        round_money("cost"),
        round_money(F.col("revenue") - F.col("cost")).alias("gross_profit"),
    )


def segment_migration(
    sales: DataFrame,
    customers: DataFrame,
    before_as_of: dt.date | str = "2025-01-01",
    after_as_of: dt.date | str = "2026-01-01",
) -> DataFrame:
    """Customers per (segment before, segment after) between two run dates; absent means 'None'.

    The earlier run sees only orders dated before its run date.
    """
    cutoff = F.to_date(F.lit(str(before_as_of)))
    before = gold_customer_lifetime_value(
        sales.filter(F.col("OrderDate") < cutoff), customers, as_of=before_as_of
    ).select("CustomerID", F.col("customer_segment").alias("segment_before"))
    after = gold_customer_lifetime_value(
        sales, customers, as_of=after_as_of
    ).select("CustomerID", F.col("customer_segment").alias("segment_after"))
    moved = before.join(after, "CustomerID", "full")
    return moved.groupBy(
        F.coalesce("segment_before", F.lit("None")).alias("segment_before"),
        F.coalesce("segment_after", F.lit("None")).alias("segment_after"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month and ship method: orders, shipped, mean and max days to ship, shipped late."""
    orders = sales.select("SalesOrderID", "OrderDate", "DueDate", "ShipDate", "ShipMethod").distinct()
    days = F.datediff("ShipDate", "OrderDate")
    return orders.groupBy(
        month_label("OrderDate").alias("order_month"), trim_upper("ShipMethod").alias("ship_method")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("ShipDate").alias("shipped"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).alias("max_days"),
        F.count_if(F.col("ShipDate") > F.col("DueDate")).alias("late"),
    )


def approx_monthly_distinct_counts(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly distinct orders and customers by HyperLogLog++ sketches (relative error ``rsd``).

    Sketches merge map-side, so no order or customer list is ever shuffled.
    """
    return sales.groupBy(month_label("OrderDate").alias("order_month")).agg(
        F.approx_count_distinct("SalesOrderID", rsd).alias("total_orders"),
        F.approx_count_distinct("CustomerID", rsd).alias("unique_customers"),
    )


def product_price_changes(product_history: DataFrame) -> DataFrame:
    """Every change of a product's list price or standard cost, from its type-2 history.

    One row per version whose price or cost differs from the version before
    it: when it took effect, old and new values, and the list price change in
    percent (2 places). Versions that changed other attributes only are skipped.
    """
    by_product = Window.partitionBy("ProductID").orderBy("dbt_valid_from")
    versions = product_history.select(
        "ProductID", "dbt_valid_from", "ListPrice", "StandardCost",
        F.lag("ListPrice").over(by_product).alias("old_list_price"),
        F.lag("StandardCost").over(by_product).alias("old_standard_cost"),
        F.row_number().over(by_product).alias("_n"),
    )
    changed = versions.filter(
        (F.col("_n") > 1)
        & (~F.col("ListPrice").eqNullSafe(F.col("old_list_price"))
           | ~F.col("StandardCost").eqNullSafe(F.col("old_standard_cost")))
    )
    pct = (F.col("ListPrice") - F.col("old_list_price")) / F.nullif(F.col("old_list_price"), F.lit(0)) * 100
    return changed.select(
        "ProductID",
        F.col("dbt_valid_from").alias("changed_at"),
        "old_list_price",
        F.col("ListPrice").alias("new_list_price"),
        round_money(pct).alias("list_price_change_pct"),
        "old_standard_cost",
        F.col("StandardCost").alias("new_standard_cost"),
    )


def repeat_customer_share(sales: DataFrame) -> DataFrame:
    """Per order month: orders, orders from customers who had bought in an earlier month, and their share.

    Lines fold to one row per order, and orders to one row per customer and month. Each
    customer's first month comes from a window over those months, so a customer with a
    large share of all orders is no heavy task.
    """
    orders = sales.select("SalesOrderID", "CustomerID", "OrderDate").distinct()
    months = orders.groupBy("CustomerID", month_label("OrderDate").alias("order_month"),
                            _month_index("OrderDate").alias("_m")).agg(F.count(F.lit(1)).alias("_orders"))
    first = F.min("_m").over(Window.partitionBy("CustomerID"))
    repeated = F.when(F.col("_m") > F.col("_first"), F.col("_orders")).otherwise(0)
    monthly = months.withColumn("_first", first).groupBy("order_month").agg(
        F.sum("_orders").alias("orders"), F.sum(repeated).alias("repeat_orders")
    )
    return monthly.withColumn(
        "repeat_share_pct", F.round(F.col("repeat_orders").cast("double") / F.col("orders") * 100, 1)
    )


__all__ = [
    "sales_by_category_month", "sales_by_ship_region_month", "customer_cohort_retention",
    "product_profit_at_historical_cost", "segment_migration", "shipping_lead_times",
    "approx_monthly_distinct_counts", "product_price_changes", "repeat_customer_share",
]


# ---------------------------------------------------------------- expected results (DuckDB)

_S = sqlparts.SILVER_SALESORDER_SQL


def _silver(cols: list[str]) -> str:
    return sqlparts.silver_salesorder_sql(cols)


SALES_BY_CATEGORY_MONTH_SQL = f"""
WITH cat AS ({sqlparts.latest_sql('productcategory')}),
pc AS (SELECT p.ProductID, trim(c.Name, ' ') AS category,
              CASE WHEN c.ParentProductCategoryID IS NULL THEN trim(c.Name, ' ')
                   ELSE coalesce(trim(par.Name, ' '), 'Unknown') END AS parent_category
       FROM ({sqlparts.SILVER_PRODUCT_SQL}) p JOIN cat c ON p.ProductCategoryID = c.ProductCategoryID
       LEFT JOIN cat par ON c.ParentProductCategoryID = par.ProductCategoryID)
SELECT strftime(s.OrderDate, '%Y-%m') AS order_month, coalesce(pc.parent_category, 'Unknown') AS parent_category,
       coalesce(pc.category, 'Unknown') AS category, CAST(sum(s.OrderQty) AS BIGINT) AS units,
       {sqlparts.round2('sum(s.LineTotal)')} AS revenue, count(DISTINCT s.SalesOrderID) AS orders
FROM ({_silver(CATEGORY_INPUT)}) s LEFT JOIN pc ON s.ProductID = pc.ProductID
GROUP BY 1, 2, 3
"""

SALES_BY_CATEGORY_MONTH_HISTORY_SQL = f"""
WITH cat AS ({sqlparts.latest_sql('productcategory')}),
v AS (SELECT ProductID, ProductCategoryID, dbt_valid_to, CASE WHEN row_number() OVER (PARTITION BY ProductID ORDER BY dbt_valid_from) > 1
        THEN dbt_valid_from END AS since FROM ({sqlparts.history_sql('product', SNAPSHOT_COLUMNS['product'])})),
s AS (SELECT *, CAST(OrderDate AS TIMESTAMP) AS t FROM ({_silver(CATEGORY_INPUT)}))
SELECT strftime(s.OrderDate, '%Y-%m') AS order_month,
  CASE WHEN c.ProductCategoryID IS NULL THEN 'Unknown' WHEN c.ParentProductCategoryID IS NULL THEN trim(c.Name, ' ')
       WHEN p.ProductCategoryID IS NULL THEN 'Unknown' ELSE trim(p.Name, ' ') END AS parent_category,
  CASE WHEN c.ProductCategoryID IS NULL THEN 'Unknown' ELSE trim(c.Name, ' ') END AS category,
  CAST(sum(s.OrderQty) AS BIGINT) AS units, {sqlparts.round2('sum(s.LineTotal)')} AS revenue, count(DISTINCT s.SalesOrderID) AS orders
FROM s LEFT JOIN v ON s.ProductID = v.ProductID AND (since IS NULL OR since <= t) AND (dbt_valid_to IS NULL OR t < dbt_valid_to)
LEFT JOIN cat c ON v.ProductCategoryID = c.ProductCategoryID LEFT JOIN cat p ON c.ParentProductCategoryID = p.ProductCategoryID
GROUP BY 1, 2, 3
"""

SALES_BY_SHIP_REGION_MONTH_SQL = f"""
WITH a AS ({sqlparts.latest_sql('address')})
SELECT strftime(s.OrderDate, '%Y-%m') AS order_month, CASE WHEN a.AddressID IS NULL THEN 'Unknown' ELSE trim(a.CountryRegion, ' ') END AS country,
       CASE WHEN a.AddressID IS NULL THEN 'Unknown' ELSE trim(a.StateProvince, ' ') END AS state, {sqlparts.round2('sum(s.LineTotal)')} AS revenue,
       count(DISTINCT s.SalesOrderID) AS orders, count(DISTINCT s.CustomerID) AS customers
FROM ({_silver(REGION_INPUT)}) s LEFT JOIN a ON s.ShipToAddressID = a.AddressID
GROUP BY 1, 2, 3
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cm AS (SELECT CustomerID, year(OrderDate) * 12 + month(OrderDate) AS m, sum(LineTotal) AS revenue
            FROM ({_silver(COHORT_INPUT)}) GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY CustomerID) AS cohort FROM cm),
g AS (SELECT cohort, CAST(m - cohort AS INTEGER) AS months_since, count(*) AS active_customers,
             sum(revenue) AS revenue FROM c GROUP BY 1, 2)
SELECT printf('%04d-%02d', (cohort - 1) // 12, (cohort - 1) % 12 + 1) AS cohort_month, months_since,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort) AS cohort_size,
       active_customers, {sqlparts.round2('revenue')} AS revenue
FROM g
"""

PRODUCT_PROFIT_AT_HISTORICAL_COST_SQL = f"""
WITH h AS (SELECT ProductID, StandardCost, dbt_valid_to,
                  CASE WHEN row_number() OVER (PARTITION BY ProductID ORDER BY dbt_valid_from) = 1 THEN NULL
                       ELSE dbt_valid_from END AS vfrom
           FROM ({sqlparts.history_sql('product', SNAPSHOT_COLUMNS['product'])})),
x AS (SELECT s.ProductID, s.OrderQty, s.LineTotal, h.StandardCost
      FROM ({_silver(HISTORICAL_COST_INPUT)}) s JOIN h ON s.ProductID = h.ProductID
        AND (h.vfrom IS NULL OR h.vfrom <= CAST(s.OrderDate AS TIMESTAMP))
        AND (h.dbt_valid_to IS NULL OR CAST(s.OrderDate AS TIMESTAMP) < h.dbt_valid_to))
SELECT ProductID, CAST(sum(OrderQty) AS BIGINT) AS units, {sqlparts.round2('sum(LineTotal)')} AS revenue,
       {sqlparts.round2('sum(StandardCost * OrderQty)')} AS cost,
       {sqlparts.round2('sum(LineTotal) - sum(StandardCost * OrderQty)')} AS gross_profit
FROM x GROUP BY ProductID
"""

SEGMENT_MIGRATION_SQL = f"""
WITH b AS (SELECT CustomerID, customer_segment AS seg FROM ({clv_sql('2025-01-01', False, '2025-01-01')})),
a AS (SELECT CustomerID, customer_segment AS seg FROM ({clv_sql('2026-01-01')}))
SELECT coalesce(b.seg, 'None') AS segment_before, coalesce(a.seg, 'None') AS segment_after, count(*) AS customers
FROM b FULL OUTER JOIN a ON a.CustomerID = b.CustomerID GROUP BY 1, 2
"""

SHIPPING_LEAD_TIMES_SQL = f"""
WITH o AS (SELECT DISTINCT SalesOrderID, OrderDate, DueDate, ShipDate, ShipMethod FROM ({_silver(SHIPPING_INPUT)}))
SELECT strftime(OrderDate, '%Y-%m') AS order_month, upper(trim(ShipMethod, ' ')) AS ship_method,
       count(*) AS orders, count(ShipDate) AS shipped,
       avg(date_diff('day', OrderDate, ShipDate)) AS avg_days,
       CAST(max(date_diff('day', OrderDate, ShipDate)) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ShipDate > DueDate) AS late
FROM o GROUP BY 1, 2
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH v AS (SELECT ProductID, dbt_valid_from, ListPrice, StandardCost,
                  lag(ListPrice) OVER w AS old_list_price, lag(StandardCost) OVER w AS old_standard_cost,
                  row_number() OVER w AS n
           FROM ({sqlparts.history_sql('product', SNAPSHOT_COLUMNS['product'])})
           WINDOW w AS (PARTITION BY ProductID ORDER BY dbt_valid_from))
SELECT ProductID, dbt_valid_from AS changed_at, old_list_price, ListPrice AS new_list_price,
       CASE WHEN old_list_price = 0 THEN NULL ELSE CAST(CAST(
         sign(CAST((ListPrice - old_list_price) * 100000000 AS HUGEINT)) *
         ((2 * abs(CAST((ListPrice - old_list_price) * 100000000 AS HUGEINT)) + CAST(old_list_price * 10000 AS HUGEINT))
          // (2 * CAST(old_list_price * 10000 AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END
         AS list_price_change_pct,
       old_standard_cost, StandardCost AS new_standard_cost
FROM v WHERE n > 1 AND (ListPrice IS DISTINCT FROM old_list_price OR StandardCost IS DISTINCT FROM old_standard_cost)
"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH o AS (SELECT DISTINCT SalesOrderID, CustomerID, OrderDate, year(OrderDate) * 12 + month(OrderDate) AS m
           FROM ({_silver(DISTINCT_COUNT_INPUT)})),
f AS (SELECT CustomerID, min(m) AS first_m FROM o GROUP BY CustomerID)
SELECT strftime(OrderDate, '%Y-%m') AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE m > first_m) AS repeat_orders,
       CAST((2 * count(*) FILTER (WHERE m > first_m) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS repeat_share_pct
FROM o JOIN f USING (CustomerID) GROUP BY 1
"""
